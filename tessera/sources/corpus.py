"""Landed document files: listing, page extraction and chunking.

A file table has ``file_id, path, modification_time, length, content`` (binary). It can be a
stored table or a folder read with Spark's ``binaryFile`` source (:func:`read_landed_files`).
Pages are the file's UTF-8 text split on form feeds; decoding, validation and splitting all run
as JVM expressions, and only the chunk splitter is a (vectorised) Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_text_udf
from tessera.session import cut_lineage, file_system

DEFAULT_FOLDER = "corpus/"
CHUNK_SIZE = 500
CHUNK_OVERLAP = 100

#: Paths with several versions that are sent to every task at most.
SENT_PATHS = 1_000_000


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder as a file table, paths relative to the folder.

    Spark's ``binaryFile`` source leaves out empty files and names that start with '_' or '.'; the listing of
    the folder names those, and tasks read them one by one. ``file_id`` is a hash of path and
    modification time, so only a file that is landed again gets a new one.
    """
    fs, hadoop_path = file_system(spark, folder)
    base = fs.makeQualified(hadoop_path).toString().rstrip("/")
    uri = base.replace("file:", "file://", 1) if base.startswith("file:/") and not base.startswith("file://") else base
    store, root = FileSystem.from_uri(quote(uri, safe=":/"))
    listing = store.get_file_info(FileSelector(root, recursive=True))
    skipped = [(f.path, f.path[len(root):].lstrip("/"), f.mtime, f.size) for f in listing if f.type == FileType.File
               and (f.size == 0 or any(name[0] in "_." for name in f.path[len(root):].strip("/").split("/")))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = FileSystem.from_uri(quote(uri, safe=":/"))
        for batch in batches:
            for row in batch.itertuples(index=False):
                with store.open_input_stream(row.at) as stream:
                    yield pd.DataFrame({"path": [row.path], "modification_time": [row.modification_time], "length": [row.length],
                                        "content": [stream.read()]})

    columns = ["path", "modification_time", "length", "content"]
    seen = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.expr(f"substring(path, {len(base) + 2})").alias("path"), F.col("modificationTime").alias("modification_time"),
                    "length", "content"))
    rest = (spark.createDataFrame(skipped, "at string, path string, modification_time timestamp, length long")
            .mapInPandas(read, seen.schema))
    return seen.union(rest).select(F.xxhash64("path", "modification_time").alias("file_id"), *columns)


def _selected(files: DataFrame, folder: str) -> DataFrame:
    """Files at any depth below ``folder`` whose path ends in '.pdf' (case-sensitive)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    return files.filter(F.col("path").startswith(prefix) & F.col("path").endswith(".pdf"))


def _latest(listing: DataFrame) -> DataFrame:
    """The latest row of every path: latest modification time, then larger file_id.

    A ``max_by`` aggregate, so a path uploaded many times is reduced map-side.
    """
    order = F.struct("modification_time", "file_id")
    return listing.groupBy("path").agg(F.max_by(F.struct(*listing.columns), order).alias("r")).select("r.*")


def latest_files(files: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """The latest version of every selected path, with all its columns.

    Only paths that were landed more than once need a look: their last versions are found without the
    files' content and sent to the files, which stay where they lie. When there are too many such
    paths to send, Spark decides how to join them.
    """
    selected = _selected(files, folder)
    version = F.struct("modification_time", "file_id")
    again = cut_lineage(selected.groupBy("path").agg(F.max(version).alias("last"), F.count("*").alias("n"))
                        .where("n > 1").select(F.col("path").alias("again"), "last"), "landed-again")
    if again.count() <= SENT_PATHS:
        again = F.broadcast(again)
    return selected.join(again, (F.col("path") == F.col("again")) & (version < F.col("last")), "left_anti")


def scan_files(files: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """One row per selected path: its latest file, size and whether it is empty."""
    length = F.when(F.col("content").isNotNull(), F.col("length").cast("long"))
    listing = _selected(files, folder).select("path", "file_id", "modification_time", length.alias("length"))
    return _latest(listing).withColumn("is_empty", F.coalesce("length", F.lit(0)) == 0)


def _file_error():
    content = F.col("content")
    as_text = content.cast("string")
    return (F.when(content.isNull() | (F.octet_length(content) == 0), F.lit("empty"))
            .when(~F.is_valid_utf8(as_text), F.lit("undecodable")))


def extract_pages(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page rows of every file: ``doc_id, source, page, text, error`` and the file columns in ``keep``.

    Good files give one row per form-feed separated page, numbered from 0 (empty pages kept).
    A file with no content or content that is not valid UTF-8 gives one row with a null page
    and text and an ``error`` of 'empty' or 'undecodable'.
    """
    tagged = latest.select(F.col("file_id").alias("doc_id"), F.col("path").alias("source"),
                           "content", _file_error().alias("error"), *keep)
    good = (tagged.filter(F.col("error").isNull())
            .select("doc_id", "source", *keep,
                    F.posexplode(F.split(F.col("content").cast("string"), "\\f", -1)).alias("page", "text"))
            .select("doc_id", "source", F.col("page").cast("int").alias("page"), "text",
                    F.lit(None).cast("string").alias("error"), *keep))
    bad = tagged.filter(F.col("error").isNotNull()).select(
        "doc_id", "source", F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("text"), "error", *keep)
    return good.unionByName(bad)


def split_pages(pages: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of every good page, keeping the page columns: adds ``chunk_no`` and ``n_chars``.

    Runs map-side only (no shuffle). The splitter is an Arrow-batched UDF returning each page's
    chunk texts; ``posexplode`` numbers them from 0 within the page.
    """
    splitter = split_text_udf(size, overlap)
    good = pages.filter(F.col("error").isNull() & F.col("text").isNotNull())
    keep = [c for c in good.columns if c not in ("text", "error")]
    return (good.select(*keep, F.posexplode(splitter(F.col("text"))).alias("chunk_no", "text"))
            .withColumn("chunk_no", F.col("chunk_no").cast("int"))
            .withColumn("n_chars", F.length("text").cast("int")))


def chunk_ids(chunks: DataFrame) -> DataFrame:
    """``chunk_id`` = source, page and chunk number joined by '|'."""
    return chunks.withColumn("chunk_id", F.concat_ws("|", F.col("source"), F.col("page").cast("string"),
                                                     F.col("chunk_no").cast("string")))
