"""The persisted vector index: building it from landed files, adding batches, incremental refresh.

An index lives in a committed table (see :mod:`tessera.sources.store`) with one row per chunk:
``chunk_id, source, page, chunk_no, text, n_chars, embedding, embed_model, file_modified``.
The embedder's name and dimension are committed beside it in ``<root>/_meta``, files that could not
be read in ``<root>/_file_report``, and every path looked at, with the modification time of the version
taken, in ``<root>/_processed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.batches import bound_batches
from tessera.functions.embedders import DEFAULT_EMBEDDER
from tessera.functions.vectors import has_dimension, is_zero_vector
from tessera.session import cut_lineage
from tessera.sources import store
from tessera.sources.corpus import (CHUNK_OVERLAP, CHUNK_SIZE, DEFAULT_FOLDER, chunk_ids, extract_pages,
                                    latest_files, scan_files, split_pages)

INDEX_COLUMNS = ("chunk_id", "source", "page", "chunk_no", "text", "n_chars", "embedding", "embed_model")


def index_rows(latest: DataFrame, embedder=DEFAULT_EMBEDDER, size: int = CHUNK_SIZE,
               overlap: int = CHUNK_OVERLAP) -> tuple[DataFrame, DataFrame]:
    """(chunk rows with vectors, report of unreadable files) for a table of latest files."""
    bound_batches(latest.sparkSession)
    pages = extract_pages(latest.withColumn("file_modified", F.col("modification_time")), keep=("file_modified",))
    chunks = chunk_ids(split_pages(pages, size, overlap))
    rows = embedder.embed(chunks, "text", "embedding").withColumn("embed_model", F.lit(embedder.name))
    report = pages.filter(F.col("error").isNotNull()).select("doc_id", "source", "error")
    return rows.select(*INDEX_COLUMNS, "file_modified"), report


def _processed_rows(paths: DataFrame, removed: bool = False) -> DataFrame:
    return paths.select("path", "modification_time", F.current_timestamp().alias("processed_at"),
                        F.lit(removed).alias("removed"))


def _record_meta(spark, root: str, embedder) -> None:
    meta = spark.createDataFrame([(embedder.name, int(embedder.dim))], "embed_model string, dim int")
    store.commit(meta, f"{root}/_meta")


def build_index(files: DataFrame, root: str, embedder=DEFAULT_EMBEDDER, folder: str = DEFAULT_FOLDER,
                size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Landed files -> pages -> chunks -> vectors, committed as the index at ``root``.

    One lazy plan with no shuffle beyond picking each path's latest version. Rerunning on the
    same input commits the same rows.
    """
    latest = latest_files(files, folder)
    rows, report = index_rows(latest, embedder, size, overlap)
    _record_meta(files.sparkSession, root, embedder)
    store.commit(report, f"{root}/_file_report")
    built = store.commit(rows, root)
    store.commit(_processed_rows(latest), f"{root}/_processed")
    return built


def read_index_meta(spark, root: str) -> tuple[str, int] | None:
    if not store.is_committed(spark, f"{root}/_meta"):
        return None
    r = store.read(spark, f"{root}/_meta").first()
    return (r["embed_model"], int(r["dim"])) if r else None


def latest_per_chunk(batch: DataFrame) -> DataFrame:
    """One row per chunk_id: the latest ``indexed_at``, ties to the smallest text."""
    cols = batch.columns
    row = F.struct(*[F.col(c) for c in cols])
    key = F.struct((-F.unix_micros("indexed_at")).alias("a"), F.col("text").alias("b"))
    return batch.groupBy("chunk_id").agg(F.min_by(row, key).alias("r")).select(*[F.col("r")[c].alias(c) for c in cols])


def write_index(batch: DataFrame, root: str, mode: str = "append") -> DataFrame:
    """Add a batch of chunk rows to the index table at ``root`` and return the table.

    ``append`` keeps every batch row, repeats included. ``idempotent`` writes, per chunk_id not
    already in the table, only its latest row. Either way the batch is one atomic commit: if
    the write fails the table is unchanged.
    """
    spark = batch.sparkSession
    if mode not in ("append", "idempotent"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "idempotent":
        fresh = latest_per_chunk(batch)
        if store.is_committed(spark, root):
            present = store.read(spark, root, batch.schema).select("chunk_id")
            fresh = fresh.join(present, "chunk_id", "left_anti")
        batch = fresh.select(*batch.columns)
    return store.append(batch, root)


def refresh_index(files: DataFrame, root: str, embedder=DEFAULT_EMBEDDER, folder: str = DEFAULT_FOLDER,
                  size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, remove_missing: bool = False) -> DataFrame:
    """Bring the index made by :func:`build_index` up to date with ``files``, the folder as it is now.

    Only new and changed files are read again: those whose path was never processed, or whose latest
    modification time is later than the one recorded for it. Their chunks replace the stored ones. Paths
    that are no longer landed keep their chunks, or lose them with ``remove_missing``. The index changes
    in one atomic commit, and the paths are recorded after it, so a run stopped at any point can be
    repeated and ends with the same rows. When nothing has changed, nothing is written.
    """
    spark = files.sparkSession
    current = store.read(spark, root)
    recorded = (store.read(spark, f"{root}/_processed").groupBy("path")
                .agg(F.max_by(F.struct("modification_time", "removed"), "processed_at").alias("last"))
                .where("not last.removed").select("path", F.col("last.modification_time").alias("recorded")))
    listing = scan_files(files, folder).select("path", "file_id", "modification_time")
    changed = cut_lineage(listing.join(recorded, "path", "left")
                          .where("recorded is null or modification_time > recorded").drop("recorded"), "changed-files")
    gone = recorded.join(listing, "path", "left_anti").select("path", F.col("recorded").alias("modification_time"))
    gone = cut_lineage(gone if remove_missing else gone.limit(0), "removed-files")
    if changed.isEmpty() and gone.isEmpty():
        return current

    rows, report = index_rows(files.join(changed, changed.columns, "left_semi"), embedder, size, overlap)
    touched = changed.select("path").union(gone.select("path"))
    kept = current.join(touched, current["source"] == touched["path"], "left_anti")
    _record_meta(spark, root, embedder)
    committed = store.commit(kept.unionByName(rows), root)
    known = store.read(spark, f"{root}/_file_report").select("doc_id")
    store.append(report.join(known, "doc_id", "left_anti"), f"{root}/_file_report")
    store.append(_processed_rows(changed).union(_processed_rows(gone, removed=True)), f"{root}/_processed")
    return committed


def reembed_index(index: DataFrame, root: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Move an index to the model of ``embedder`` and commit it at ``root`` as a whole.

    ``index`` has one row per chunk. Rows that already carry a usable vector of that model stay as they
    are, so a repeated run computes nothing again; all others get a vector for their text and the time of
    the run as ``indexed_at``. A null text counts as empty.
    """
    vector = F.col("embedding")
    usable = (F.col("embed_model").eqNullSafe(embedder.name) & has_dimension(vector, embedder.dim)
              & ~is_zero_vector(vector))
    tagged = index.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    fresh = (embedder.embed(tagged.where("not _usable"), "text", "embedding")
             .withColumn("embed_model", F.lit(embedder.name)).withColumn("indexed_at", F.current_timestamp()))
    _record_meta(index.sparkSession, root, embedder)
    return store.commit(tagged.where("_usable").unionByName(fresh).select(index.columns), root)
