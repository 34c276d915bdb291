"""Named corpus and indexing queries over a folder of tables (``corpus_files``, ``index_chunks``,
``questions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.embedders import DEFAULT_EMBEDDER
from tessera.operators import retrieval as rt
from tessera.session import work_path
from tessera.sources import corpus as cp
from tessera.sources import index_store as ix
from tessera.sources import store
from tessera.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.scan_files(_files(spark, tables_dir))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page rows of the latest selected files; unreadable files are also committed to a report."""
    pages = cp.extract_pages(cp.latest_files(_files(spark, tables_dir)))
    store.commit(pages.filter(F.col("error").isNotNull()), work_path(spark, "quarantine", "unreadable_files"))
    return pages


def split_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = cp.extract_pages(cp.latest_files(_files(spark, tables_dir)))
    return cp.split_pages(pages).select("source", "page", "chunk_no", "text", "n_chars")


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole indexing job, committed under the work folder's index location."""
    built = ix.build_index(_files(spark, tables_dir), work_path(spark, "indexes", "corpus"))
    return built.select(*ix.INDEX_COLUMNS)


def reembed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index moved to the default embedder, committed under the work folder."""
    chunks = rt.dedupe_index(read_table(spark, tables_dir, "index_chunks"))
    return ix.reembed_index(chunks, work_path(spark, "indexes", "reembedded"))


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vector per deduplicated index chunk from the configured embedder (default: hashed words)."""
    chunks = rt.dedupe_index(read_table(spark, tables_dir, "index_chunks")).select("chunk_id", "text")
    return (DEFAULT_EMBEDDER.embed(chunks, "text", "embedding")
            .select("chunk_id", "embedding", F.lit(DEFAULT_EMBEDDER.name).alias("embed_model")))


def embed_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vector per question from the same embedder as :func:`embed_chunks`."""
    q = read_table(spark, tables_dir, "questions").select("query_id", "question")
    return (DEFAULT_EMBEDDER.embed(q, "question", "q_embedding")
            .select("query_id", "q_embedding", F.lit(DEFAULT_EMBEDDER.name).alias("embed_model")))


# --------------------------------------------------------------------------- reference SQL

_LATEST_SQL = r"""
latest AS (
  SELECT path, arg_max(file_id, (modification_time, file_id)) AS file_id,
         max(modification_time) AS modification_time,
         arg_max(length, (modification_time, file_id)) AS length,
         arg_max(content, (modification_time, file_id)) AS content
  FROM corpus_files WHERE starts_with(path, 'corpus/') AND ends_with(path, '.pdf') GROUP BY path)
"""

SCANNED_FILES_SQL = "WITH " + _LATEST_SQL + """
SELECT path, file_id, modification_time, CASE WHEN content IS NULL THEN NULL ELSE length END AS length,
       coalesce(CASE WHEN content IS NULL THEN NULL ELSE length END, 0) = 0 AS is_empty
FROM latest
"""

EXTRACTED_PAGES_SQL = "WITH " + _LATEST_SQL + """,
dec AS (SELECT file_id, path, content, CASE WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty'
                                            WHEN try(decode(content)) IS NULL THEN 'undecodable' END AS error,
               try(decode(content)) AS txt FROM latest),
good AS (SELECT file_id AS doc_id, path AS source, txt FROM dec WHERE error IS NULL)
SELECT doc_id, source, CAST(generate_subscripts(string_split(txt, chr(12)), 1) - 1 AS INTEGER) AS page,
       unnest(string_split(txt, chr(12))) AS text, NULL::VARCHAR AS error FROM good
UNION ALL
SELECT file_id, path, NULL, NULL, error FROM dec WHERE error IS NOT NULL
"""
