"""Named retrieval queries over a folder of tables (``questions``, ``index_chunks``).

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The SQL constants
beside them state the same results in plain SQL over tables of the same names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cells as cl
from tessera.operators import context as ctx
from tessera.operators import retrieval as rt
from tessera.session import published, work_path
from tessera.sources import store
from tessera.sources.tables import read_table

# White space as stripped by the jobs, as an RE2 character class for the SQL statements below.
WHITESPACE_SQL_CLASS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                        "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_chunks")


def _searchable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that can be searched, deduplicated once per state of the index."""
    index = _index(spark, tables_dir)
    return published(index, "searchable-index", lambda: rt.searchable_index(index))


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def hits(spark: SparkSession, tables_dir: str, k: int = rt.DEFAULT_K) -> DataFrame:
    """Exact top-k hits of every question with a usable vector."""
    return rt.knn_join(rt.usable_questions(_questions(spark, tables_dir)), _searchable(spark, tables_dir), k)


def dedupe_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.dedupe_index(_index(spark, tables_dir))


def read_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable rows; the others are committed with a reason to the table ``quarantine/index_chunks``."""
    good, rejected = rt.read_index(_index(spark, tables_dir))
    store.commit(rejected, work_path(spark, "quarantine", "index_chunks"))
    return good


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.corpus_profile(rt.dedupe_index(_index(spark, tables_dir)))


def vector_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.vector_distance(rt.usable_questions(_questions(spark, tables_dir)), _searchable(spark, tables_dir))


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(spark, tables_dir)


def search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 for one question: the smallest query_id with a usable vector."""
    return rt.search(rt.usable_questions(_questions(spark, tables_dir)), _searchable(spark, tables_dir))


def build_ann_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.build_ann_cells(_searchable(spark, tables_dir), cells=64)


def search_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells that approximate search uses, fitted once per state of the index."""
    index = _searchable(spark, tables_dir)
    return published(index, "search-cells", lambda: cl.build_cell_tree(index))


def ann_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.ann_join(rt.usable_questions(_questions(spark, tables_dir)), _searchable(spark, tables_dir), search_cells(spark, tables_dir))


def ann_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What approximate search finds and costs when it visits 1, 2, 4, ... cells."""
    return cl.ann_recall(rt.usable_questions(_questions(spark, tables_dir)), _searchable(spark, tables_dir), search_cells(spark, tables_dir))


def citation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.citation(hits(spark, tables_dir))


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.assemble_context(hits(spark, tables_dir))


def distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.distinct_sources(hits(spark, tables_dir))


def format_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctx.format_hits(hits(spark, tables_dir))


def qa_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    contexts = ctx.assemble_context(hits(spark, tables_dir))
    return ctx.qa_prompt(_questions(spark, tables_dir), contexts)


def retrieval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retrieval_coverage(_searchable(spark, tables_dir), hits(spark, tables_dir))


def source_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.source_hit_counts(hits(spark, tables_dir), _questions(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL

_SEARCHABLE_SQL = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY indexed_at DESC, text, embed_model) AS rn
    FROM index_chunks) WHERE rn = 1),
searchable AS (
  SELECT * FROM dedup
  WHERE embed_model = 'mini-encoder-384' AND embedding IS NOT NULL AND len(embedding) = 384
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
usable_q AS (
  SELECT * FROM questions WHERE q_embedding IS NOT NULL AND len(q_embedding) = 384),
scored AS (
  SELECT q.query_id, s.chunk_id, s.source, s.page, s.text,
         list_sum(list_transform(range(1, 385),
             lambda i: (q.q_embedding[i]::DOUBLE - s.embedding[i]::DOUBLE) * (q.q_embedding[i]::DOUBLE - s.embedding[i]::DOUBLE))) AS score
  FROM usable_q q CROSS JOIN searchable s),
knn AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, chunk_id) AS INTEGER) AS rank,
           chunk_id, score, source, page, text FROM scored) WHERE rank <= 3)
"""

DEDUPED_INDEX_SQL = """
SELECT chunk_id, doc_id, source, page, chunk_no, text, embedding, embed_model, indexed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY indexed_at DESC, text, embed_model) AS rn
  FROM index_chunks) WHERE rn = 1
"""

SEARCHABLE_ROWS_SQL = """
SELECT * FROM index_chunks
WHERE embed_model = 'mini-encoder-384' AND embedding IS NOT NULL AND len(embedding) = 384
  AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""

CORPUS_PROFILE_SQL = """
WITH dedup AS (""" + DEDUPED_INDEX_SQL + """)
SELECT source, count(DISTINCT doc_id) AS n_docs,
       count(DISTINCT CASE WHEN page IS NOT NULL THEN (doc_id, page) END) AS n_pages,
       count(*) AS n_chunks, coalesce(sum(length(text)), 0) AS n_chars,
       sum(CASE WHEN page IS NULL THEN 1 ELSE 0 END) AS null_pages,
       sum(CASE WHEN embedding IS NULL OR len(embedding) <> 384
                  OR NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) THEN 1 ELSE 0 END) AS bad_vectors
FROM dedup GROUP BY source
"""

VECTOR_DISTANCE_SQL = "WITH " + _SEARCHABLE_SQL + "SELECT query_id, chunk_id, score FROM scored"

KNN_TOP3_SQL = "WITH " + _SEARCHABLE_SQL + "SELECT * FROM knn"

SEARCH_TOP3_SQL = "WITH " + _SEARCHABLE_SQL + """
SELECT rank, chunk_id, score, source, page, text FROM knn
WHERE query_id = (SELECT min(query_id) FROM usable_q)
"""

CITATION_SQL = "WITH " + _SEARCHABLE_SQL + """
SELECT query_id, rank,
       CASE WHEN source IS NULL AND page IS NULL THEN ''
            ELSE 'Source: ' || coalesce(source, 'Inconnue')
                 || CASE WHEN page IS NOT NULL THEN ', Page: ' || CAST(page AS VARCHAR) ELSE '' END END AS citation
FROM knn
"""

_BLOCKS_SQL = """,
cited AS (
  SELECT *, CASE WHEN source IS NULL AND page IS NULL THEN ''
                 ELSE 'Source: ' || coalesce(source, 'Inconnue')
                      || CASE WHEN page IS NOT NULL THEN ', Page: ' || CAST(page AS VARCHAR) ELSE '' END END AS citation
  FROM knn),
ctx AS (
  SELECT query_id, CAST(count(*) AS INTEGER) AS n_hits,
         string_agg('--- Document ' || rank || ' (score: ' || printf('%.4f', score) || ') ---' || chr(10)
                    || citation || chr(10) || text, chr(10) || chr(10) ORDER BY rank) AS context
  FROM cited GROUP BY query_id)
"""

ASSEMBLED_CONTEXT_SQL = "WITH " + _SEARCHABLE_SQL + _BLOCKS_SQL + "SELECT query_id, n_hits, context FROM ctx"

DISTINCT_SOURCES_SQL = "WITH " + _SEARCHABLE_SQL + """,
firsts AS (SELECT query_id, source, min(rank) AS r FROM knn WHERE source IS NOT NULL GROUP BY query_id, source),
qs AS (SELECT DISTINCT query_id FROM knn)
SELECT qs.query_id, coalesce(list(f.source ORDER BY f.r) FILTER (WHERE f.source IS NOT NULL), []) AS sources
FROM qs LEFT JOIN firsts f USING (query_id) GROUP BY qs.query_id
"""

FORMATTED_HITS_SQL = "WITH " + _SEARCHABLE_SQL + """
SELECT query_id, rank,
       CAST(rank AS VARCHAR) || '. (Score: ' || printf('%.4f', score) || ')' || chr(10) || text || chr(10)
       || repeat('-', 50) AS line
FROM knn
"""

QA_PROMPT_SQL = "WITH " + _SEARCHABLE_SQL + _BLOCKS_SQL + """
SELECT q.query_id,
       'Context:' || chr(10) || coalesce(c.context, '') || chr(10) || chr(10) || 'Question: ' || q.question
       || chr(10) || 'Answer:' AS prompt
FROM questions q LEFT JOIN ctx c USING (query_id)
WHERE q.question IS NOT NULL AND NOT regexp_matches(q.question, '^""" + WHITESPACE_SQL_CLASS + """*$')
"""

RETRIEVAL_COVERAGE_SQL = "WITH " + _SEARCHABLE_SQL + """,
per_source AS (SELECT source, count(*) AS n_chunks FROM searchable GROUP BY source),
hit AS (SELECT source, count(DISTINCT chunk_id) AS n_hit, count(DISTINCT query_id) AS n_questions FROM knn GROUP BY source)
SELECT p.source, p.n_chunks, coalesce(h.n_hit, 0) AS n_hit, coalesce(h.n_hit, 0) / p.n_chunks AS hit_share,
       coalesce(h.n_questions, 0) AS n_questions
FROM per_source p LEFT JOIN hit h ON p.source IS NOT DISTINCT FROM h.source
"""

SOURCE_HIT_COUNTS_SQL = "WITH " + _SEARCHABLE_SQL + """
SELECT k.source, count(*) AS hits, sum(CASE WHEN k.rank = 1 THEN 1 ELSE 0 END) AS first_hits,
       count(DISTINCT k.query_id) AS questions, count(DISTINCT q.user_id) AS users
FROM knn k LEFT JOIN questions q USING (query_id)
WHERE k.source IS NOT NULL GROUP BY k.source
"""
