"""Named question-answering queries over a folder of tables (``questions``, ``index_chunks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.embedders import DEFAULT_EMBEDDER
from tessera.functions.generators import DEFAULT_GENERATOR, check_credentials
from tessera.operators import questions as qs
from tessera.operators.context import context_and_sources, qa_prompt
from tessera.operators.generation import answered
from tessera.plans.documents import _searchable, hits
from tessera.session import cut_lineage, fresh_work_path, work_path
from tessera.sources import store
from tessera.sources.corpus import read_landed_files
from tessera.sources.index_store import build_index
from tessera.sources.tables import read_table


def answer_store(spark: SparkSession) -> str:
    """Where generated answers are kept, keyed by generator and prompt hash."""
    return work_path(spark, "answers", "by_prompt")


def question_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every question; rejected questions are committed to a quarantine table."""
    status, rejected = qs.question_validation(read_table(spark, tables_dir, "questions"))
    store.commit(rejected, work_path(spark, "quarantine", "questions"))
    return status


def frequent_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.frequent_questions(read_table(spark, tables_dir, "questions"))


def generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One completion per answer prompt, from the configured generator at temperature 0.1."""
    contexts = cut_lineage(context_and_sources(hits(spark, tables_dir)), "contexts")
    prompts = (qa_prompt(read_table(spark, tables_dir, "questions"), contexts)
               .join(contexts.select("query_id", "passages"), "query_id", "left"))
    out = answered(prompts, DEFAULT_GENERATOR, answer_store(spark))
    return out.select("query_id", "prompt", "answer", F.lit(DEFAULT_GENERATOR.name).alias("generator"),
                      F.lit(DEFAULT_GENERATOR.temperature).alias("temperature"), "gen_error")


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole answering job; the answer table is committed keyed by query_id."""
    result = qs.answer_questions(read_table(spark, tables_dir, "questions"), _searchable(spark, tables_dir),
                                 store_root=answer_store(spark))
    return store.commit(result, work_path(spark, "tables", "answers"))


def answer_from_folder(spark: SparkSession, folder: str, questions: DataFrame, embedder=DEFAULT_EMBEDDER,
                       generator=DEFAULT_GENERATOR) -> DataFrame:
    """From a folder of documents to cited answers: index the files, retrieve with the same model, answer.

    The index, with its model and a report of unreadable files, and the answers are written to the work folder.
    """
    check_credentials(spark, generator)
    root = fresh_work_path(spark, "folder-index")
    build_index(read_landed_files(spark, folder), root, embedder)
    answers = qs.answer_from_index(questions, root, embedder, generator=generator, store_root=answer_store(spark))
    return cut_lineage(answers.select("query_id", "n_hits", "hits", "sources", "answer", "status"), "folder-answers")
