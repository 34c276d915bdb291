"""Question intake and answering: validation, frequent questions, and the cited-answer job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.formatting import fill_template
from tessera.functions.generators import DEFAULT_GENERATOR, check_credentials
from tessera.functions.text import WHITESPACE_CLASS, is_blank, nfc_casefold, strip_ws
from tessera.functions.vectors import has_dimension, is_zero_vector
from tessera.operators.context import QA_TEMPLATE, context_and_sources
from tessera.operators.generation import answered
from tessera.operators.retrieval import DEFAULT_K, EXPECTED_DIM, knn_join, usable_questions
from tessera.sources import store
from tessera.sources.index_store import read_index_meta

MAX_QUESTION_CHARS = 2000


def question_status(dim: int = EXPECTED_DIM, max_chars: int = MAX_QUESTION_CHARS):
    """The first reason a question cannot be answered, or 'ok'."""
    q, v = F.col("question"), F.col("q_embedding")
    return (F.when(is_blank(q), F.lit("no_question"))
            .when(v.isNull(), F.lit("no_vector"))
            .when(~has_dimension(v, dim), F.lit("bad_dimension"))
            .when(F.length(q) > max_chars, F.lit("too_long"))
            .otherwise(F.lit("ok")))


def question_validation(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(query_id and status for every question, rejected questions with all their columns)."""
    tagged = questions.withColumn("status", question_status())
    return tagged.select("query_id", "status"), tagged.filter(F.col("status") != "ok")


def normalise_question(c: str = "question"):
    """NFC, case-folded, stripped, inner white space collapsed to one space."""
    folded = nfc_casefold(F.col(c))
    return F.regexp_replace(strip_ws(folded), f"{WHITESPACE_CLASS}+", " ")


def frequent_questions(questions: DataFrame, min_count: int = 2) -> DataFrame:
    """Normalised questions asked at least ``min_count`` times, with askers and time span."""
    norm = questions.select("query_id", "user_id", "asked_at", normalise_question().alias("question_norm"))
    norm = norm.filter(F.col("question_norm").isNotNull() & (F.col("question_norm") != ""))
    g = norm.groupBy("question_norm").agg(
        F.count(F.lit(1)).alias("n_asked"), F.countDistinct("user_id").alias("n_users"),
        F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked"),
        F.min_by("query_id", F.struct("asked_at", "query_id")).alias("first_query_id"))
    return g.filter(F.col("n_asked") >= min_count)


def answer_hits(questions: DataFrame, hits: DataFrame, template: str = QA_TEMPLATE, generator=DEFAULT_GENERATOR,
                store_root: str | None = None) -> DataFrame:
    """Cite, prompt and answer every question from hits found before; one row per query_id, none lost.

    Questions without hits get an empty context and still an answer; blank questions get status
    'no_question' and no prompt. Generator failures leave the answer null with status 'failed'.
    """
    base = questions.select("query_id", "question").join(context_and_sources(hits), "query_id", "left")
    context, none = F.coalesce("context", F.lit("")), F.array().cast("array<string>")
    blank = is_blank("question")
    rows = base.select("query_id", F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits"), context.alias("context"),
                       F.coalesce("hits", none).alias("hits"), F.coalesce("sources", none).alias("sources"),
                       F.when(~blank, fill_template(template, {"context": context, "question": F.col("question")})).alias("prompt"),
                       "passages")
    status = (F.when(F.col("prompt").isNull(), "no_question").when(F.col("answer").isNull(), "failed").otherwise("answered"))
    return answered(rows, generator, store_root).select(
        "query_id", "n_hits", "context", "hits", "sources", "prompt", "answer", status.alias("status"))


def answer_questions(questions: DataFrame, index: DataFrame, k: int = DEFAULT_K, template: str = QA_TEMPLATE,
                     generator=DEFAULT_GENERATOR, store_root: str | None = None) -> DataFrame:
    """Retrieve once per question with its own vector, then answer as :func:`answer_hits` does."""
    check_credentials(questions.sparkSession, generator)
    hits = knn_join(usable_questions(questions), index, k)
    return answer_hits(questions, hits, template, generator, store_root).drop("hits")


def answer_from_index(questions: DataFrame, root: str, embedder, k: int = DEFAULT_K, template: str = QA_TEMPLATE,
                      generator=DEFAULT_GENERATOR, store_root: str | None = None) -> DataFrame:
    """Answer question texts from an index built by :func:`tessera.sources.index_store.build_index`.

    The questions are embedded here, so an index that another model made is refused. Blank questions and
    those without a word that the model knows get no hits.
    """
    spark = questions.sparkSession
    check_credentials(spark, generator)
    if read_index_meta(spark, root) != (embedder.name, embedder.dim):
        raise ValueError(f"the index at {root} was made by {read_index_meta(spark, root)}, not by {embedder.name}")
    asked = embedder.embed(questions.where(~is_blank("question")).select("query_id", "question"), "question", "q_embedding")
    index = store.read(spark, root).where(~is_zero_vector("embedding"))
    hits = knn_join(asked.where(~is_zero_vector("q_embedding")), index, k)
    return answer_hits(questions, hits, template, generator, store_root)
