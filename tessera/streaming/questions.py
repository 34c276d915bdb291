"""Answering questions as they arrive (Structured Streaming).

The stream reads question rows; every micro-batch runs the batch answering job against a fixed
index inside ``foreachBatch`` (ranking windows are not allowed on a streaming plan, but are on
the micro-batch), and appends the answers to a table keyed by ``query_id``.

Exactly-once on restart comes from three pieces: the streaming checkpoint (which batches and
offsets are done), the sink's key check (a batch replayed after a failure skips the query_ids
already committed), and the answer store keyed by prompt hash (an answered prompt is never sent
to the generator again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.generators import DEFAULT_GENERATOR
from tessera.operators.context import QA_TEMPLATE
from tessera.operators.questions import answer_questions
from tessera.sources import store


def answer_batch(index: DataFrame, answers_root: str, store_root: str, template: str = QA_TEMPLATE,
                 generator=DEFAULT_GENERATOR):
    """The ``foreachBatch`` function: answer the batch's new query_ids and commit them."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["query_id"])
        if store.is_committed(spark, answers_root):
            done = store.read(spark, answers_root).select("query_id")
            fresh = fresh.join(done, "query_id", "left_anti")
        result = answer_questions(fresh, index, template=template, generator=generator, store_root=store_root)
        store.append(result, answers_root)

    return run


def start_question_stream(questions: DataFrame, index: DataFrame, answers_root: str, checkpoint: str,
                          store_root: str, template: str = QA_TEMPLATE, generator=DEFAULT_GENERATOR,
                          available_now: bool = True):
    """Start the answering stream over a streaming DataFrame of questions."""
    writer = (questions.writeStream
              .foreachBatch(answer_batch(index, answers_root, store_root, template, generator))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_question_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Question files landing in ``folder``, read in file order, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def answered_table(spark: SparkSession, answers_root: str) -> DataFrame:
    """One row per query_id of everything the stream has answered so far."""
    rows = store.read(spark, answers_root)
    order = F.struct(F.col("status") != "answered", F.col("query_id"))
    return rows.groupBy("query_id").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "query_id"]), order)
                                        .alias("r")).select("query_id", "r.*")
