"""Calling a generator for a table of prompts, once per distinct prompt.

Answers go to a folder keyed by generator and prompt. A run sends only the prompts that have no answer
there yet, a few to a task, and each task's answers are in the folder as soon as it is done. So
when a job fails half-way, or is run again, no prompt that was answered is paid for twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.generators import DEFAULT_GENERATOR, check_credentials, generate_each
from tessera.session import cut_lineage, fresh_work_path, path_exists

ANSWER_SCHEMA = T.StructType([
    T.StructField("generator", T.StringType()), T.StructField("prompt_hash", T.StringType()),
    T.StructField("answer", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("answered_at", T.TimestampType())])

#: Prompts per call of the generator, and per task: what a lost executor can cost at most.
CALL_PROMPTS, TASK_PROMPTS = 32, 256


def _call(generator, call_prompts: int, retries: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), call_prompts):
                rows = frame.iloc[start:start + call_prompts]
                said = generate_each(generator, rows["prompt"].tolist(), [list(p) for p in rows["passages"]], retries)
                yield pd.DataFrame({"generator": generator.name, "prompt_hash": rows["prompt_hash"].values,
                                    "answer": [a for a, _ in said], "error": [e for _, e in said],
                                    "answered_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})

    return run


def stored_answers(spark: SparkSession, folder: str, generator) -> DataFrame:
    """(prompt_hash, answer, error): the latest answer to each prompt, or its error when it has none."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "prompt_hash string, answer string, error string")
    rows = (spark.read.schema(ANSWER_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
            .where(F.col("generator") == generator.name))
    order = F.struct(F.col("error").isNull(), "answered_at")
    return rows.groupBy("prompt_hash").agg(F.max_by(F.struct("answer", "error"), order).alias("a")).select("prompt_hash", "a.*")


def answered(df: DataFrame, generator=DEFAULT_GENERATOR, store_root: str | None = None, call_prompts: int = CALL_PROMPTS,
             task_prompts: int = TASK_PROMPTS, retries: int = 3) -> DataFrame:
    """``df`` (with ``prompt`` and optionally ``passages``) plus ``answer`` and ``gen_error``.

    Null prompts are not sent. ``store_root`` keeps the answers for later runs; failed ones are tried
    again then. Missing credentials raise an error before anything else happens.
    """
    spark = df.sparkSession
    check_credentials(spark, generator)
    store_root = store_root or fresh_work_path(spark, "answers")
    passages = F.coalesce("passages", F.array().cast("array<string>")) if "passages" in df.columns else F.array().cast("array<string>")
    rows = cut_lineage(df.withColumn("prompt_hash", F.sha2(F.concat_ws("\x1f", F.col("prompt"), passages), 256)), "prompts")
    done = stored_answers(spark, store_root, generator).where("error is null")
    waiting = cut_lineage(rows.where("prompt is not null").select("prompt_hash", "prompt", passages.alias("passages"))
                          .dropDuplicates(["prompt_hash"]).join(done, "prompt_hash", "left_anti"), "waiting")
    count = waiting.count()
    if count:
        # version 2 of the committer moves a task's file to the folder when the task ends, not when the job does
        (waiting.repartition(-(-count // task_prompts)).mapInPandas(_call(generator, call_prompts, retries), ANSWER_SCHEMA)
         .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{store_root}/run={uuid.uuid4().hex}"))
    answers = stored_answers(spark, store_root, generator).withColumnRenamed("error", "gen_error")
    return rows.join(answers, "prompt_hash", "left").drop("prompt_hash")
