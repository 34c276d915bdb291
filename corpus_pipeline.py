"""Clean a corpus and pack it for training: filter, deduplicate, mix, pack.

Each stage takes the documents that the one before kept, with their columns, and returns the same
columns; the last returns where every word goes. ``run`` writes each stage's result to the shared
work folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.line_dedup import cut_repeated_lines
from tessera.llm.minhash_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import keep_good
from tessera.llm.source_mixing import mix_sources
from tessera.session import cut_lineage, ship_package
from tessera.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def drop_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which no word is left go."""
    ship_package(spark)
    text, whole = F.col("doc.text"), F.col("removed_runs").isNull()
    size = F.when(whole, F.col("doc.n_chars")).otherwise(F.length(text).cast("long"))
    return (cut_repeated_lines(docs).where(whole | text.rlike("[^ \\x09-\\x0D]"))
            .select(F.col("doc").withField("n_chars", size).alias("doc")).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, five words to a shingle."""
    ship_package(spark)
    kept = near_duplicates(docs, shingle=5).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight says."""
    ship_package(spark)
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every word in a training sequence."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_line_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
