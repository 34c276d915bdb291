"""Named jobs over a folder of tables; each is a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.chat_format import format_chats, loss_text, read_turns
from tessera.llm.conversation_repair import repair_conversations
from tessera.llm.decontaminate import find_leaks
from tessera.llm.embedding_dedup import linked_vectors
from tessera.llm.language_model import score_texts
from tessera.llm.license_scan import scan_licenses
from tessera.llm.line_dedup import cut_runs, maximal_runs
from tessera.llm.minhash_dedup import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.periodic_runs import periodic_runs
from tessera.llm.quality_rules import quality_of
from tessera.llm.repeat_removal import remove_repeats
from tessera.llm.source_mixing import mixing_plan, with_copies
from tessera.llm.word_counts import word_count
from tessera.sources.tables import read_table


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, then read its turns and trained text back from the result as digests."""
    said = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                      loss_text(F.col("segments")).alias("loss"))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, failed rules and the verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality_of(F.col("text"), F.col("lang")).alias("q")).select("doc_id", "q.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    return (with_copies(docs, mixing_plan(docs)).withColumn("size", word_count("doc.text"))
            .select("doc.doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence, and the place in it, of every piece of every document."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of a group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that start at an earlier place too, however short, and those runs."""
    docs = read_table(spark, tables_dir, "documents")
    return cut_runs(docs, maximal_runs(docs)).select("doc.doc_id", "removed_runs", "doc.text")


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors of the same label with a cosine of 0.98 or more."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return cut.select("doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, ~F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document, with family, place and probability."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats ten words or more of benchmark items, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc.doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
                        (F.col("leak.n_hit") > 0).alias("contaminated"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs, the longest one, and digests of all runs and of the collapsed text per document."""
    longest = F.get(F.array_sort("repeats.runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"]))
                                 .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                                 .otherwise(F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))
    line = lambda r: F.concat(F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))
    return periodic_runs(docs).select(
        "doc.doc_id", F.size("repeats.runs").cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(F.transform("repeats.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "run.*", F.expr("1000 * run.length div run.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
