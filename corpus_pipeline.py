"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.decontamination import find_benchmark_passages
from helixframe.llm.jobs import held_out, read, tokenizer
from helixframe.llm.language_id import UNDETERMINED, identify_languages
from helixframe.llm.near_dedup import near_duplicates
from helixframe.llm.packing import pack_documents
from helixframe.llm.secret_scan import find_secrets, mask_live_secrets
from helixframe.session import job_folder, materialize


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``used`` under names that clash with no operator's, and
    a function that gives a result the columns of ``docs`` again."""
    names = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(names), lambda found: found.select(
        *[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language and drop documents that have none."""
    held, restored = set_aside(docs, "text", "lang")
    found = identify_languages(held, docs.where(~held_out()))
    return restored(found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the smallest doc_id, and one of repeated blank rows.

    Rows are told apart by a key of their own, as a doc_id may be missing or have several texts.
    """
    held, restored = set_aside(docs, "doc_id", "text")
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    path = job_folder(spark, "keyed-rows")
    (held.where(~blank).unionByName(held.where(blank).dropDuplicates())
     .withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    found = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).where("not kept")
    copies = materialize(found.select(F.col("doc_id").alias("row_key"), "component_id"))
    members = copies.unionByName(copies.select(F.col("component_id").alias("row_key"), "component_id").distinct())
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    first = members.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(smallest).select("first.row_key")
    dropped = members.join(first, "row_key", "left_anti").select("row_key")
    return restored(rows.join(dropped, "row_key", "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with a benchmark item."""
    held, restored = set_aside(docs, "text")
    return restored(find_benchmark_passages(held, read(spark, sf_dir, "benchmark")).where(F.size("hit_words") == 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in texts."""
    held, restored = set_aside(docs, "text", "source", "n_chars")
    found = find_secrets(held).withColumn("text", mask_live_secrets(F.col("text"), F.col("secrets")))
    return restored(found.withColumn("n_chars", F.length("text").cast("long")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. Each result is stored in the
    shared checkpoint folder and read again as the next stage's input."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
