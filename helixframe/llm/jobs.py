"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one
row per document or page. Tokenizer files are looked up in ``TOKENIZER_DIR``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.decontamination import find_benchmark_passages
from helixframe.llm.hard_negatives import mine_hard_negatives
from helixframe.llm.language_id import identify_languages
from helixframe.llm.near_dedup import near_duplicates
from helixframe.llm.packing import pack_documents
from helixframe.llm.quality_classifier import score_quality
from helixframe.llm.quality_rules import judge_quality
from helixframe.llm.secret_scan import BASE, find_secrets
from helixframe.llm.sharding import shuffle_into_shards
from helixframe.llm.token_counts import count_tokens
from helixframe.llm.token_files import read_token_files, write_token_files
from helixframe.llm.url_filter import judge_urls, poor_page
from helixframe.llm.vector_codes import compress_vectors
from helixframe.session import job_folder, materialize

#: Rules for page URLs that are settled by hand.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents whose 3-word shingles agree by 85 %."""
    return near_duplicates(read(spark, folder, "documents"), words=3, percent=85)


def held_out() -> Column:
    """Documents that language identification doesn't learn from: a third."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", held_out())
    return identify_languages(docs, docs.where("not held_out"), keep=["doc_id", "held_out"])


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return count_tokens(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 1024, keep=["doc_id"])


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items."""
    found = find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether quality rules keep it."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document, by kind, and how many of them look live or
    are copied examples, as several sources show them."""
    found = find_secrets(read(spark, folder, "documents"), keep=["doc_id"])

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(BASE))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
                        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
                        F.transform("secrets", lambda s: s["owners"]).alias("owners"))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URLs: by hand-made rules, or by rules mined from what
    pages with such URLs hold."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES, poor_page(F.col("html")))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files and read them back."""
    path = job_folder(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path)


#: Labels of which each one's total may be broadcast, at some 20 bytes each.
BROADCAST_LABELS = 500_000


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 bytes, with the error of its code and of its label's codes."""
    codes, books = compress_vectors(read(spark, folder, "embeddings"))
    codes = materialize(codes)
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    small = totals.count() <= BROADCAST_LABELS
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(F.broadcast(totals) if small else totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def mine_embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has a wrong label, as
    labels of real data do."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learnt from four fifths of the labelled ones."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = read(spark, folder, "documents").withColumn("held_out", held)
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, docs.where("not held_out"), labels, keep=["doc_id", "held_out"])
