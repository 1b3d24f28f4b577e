"""Reads as the sequencing machine gave them, in pairs, and their FASTQ files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.functions.flags import FIRST, REVERSE, SECOND, has, primary
from helixframe.sources.sinks import write_text_partitioned


def raw_pairs(reads: DataFrame) -> DataFrame:
    """One row per read group and read name, with ``mates``: what it has of mates 1, 2 and 0 (neither).

    Reads on the reverse strand are turned back. Secondary and supplementary rows and rows
    without bases or with qualities of another length are left out. Where rows of
    a mate differ, the smallest bases and qualities stay.
    """
    reverse = has(REVERSE)
    bases = F.when(reverse, F.reverse(F.translate("sequence", "ACGTacgt", "TGCAtgca"))).otherwise(F.col("sequence"))
    quals = F.when(reverse, F.reverse("qual")).otherwise(F.col("qual"))
    mate = F.when(has(FIRST) & ~has(SECOND), 1).when(has(SECOND) & ~has(FIRST), 2).otherwise(0)
    raw = reads.where(primary() & (F.length("sequence") > 0) & (F.length("sequence") == F.length("qual"))).select(
        "read_group", "read_name", mate.alias("mate"), F.struct(bases.alias("bases"), quals.alias("quals")).alias("read"))
    best = [F.min(F.when(F.col("mate") == m, F.col("read"))).alias(f"mate_{m}") for m in (0, 1, 2)]
    return raw.groupBy("read_group", "read_name").agg(*best)


def raw_reads(pairs: DataFrame) -> DataFrame:
    """One row per read; ``is_paired`` where mates 1 and 2 are both there."""
    paired = F.col("mate_1").isNotNull() & F.col("mate_2").isNotNull()
    mates = F.array(*[F.struct(F.lit(m).alias("mate"), F.col(f"mate_{m}").alias("read")) for m in (0, 1, 2)])
    return pairs.select("read_group", "read_name", paired.alias("both"), F.inline(mates)).where("read is not null").select(
        "read_group", "read_name", "mate", "read.bases", "read.quals",
        (F.col("both") & (F.col("mate") > 0)).alias("is_paired"))


def write_fastq(spark: SparkSession, pairs: DataFrame, path: str) -> None:
    """FASTQ text under ``path``/read_group=.../file=1, 2 and unpaired.

    Each of these is written in parts by many tasks. Parts of files 1 and 2 carry the same
    numbers and their n-th records are mates, so parts joined in order of name
    give two matching files, however large a read group is.
    """
    suffix = F.when(F.col("mate") > 0, F.concat(F.lit("/"), F.col("mate").cast("string"))).otherwise("")
    file = F.when(F.col("is_paired"), F.col("mate").cast("string")).otherwise("unpaired")
    records = raw_reads(pairs.repartitionByRange("read_group", "read_name")).select(
        "read_group", file.alias("file"), "read_name", "mate",
        F.concat(F.lit("@"), F.coalesce("read_name", F.lit("*")), suffix, F.lit("\n"), "bases", F.lit("\n+\n"), "quals").alias("text"))
    ordered = records.sortWithinPartitions("read_group", "file", "read_name", "mate")
    write_text_partitioned(spark, ordered.select("read_group", "file", "text"), path, "read_group", "file")
