"""Indel realignment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import known as K
from helixframe.operators import realign as RA
from helixframe.plans.common import reads, tables
from helixframe.session import job_folder, materialize


def _parts(spark: SparkSession, folder: str):
    t = tables(spark, folder)
    r = reads(spark, folder)
    cand = materialize(K.indels_from_reads(r, t.fasta_lines()))
    return t, r, cand


def realignment_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Merged spans of indel candidates and the reads touching them (at most 3 kb)."""
    _, r, cand = _parts(spark, folder)
    return RA.realignment_targets(r, cand)


def target_consensuses(spark: SparkSession, folder: str) -> DataFrame:
    """Best-supported candidates per target spliced into its reference."""
    t, r, cand = _parts(spark, folder)
    cons = RA.target_consensuses(RA.realignment_targets(r, cand), cand, t.fasta_lines())
    return cons.select("contig", "target_start", "consensus_rank", "pos", "ref", "alt", "bases")


def score_consensuses(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest gapless placement of every target read on every consensus."""
    t, r, cand = _parts(spark, folder)
    targets = materialize(RA.realignment_targets(r, cand))
    cons = materialize(RA.target_consensuses(targets, cand, t.fasta_lines()))
    return RA.score_consensuses(r, cons, t.fasta_lines()).select(
        "contig", "target_start", "consensus_rank", "read_name", "flag", "best_offset", "cost", "baseline_cost")


def realign_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Reads rewritten around accepted consensuses; unchanged reads pass through."""
    t = tables(spark, folder)
    out = RA.realign_indels(reads(spark, folder), t.fasta_lines())
    return out.select("read_name", "flag", "read_group", "contig", "start_pos", "end_pos", "cigar",
                      "old_start", "old_cigar")


def realign_known_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Reads realigned around known indels, also written as a read table."""
    t = tables(spark, folder)
    known = K.indels_from_known(t.known_variants(), t.fasta_lines())
    path = job_folder(spark, "realigned")
    RA.realign_indels(reads(spark, folder), t.fasta_lines(), known).write.parquet(path)
    return spark.read.parquet(path).select(
        "read_name", "read_group", "flag", "contig", "start_pos", "end_pos", "cigar", F.coalesce("old_start", "start_pos").alias("old_start_pos"),
        F.coalesce("old_cigar", "cigar").alias("old_cigar"), F.col("old_cigar").isNotNull().alias("realigned"))
