"""Jobs around duplicate marking and mate pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import duplicates as D
from helixframe.operators import mates as M
from helixframe.plans.common import reads, tables

MARKED_COLUMNS = ["read_name", "flag", "contig", "start_pos", "end_pos", "cigar", "mapq",
                  "read_group", "sequence", "qual"]


def template_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Library, unclipped 5' ends, strands and quality score per template."""
    t = tables(spark, folder)
    return D.template_signatures(reads(spark, folder), t.read_groups()).select(*D.SIGNATURE_COLUMNS)


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, with 0x400 set on reads of every non-best template."""
    t = tables(spark, folder)
    return D.mark_duplicates(reads(spark, folder), t.read_groups()).select(*MARKED_COLUMNS)


def duplicate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-library duplication counts and rate."""
    t = tables(spark, folder)
    return D.duplicate_metrics(reads(spark, folder), t.read_groups())


def library_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct molecules per library."""
    t = tables(spark, folder)
    return D.library_complexity(D.duplicate_metrics(reads(spark, folder), t.read_groups()))


def approx_distinct_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct template and start-signature counts per library."""
    t = tables(spark, folder)
    return D.approx_distinct_templates(reads(spark, folder), t.read_groups())


def downsample_templates(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% sample of templates, mates and repeats kept together."""
    return D.downsample_templates(reads(spark, folder), 0.1, seed=42).select(
        "read_name", "flag", "read_group", "contig", "start_pos")


def mate_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Templates whose primary records disagree about their mates."""
    return M.mate_consistency_report(reads(spark, folder))


def fix_mate_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mate fields, mate flag bits and template lengths made consistent."""
    return M.fix_mate_information(reads(spark, folder))


def discordant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose mates map to different contigs or unusually far apart."""
    t = tables(spark, folder)
    return M.discordant_pairs(reads(spark, folder), t.read_groups())


def insert_size_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-size distribution summary per read group."""
    return M.insert_size_metrics(reads(spark, folder))


def late_lane_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes added to a library long after its first run."""
    t = tables(spark, folder)
    return M.late_lane_report(t.read_groups(), reads(spark, folder))
