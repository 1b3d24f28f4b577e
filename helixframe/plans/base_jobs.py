"""Jobs that expand reads to bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import bases as BS
from helixframe.operators import intervals as IV
from helixframe.plans.common import reads, tables
from helixframe.sources.vcf import known_sites_table


def aligned_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Every aligned base of placed primary reads with position, quality and strand."""
    return BS.aligned_bases(reads(spark, folder))


def md_reference_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Reference bases that reads differ from, recovered from CIGAR and MD alone."""
    return BS.md_reference_bases(reads(spark, folder))


def overlap_join_reads_known(spark: SparkSession, folder: str) -> DataFrame:
    """Placed reads paired with the known-variant records they overlap."""
    r = reads(spark, folder).filter("end_pos IS NOT NULL").select(
        "read_name", "flag", "contig", "start_pos", "end_pos")
    sites = known_sites_table(tables(spark, folder).known_variants())
    pairs = IV.overlap_join(r, sites, ("contig", "start_pos", "end_pos"), ("chrom", "site_start", "site_end"))
    return pairs.select("read_name", "flag", "contig", "start_pos", "end_pos", "source", "site_pos", "ref", "alt")
