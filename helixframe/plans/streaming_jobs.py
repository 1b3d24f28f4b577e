"""Streaming report jobs run over the alignments table until it has all arrived.

Progress, state and results lie under ``base``; with the same one, a job goes on where it
stopped. By default a new folder is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.plans.common import tables
from helixframe.session import job_folder
from helixframe.sources import fasta
from helixframe.streaming import jobs as S


def _source_glob(t) -> str:
    """The alignments file as a glob, which the file stream source accepts."""
    path = t.path("alignments")
    return path[:-1] + "[" + path[-1] + "]"


def streaming_flagstat(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Flag counts per sample, maintained by a checkpointed streaming query."""
    t = tables(spark, folder)
    base = base or job_folder(spark, "streaming-flagstat")
    S.streaming_flagstat(spark, _source_glob(t), t.read_groups(), base + "/checkpoint", base + "/result")
    return S.latest_result(spark, base + "/result").select(*S.FLAGSTAT_COLUMNS)


def streaming_sample_coverage(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Aligned bases and reads per sample and contig, maintained by a streaming query."""
    t = tables(spark, folder)
    base = base or job_folder(spark, "streaming-coverage")
    lengths = fasta.contigs(t.fasta_lines())
    S.streaming_sample_coverage(spark, _source_glob(t), t.read_groups(), lengths, base + "/checkpoint",
                                base + "/result")
    return S.latest_result(spark, base + "/result")
