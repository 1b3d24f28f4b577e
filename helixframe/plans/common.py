"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.sources.alignments import flatten
from helixframe.tables import Tables


def reads(spark: SparkSession, folder: str) -> DataFrame:
    """The alignments table in the flat read schema."""
    return flatten(Tables(spark, folder).alignments())


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
