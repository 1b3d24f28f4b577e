"""Access to a folder of input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe import schemas


class Tables:
    """Loads the input tables of one data set with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        schema = schemas.INPUT_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def alignments(self) -> DataFrame:
        return self.load("alignments")

    def read_groups(self) -> DataFrame:
        return self.load("read_groups")

    def sam_lines(self) -> DataFrame:
        return self.load("sam_lines")

    def fasta_lines(self) -> DataFrame:
        return self.load("fasta_lines")

    def known_variants(self) -> DataFrame:
        return self.load("known_variants")
