"""Text files as numbered lines, whatever the splits in which they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows (file_name, line_no, text) of text files, numbered from 1 within each file.

    A split's lines come in order, so they are counted within their split, and splits
    are put in order by their place in the file. Lines end with a line feed; a carriage
    return before it stays part of the text. ``file_name`` is the last part of the path.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
    own = Window.partitionBy("path", "split").orderBy("place")
    sizes = lines.groupBy("path", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("path", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (lines.withColumn("n", F.row_number().over(own)).join(sizes, ["path", "split"])
            .select("file_name", (F.col("before") + F.col("n")).alias("line_no"), F.col("value").alias("text")))
