"""Distributed running sums.

A running sum ordered along a contig (or along a file) would put a whole
contig into one window task.  Here the order is cut into fixed-width buckets:
bucket totals (a small table) get their prefix first, then each bucket runs
its own window, so the work spreads over ``contigs x buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, value: str, order: str, out: str,
                partition: list[str] | None = None, tiebreak: list[str] | None = None,
                bucket_width: int = 1 << 16, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows at or before this one.

    Rows are ordered by ``order`` (then ``tiebreak``) within ``partition``.
    ``order`` must be a non-negative integer column.
    """
    part = list(partition or [])
    ties = list(tiebreak or [])
    df = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    totals = df.groupBy(*part, "_bucket").agg(F.sum(value).alias("_btotal"))
    wb = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_bprefix", F.coalesce(F.sum("_btotal").over(wb), F.lit(0)))
    end = Window.currentRow if inclusive else -1
    wi = (Window.partitionBy(*part, "_bucket").orderBy(order, *ties)
          .rowsBetween(Window.unboundedPreceding, end))
    df = df.withColumn("_inner", F.coalesce(F.sum(value).over(wi), F.lit(0)))
    return (df.join(totals.select(*part, "_bucket", "_bprefix"), part + ["_bucket"])
              .withColumn(out, (F.col("_inner") + F.col("_bprefix")).cast("long"))
              .drop("_bucket", "_inner", "_bprefix"))
