"""Genomic interval operators: overlap join, interval merge and bounded top-k.

Spark has no range join, so overlaps are found by cutting both sides into
fixed-width bins, joining on (contig, bin) and keeping each pair only in the
bin that holds the later of the two starts, which makes every pair appear
once without a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bins(start: F.Column, end: F.Column, bin_size: int) -> F.Column:
    return F.sequence(F.floor(start / bin_size), F.floor((F.greatest(end, start + 1) - 1) / bin_size))


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str, str],
                 right_span: tuple[str, str, str], how: str = "inner",
                 bin_size: int = 1000) -> DataFrame:
    """Pairs of rows whose half-open spans overlap on the same contig.

    ``left_span`` and ``right_span`` name (contig, start, end) columns.  Spans
    that only touch do not overlap.  ``how`` is ``inner``, ``left_semi`` or
    ``left_anti``.  Column names of the two sides must differ.
    """
    lc, ls, le = left_span
    rc, rs, re = right_span
    lb = left.withColumn("_lbin", F.explode(_bins(F.col(ls), F.col(le), bin_size)))
    rb = right.withColumn("_rbin", F.explode(_bins(F.col(rs), F.col(re), bin_size)))
    overlap = (lb[lc] == rb[rc]) & (lb["_lbin"] == rb["_rbin"]) & (lb[ls] < rb[re]) & (rb[rs] < lb[le])
    owner = F.floor(F.greatest(lb[ls], rb[rs]) / bin_size) == lb["_lbin"]
    if how == "inner":
        return lb.join(rb, overlap & owner, "inner").drop("_lbin", "_rbin")
    if how in ("left_semi", "left_anti"):
        # Rows are keyed by a fingerprint of all their columns: exact repeats
        # share it and also share their overlaps, so the key is exact.
        from helixframe.functions.rows import fingerprint
        keyed = left.withColumn("_row", fingerprint(left))
        lb = keyed.withColumn("_lbin", F.explode(_bins(F.col(ls), F.col(le), bin_size)))
        overlap = ((lb[lc] == rb[rc]) & (lb["_lbin"] == rb["_rbin"]) & (lb[ls] < rb[re]) & (rb[rs] < lb[le]))
        hits = lb.join(rb, overlap, "left_semi").select("_row").distinct()
        return keyed.join(hits, "_row", how).drop("_row")
    raise ValueError(f"unsupported join type {how}")


def merge_intervals(df: DataFrame, keys: list[str], start: str = "start_pos", end: str = "end_pos",
                    adjacent: bool = True, bin_size: int = 100_000,
                    count_col: str | None = None) -> DataFrame:
    """Merge overlapping (and, if ``adjacent``, touching) intervals per key.

    Two levels: intervals are first merged within fixed bins of their start
    (many small window tasks), then the far fewer bin-level results are merged
    per key.  Returns keys, start, end and, when ``count_col`` is given, the
    number of input intervals merged into each output.
    """
    def merge(frame: DataFrame, part: list[str], weight: str) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
        prev_end = F.max(end).over(w)
        gap = (F.col(start) > prev_end) if adjacent else (F.col(start) >= prev_end)
        frame = frame.withColumn("_new", F.when(prev_end.isNull() | gap, 1).otherwise(0))
        w2 = Window.partitionBy(*part).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
        frame = frame.withColumn("_grp", F.sum("_new").over(w2))
        return frame.groupBy(*part, "_grp").agg(F.min(start).alias(start), F.max(end).alias(end),
                                                F.sum(weight).alias(weight))
    weighted = df.select(*keys, start, end, F.lit(1).cast("long").alias("_w"))
    first = weighted.withColumn("_b", F.floor(F.col(start) / bin_size))
    first = merge(first, keys + ["_b"], "_w").drop("_grp", "_b")
    out = merge(first, keys, "_w").drop("_grp")
    if count_col:
        return out.withColumnRenamed("_w", count_col)
    return out.drop("_w")


def top_k_per_group(df: DataFrame, groups: list[str], order: list[F.Column], k: int,
                    rank_col: str = "rank", salt: F.Column | None = None, buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, ranked 1..k.

    A hot group is never sorted in one task: rows are first cut by a salt into
    ``buckets`` sub-groups, each keeps its own top ``k``, and only those
    ``buckets * k`` candidates per group are ranked together.  ``order`` must
    be a total order for the result to be deterministic.
    """
    salt = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    df = df.withColumn("_salt", F.pmod(salt, F.lit(buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    cand = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
