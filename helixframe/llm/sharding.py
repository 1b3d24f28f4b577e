"""A uniform shuffle of all documents into shards of equal counts."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import materialize

#: Source partitions of the shuffle, and parts into which each shard is sorted.
#: Both only bound what one task sorts; results are uniform for any number.
PARTS = 1024


def draw_hypergeometric(marked: int, total: int, drawn: int, rng: random.Random) -> int:
    """How many of ``marked`` out of ``total`` items are among ``drawn`` at random.

    Exact inversion that starts at the most likely number and goes outwards, so
    it takes about as many steps as the standard deviation.
    """
    low, high = max(0, drawn + marked - total), min(drawn, marked)
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))

    def log_choices(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    share = math.exp(log_choices(marked, mode) + log_choices(total - marked, drawn - mode) - log_choices(total, drawn))
    left = rng.random() - share
    down, up, below, above = mode, mode, share, share
    while left > 0 and (down > low or up < high):
        if up < high:
            above *= (marked - up) * (drawn - up) / ((up + 1) * (total - marked - drawn + up + 1))
            up, left = up + 1, left - above
            if left <= 0:
                return up
        if down > low:
            below *= down * (total - marked - drawn + down) / ((marked - down + 1) * (drawn - down + 1))
            down, left = down - 1, left - below
            if left <= 0:
                return down
    return mode


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each source partition sends to each shard in a uniform shuffle
    whose shards differ by one row at most: row sums are ``counts``."""
    rng, total = random.Random(seed), sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in counts:
        left, rest, row = count, total, []
        for s in range(shards):
            n = draw_hypergeometric(room[s], rest, left, rng) if left else 0
            rest -= room[s]
            room[s] -= n
            left -= n
            row.append(n)
        total -= count
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0 on, without gaps) to all rows.

    Every arrangement of rows is equally likely, and shard sizes differ by one at
    most. Rows are counted per source partition; a hypergeometric draw fixes how
    many of each go to which shard; each partition is permuted and dealt out by
    these numbers, and each shard is permuted again. Row order comes from hashes
    of the rows, so a recomputed task gives the same rows the same place.

    Nulls hash like values, and equal rows get places of their own. An empty table
    gives an empty result. Columns named shard or slot are replaced. Pass only the
    columns that should travel.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    order = [F.xxhash64(*columns, F.lit(f"{seed} {i}")) for i in range(2)]
    rows = materialize(docs.select(*columns).withColumns({"first order": order[0], "second order": order[1]}))
    part = F.pmod(F.col("first order"), F.lit(PARTS))
    counts = dict(rows.groupBy(part.cast("int")).count().collect())  # PARTS rows at most
    matrix = communication_matrix([counts.get(p, 0) for p in range(PARTS)], shards, seed)
    ends = [(p, [sum(row[:s + 1]) for s in range(shards)]) for p, row in enumerate(matrix)]
    ends = F.broadcast(spark.createDataFrame(ends, "part int, ends array<long>"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("first order", "second order"))
    dealt = (rows.withColumn("part", part.cast("int")).withColumn("place", place).join(ends, "part")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
             .withColumn("part", F.shiftrightunsigned("second order", 54)).drop("ends", "place"))
    dealt = materialize(dealt)
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    sizes = dealt.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("second order", "first order"))
    return (dealt.withColumn("within", within).join(sizes, ["shard", "part"])
            .select(*columns, "shard", (F.col("before") + F.col("within") - 1).alias("slot")))
