"""Duplicate marking.

Templates are summarised by library, unclipped 5' ends, strands and a quality
score.  Pairs compete on both ends, lone reads on their one end; the best
template of each group keeps its reads unflagged.  Winners are found with
``min(struct(-score, read_name, read_group))`` aggregations, which combine
map-side, so a signature shared by a huge number of templates never gathers
into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.functions.rows import distinct_rows, fingerprint
from helixframe.operators.piles import letters
from helixframe.session import materialize, ship_package
from helixframe.sources.alignments import read_group_info

MIN_SCORE_QUALITY = 15

SIGNATURE_COLUMNS = ["read_group", "read_name", "library", "is_pair", "contig1", "five_prime1",
                     "strand1", "contig2", "five_prime2", "strand2", "score"]


def _quality_sums(qual: pa.Array) -> pa.Array:
    """Per read, the sum of its base qualities of at least ``MIN_SCORE_QUALITY``."""
    found, starts = letters(qual)
    values = found.astype(np.int64) - 33
    sums = np.append(0, np.cumsum(np.where(values >= MIN_SCORE_QUALITY, values, 0)))
    return pa.array(np.diff(sums[starts]), pa.int64())


def read_ends(reads: DataFrame) -> DataFrame:
    """Distinct mapped primary reads with their strand, unclipped 5' end and score.

    Qualities are summed before repeats are looked for, so they are not shuffled.
    """
    ship_package(reads.sparkSession)
    base = reads.filter(FL.primary_mapped())
    reverse = FL.has(FL.REVERSE)
    five = F.when(reverse, F.col("end_pos") - 1 + C.trailing_clip("cigar")).otherwise(
        F.col("start_pos") - C.leading_clip("cigar"))
    score = F.arrow_udf(_quality_sums, "long")
    return base.select("read_group", "read_name", "flag", "contig", F.when(reverse, "-").otherwise("+").alias("strand"),
                       five.cast("long").alias("five_prime"), score("qual").alias("score"),
                       fingerprint(base).alias("_fp")).dropDuplicates().drop("_fp")


def template_signatures(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """One row per template (read_group, read_name) of mapped primary reads.

    A template with exactly two mapped reads is a pair whose ends are ordered
    by (contig, five_prime, strand); any other is lone and keeps its smallest
    end.  ``score`` sums the template's base qualities of at least 15.
    """
    ends = read_ends(reads)
    end = F.struct(F.col("contig").alias("c"), F.col("five_prime").alias("f"), F.col("strand").alias("s"))
    t = ends.groupBy("read_group", "read_name").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum("score").cast("long").alias("score"),
        F.min(end).alias("e1"), F.max(end).alias("e2"))
    is_pair = F.col("n_reads") == 2
    lib = read_group_info(read_groups).select("read_group", "library")
    t = t.join(lib, "read_group", "left")
    return t.select(
        "read_group", "read_name", "library", is_pair.alias("is_pair"),
        F.col("e1.c").alias("contig1"), F.col("e1.f").alias("five_prime1"), F.col("e1.s").alias("strand1"),
        F.when(is_pair, F.col("e2.c")).alias("contig2"), F.when(is_pair, F.col("e2.f")).alias("five_prime2"),
        F.when(is_pair, F.col("e2.s")).alias("strand2"), "score", "n_reads")


def duplicate_templates(signatures: DataFrame) -> DataFrame:
    """Signatures with ``is_duplicate``: every template but the best of its group.

    Pairs group on (library, end1, end2).  A lone template loses when a pair of
    its library has either end equal to its end; the others group on
    (library, end1).  Highest score wins, ties to the smallest
    (read_name, read_group).  Signatures are stored, as each of these steps reads them.
    """
    group = ["is_pair", "library", "contig1", "five_prime1", "strand1", "contig2", "five_prime2", "strand2"]
    signatures = materialize(signatures.withColumn("_group", fingerprint(signatures, group)))
    rank = F.struct((-F.col("score")).alias("neg_score"), F.col("read_name").alias("name"),
                    F.col("read_group").alias("rg"))
    best = signatures.groupBy("_group").agg(F.min(rank).alias("_best"))

    end = ["library", "contig1", "five_prime1", "strand1"]
    ends = [F.struct(*[F.col(f"{c}{i}").alias(f"{c}1") for c in ("contig", "five_prime", "strand")]) for i in (1, 2)]
    pair_ends = signatures.filter("is_pair").select("library", F.inline(F.array(*ends))).distinct()
    lone = signatures.filter(~F.col("is_pair")).select("_group", *end).distinct()
    same = lone["library"].eqNullSafe(pair_ends["library"])
    for c in end[1:]:
        same = same & (lone[c] == pair_ends[c])
    beaten = lone.join(pair_ends, same, "left_semi").select("_group", F.lit(True).alias("_beaten"))

    is_best = (F.col("read_name") == F.col("_best.name")) & F.col("read_group").eqNullSafe(F.col("_best.rg"))
    return (signatures.join(best.join(beaten, "_group", "left"), "_group")
            .withColumn("is_duplicate", F.col("_beaten").isNotNull() | ~is_best).drop("_group", "_best", "_beaten"))


def apply_duplicate_flags(reads: DataFrame, templates: DataFrame) -> DataFrame:
    """Clear 0x400 on every row, then set it on mapped primary reads of losing templates.

    One output row per input row.
    """
    losers = (templates.filter("is_duplicate").select(
        F.col("read_group").alias("_rg"), F.col("read_name").alias("_name"), F.lit(True).alias("_lost")))
    cond = reads["read_group"].eqNullSafe(losers["_rg"]) & (reads["read_name"] == losers["_name"])
    j = reads.join(losers, cond, "left")
    lost = F.coalesce(F.col("_lost"), F.lit(False)) & FL.primary_mapped()
    return j.withColumn("flag", FL.set_bit(F.col("flag"), FL.DUPLICATE, lost)).drop("_rg", "_name", "_lost")


def mark_duplicates(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Flag reads of all but the best template per signature; no row is removed."""
    templates = duplicate_templates(template_signatures(reads, read_groups))
    return apply_duplicate_flags(reads, templates)


def duplicate_metrics(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Per-library duplication counts and rate (exact repeats count once)."""
    templates = duplicate_templates(template_signatures(reads, read_groups))
    t = templates.groupBy("library").agg(
        F.sum(F.when(~F.col("is_pair"), F.col("n_reads")).otherwise(0)).cast("long").alias("unpaired_reads"),
        F.count_if("is_pair").cast("long").alias("read_pairs"),
        F.sum(F.when(~F.col("is_pair") & F.col("is_duplicate"), F.col("n_reads")).otherwise(0))
         .cast("long").alias("unpaired_duplicates"),
        F.count_if(F.col("is_pair") & F.col("is_duplicate")).cast("long").alias("pair_duplicates"))
    lib = read_group_info(read_groups).select("read_group", "library")
    other = distinct_rows(reads.filter(FL.has(FL.SECONDARY | FL.SUPPLEMENTARY)
                                       | FL.has(FL.UNMAPPED)), keep=["read_group", "flag"])
    other = other.join(lib, "read_group", "left").groupBy("library").agg(
        F.count_if(FL.has(FL.SECONDARY | FL.SUPPLEMENTARY)).cast("long").alias("secondary_or_supplementary"),
        F.count_if(FL.primary() & FL.has(FL.UNMAPPED)).cast("long").alias("unmapped"))
    m = t.join(other, t["library"].eqNullSafe(other["library"]), "full")
    m = m.select(F.coalesce(t["library"], other["library"]).alias("library"),
                 *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                   for c in ["unpaired_reads", "read_pairs", "secondary_or_supplementary", "unmapped",
                             "unpaired_duplicates", "pair_duplicates"]])
    divisor = F.col("unpaired_reads") + 2 * F.col("read_pairs")
    return m.withColumn("percent_duplication", F.when(
        divisor > 0, (F.col("unpaired_duplicates") + 2 * F.col("pair_duplicates")) / divisor))


def estimated_library_size(n_pairs: F.Column, unique_pairs: F.Column, iterations: int = 200) -> F.Column:
    """X > 0 solving C/X = 1 - exp(-N/X), by bisection in log space; floor of it.

    Null when C >= N or C = 0.
    """
    n = n_pairs.cast("double")
    c = unique_pairs.cast("double")

    def f(x):
        return c / x - 1.0 + F.exp(-n / x)

    start = F.struct(F.log(c).alias("lo"), (F.log(c) + F.lit(40.0)).alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        pos = f(F.exp(mid)) > 0
        return F.struct(F.when(pos, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(pos, acc["hi"]).otherwise(mid).alias("hi"))
    root = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    value = F.floor(F.exp((root["lo"] + root["hi"]) / 2.0)).cast("long")
    return F.when((unique_pairs > 0) & (unique_pairs < n_pairs), value)


def library_complexity(metrics: DataFrame) -> DataFrame:
    """Estimated distinct molecules per library from pair duplication."""
    unique = F.col("read_pairs") - F.col("pair_duplicates")
    return metrics.select("library", "read_pairs", unique.alias("unique_pairs"),
                          estimated_library_size(F.col("read_pairs"), unique).alias("estimated_size"))


def approx_distinct_templates(reads: DataFrame, read_groups: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct templates and start signatures per library.

    HyperLogLog++ sketches merge map-side; ``rsd=0.005`` keeps 2% within four
    standard deviations.
    """
    lib = read_group_info(read_groups).select("read_group", "library")
    r = reads.filter(FL.primary_mapped()).select("read_group", "read_name", "contig", "start_pos", "flag")
    r = r.join(lib, "read_group", "left")
    sig = F.concat_ws("|", "contig", F.col("start_pos").cast("string"),
                      FL.has(FL.REVERSE).cast("int").cast("string"))
    return r.groupBy("library").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("read_name", rsd).cast("long").alias("templates"),
        F.approx_count_distinct(sig, rsd).cast("long").alias("signatures"))


def downsample_templates(reads: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each template (read_group, read_name) with probability ``fraction``.

    The decision is a hash of the seed and the template key, so all records of
    a template go together and the result does not depend on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.coalesce("read_group", F.lit("\u0000")), F.col("read_group").isNull(),
                   "read_name")
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return reads.filter(u < fraction)
