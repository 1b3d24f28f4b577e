"""Mate pairing: consistency checks, mate-field repair, discordant pairs, insert sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions import flags as FL
from helixframe.functions.rows import distinct_rows
from helixframe.sources.alignments import read_group_info

TEMPLATE = ["read_group", "read_name"]


def _template_join(left: DataFrame, right: DataFrame):
    return left["read_group"].eqNullSafe(right["_rg"]) & (left["read_name"] == right["_name"])


def _mates(primary: DataFrame, fields: list[str]) -> DataFrame:
    """Per template: counts of first/second mates and the two mates' fields."""
    first_only = FL.has(FL.FIRST) & FL.lacks(FL.SECOND)
    second_only = FL.has(FL.SECOND) & FL.lacks(FL.FIRST)
    rec = F.struct(*[F.col(c) for c in fields])
    return primary.groupBy(*TEMPLATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(FL.has(FL.FIRST)).alias("n_first"),
        F.count_if(FL.has(FL.SECOND)).alias("n_second"),
        F.count_if(first_only).alias("n_first_only"),
        F.count_if(second_only).alias("n_second_only"),
        F.bool_or(FL.has(FL.PAIRED)).alias("any_paired"),
        F.max(F.when(first_only, rec)).alias("m1"),
        F.max(F.when(second_only, rec)).alias("m2"))


def mate_consistency_report(reads: DataFrame) -> DataFrame:
    """Templates whose primary records disagree; one row per template and problem."""
    fields = ["flag", "contig", "start_pos", "mate_contig", "mate_start"]
    prim = distinct_rows(reads.filter(FL.primary()), keep=TEMPLATE + fields)
    t = _mates(prim, fields)
    one_each = (F.col("n") == 2) & (F.col("n_first_only") == 1) & (F.col("n_second_only") == 1)
    m1, m2 = F.col("m1"), F.col("m2")

    def pos_ok(a, b):
        return a["mate_contig"].eqNullSafe(b["contig"]) & a["mate_start"].eqNullSafe(b["start_pos"])

    def strand_ok(a, b):
        return FL.has(FL.MATE_REVERSE, a["flag"]) == FL.has(FL.REVERSE, b["flag"])
    problems = F.array(
        F.when(F.col("any_paired") & (F.col("n") < 2), F.lit("missing_mate")),
        F.when((F.col("n_first") > 1) | (F.col("n_second") > 1), F.lit("extra_primary")),
        F.when(one_each & ~(pos_ok(m1, m2) & pos_ok(m2, m1)), F.lit("mate_position")),
        F.when(one_each & ~(strand_ok(m1, m2) & strand_ok(m2, m1)), F.lit("mate_strand")))
    return (t.select(*TEMPLATE, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


def fix_mate_information(reads: DataFrame) -> DataFrame:
    """Make primary reads' mate fields agree with their mate's record.

    Applies to templates with exactly two distinct primary rows, one first and
    one second mate; every other row passes unchanged.
    """
    fields = ["flag", "contig", "start_pos", "end_pos"]
    prim = distinct_rows(reads.filter(FL.primary()), keep=TEMPLATE + fields)
    t = _mates(prim, fields).filter((F.col("n") == 2) & (F.col("n_first_only") == 1)
                                    & (F.col("n_second_only") == 1))
    t = t.select(F.col("read_group").alias("_rg"), F.col("read_name").alias("_name"), "m1", "m2")
    j = reads.join(t, _template_join(reads, t), "left")
    is_first = FL.primary() & FL.has(FL.FIRST) & FL.lacks(FL.SECOND) & F.col("m1").isNotNull()
    is_second = FL.primary() & FL.has(FL.SECOND) & FL.lacks(FL.FIRST) & F.col("m2").isNotNull()
    fixable = is_first | is_second
    mate = F.when(is_first, F.col("m2")).otherwise(F.col("m1"))
    mate_flag = mate["flag"]
    flag = FL.set_bit(F.col("flag"), FL.MATE_REVERSE, FL.has(FL.REVERSE, mate_flag))
    flag = FL.set_bit(flag, FL.MATE_UNMAPPED, FL.has(FL.UNMAPPED, mate_flag))
    both_mapped = (FL.lacks(FL.UNMAPPED) & FL.lacks(FL.UNMAPPED, mate_flag)
                   & F.col("contig").isNotNull() & (F.col("contig") == mate["contig"]))
    size = F.greatest(F.col("end_pos"), mate["end_pos"]) - F.least(F.col("start_pos"), mate["start_pos"])
    leftmost = ((F.col("start_pos") < mate["start_pos"])
                | ((F.col("start_pos") == mate["start_pos"]) & is_first))
    tlen = F.when(both_mapped, F.when(leftmost, size).otherwise(-size)).otherwise(F.lit(0).cast("long"))
    return j.select(
        "read_name", "read_group",
        F.when(fixable, flag).otherwise(F.col("flag")).alias("flag"),
        "contig", "start_pos",
        F.when(fixable, mate["contig"]).otherwise(F.col("mate_contig")).alias("mate_contig"),
        F.when(fixable, mate["start_pos"]).otherwise(F.col("mate_start")).alias("mate_start"),
        F.when(fixable, tlen).otherwise(F.col("template_length")).alias("template_length"))


def discordant_pairs(reads: DataFrame, read_groups: DataFrame, distance_factor: float = 3.0) -> DataFrame:
    """Pairs on different contigs or further apart than 3x the expected insert size."""
    good = (FL.primary() & FL.lacks(FL.UNMAPPED | FL.DUPLICATE) & (F.col("mapq") >= 20))
    r = distinct_rows(reads.filter(good), keep=TEMPLATE + ["flag", "contig", "start_pos", "template_length"])
    rec = F.struct("contig", "start_pos", "template_length")
    t = r.groupBy(*TEMPLATE).agg(F.min(F.when(FL.has(FL.FIRST), rec)).alias("m1"),
                                 F.min(F.when(FL.has(FL.SECOND), rec)).alias("m2"))
    t = t.filter(F.col("m1").isNotNull() & F.col("m2").isNotNull())
    size = read_group_info(read_groups).select("read_group", "insert_size")
    t = t.join(size, "read_group", "left")
    reason = (F.when(F.col("m1.contig") != F.col("m2.contig"), F.lit("contig"))
               .when(F.col("insert_size").isNotNull()
                     & (F.abs(F.col("m1.template_length")) > distance_factor * F.col("insert_size")),
                     F.lit("distance")))
    return (t.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*TEMPLATE, F.col("m1.contig").alias("contig1"), F.col("m1.start_pos").alias("start1"),
                    F.col("m2.contig").alias("contig2"), F.col("m2.start_pos").alias("start2"), "reason"))


def insert_size_metrics(reads: DataFrame) -> DataFrame:
    """Insert-size summary per read group from first mates of mapped pairs."""
    keep = (FL.primary() & FL.has(FL.PAIRED) & FL.has(FL.FIRST) & FL.lacks(FL.UNMAPPED | FL.MATE_UNMAPPED)
            & (F.col("contig") == F.col("mate_contig")) & FL.lacks(FL.DUPLICATE)
            & (F.col("template_length") != 0))
    r = distinct_rows(reads.filter(keep), keep=TEMPLATE + ["flag", "start_pos", "mate_start",
                                                           "template_length"])
    fwd_first = FL.lacks(FL.REVERSE) & FL.has(FL.MATE_REVERSE)
    rev_first = FL.has(FL.REVERSE) & FL.lacks(FL.MATE_REVERSE)
    fr = F.coalesce((fwd_first & (F.col("start_pos") <= F.col("mate_start")))
                    | (rev_first & (F.col("mate_start") <= F.col("start_pos"))), F.lit(False))
    t = r.groupBy(*TEMPLATE).agg(F.min(F.struct(F.abs("template_length").alias("size"),
                                                fr.alias("fr"))).alias("v"))
    t = t.select("read_group", F.col("v.size").alias("size"), F.col("v.fr").alias("fr"))
    hist = t.groupBy("read_group", "size").agg(F.count(F.lit(1)).alias("k"), F.count_if("fr").alias("k_fr"))
    w = Window.partitionBy("read_group").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("read_group")
    hist = (hist.withColumn("cum", F.sum("k").over(w)).withColumn("total", F.sum("k").over(wall)))
    median = (hist.filter(F.col("cum") >= F.ceil(F.col("total") / 2.0))
              .groupBy("read_group").agg(F.min("size").alias("median_size")))
    summary = hist.groupBy("read_group").agg(
        F.sum("k").cast("long").alias("n"), F.min("size").cast("long").alias("min_size"),
        F.max("size").cast("long").alias("max_size"),
        (F.sum(F.col("size") * F.col("k")) / F.sum("k")).alias("mean_size"),
        F.sum("k_fr").cast("long").alias("n_fr"))
    return (summary.join(median, summary["read_group"].eqNullSafe(median["read_group"]))
            .select(summary["read_group"], "n", "min_size", "max_size",
                    median["median_size"].cast("long").alias("median_size"), "mean_size", "n_fr"))


def late_lane_report(read_groups: DataFrame, reads: DataFrame, late_days: int = 90) -> DataFrame:
    """Lanes that joined their library more than ``late_days`` after its first run."""
    info = read_group_info(read_groups).filter(F.col("library").isNotNull() & F.col("run_date").isNotNull())
    first = info.groupBy("library").agg(F.min("run_date").alias("first_run"))
    counts = reads.groupBy("read_group").agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    days = F.floor((F.unix_micros("run_date") - F.unix_micros("first_run")) / F.lit(86400 * 1000000)).cast("long")
    return (info.join(first, "library").join(counts, "read_group", "left")
            .select("read_group", "library", "run_date", days.alias("days_after_first"),
                    (days > late_days).alias("is_late"),
                    F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records")))
