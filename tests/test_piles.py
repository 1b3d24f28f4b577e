"""Sums over bases and haplotype assembly without rows per base or edge, on reads made up for these tests."""

from __future__ import annotations

import re

from helixframe.operators import coverage

READS = "sample string, contig string, start_pos long, cigar string, sequence string, qual string, read_name string, flag int, read_group string, mapq int, end_pos long"
GENOME = [(1, ">c"), (2, "A" * 1200)]


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_activity_makes_no_row_per_base(spark):
    lines = spark.createDataFrame(GENOME, "line_no long, text string")
    reads = spark.createDataFrame([("s", "c", 995, "2S4M1D4M", "GGAAACAAAA", "?" * 10, "r", 0, "g", 60, 1004)] * 2
                                  + [("s", "c", 995, None, "GG", "??", "placed at its mate", 0, "g", 60, 997)], READS)
    found = coverage.activity_profile(reads, lines)
    # The soft clip at 995, the C at 998 (also before the deletion).
    assert sorted((r.pos, r.depth, r.non_ref) for r in found.collect()) == [(p, 2, 2 * (p in (995, 998))) for p in range(995, 1004)]
    assert "FlatMapGroupsInArrow" in plan(found)


def test_repeats_are_found_without_a_shuffle_of_their_own(spark):
    lines = spark.createDataFrame(GENOME, "line_no long, text string")
    # A read over two chunks, its exact repeat, and one that differs in a column that isn't needed here.
    row = ("s", "c", 998, "4M", "AACA", "????", "r", 0, "g", 60, 1002)
    reads = spark.createDataFrame([row, row, (*row[:9], 50, 1002)], READS)
    found = coverage.activity_profile(coverage.calling_reads(reads), lines, once=True)
    assert sorted((r.pos, r.depth, r.non_ref) for r in found.collect()) == [(p, 2, 2 * (p == 1000)) for p in range(998, 1002)]
    shuffled = re.findall(r"Exchange hashpartitioning\([^)]*\)", found._jdf.queryExecution().executedPlan().toString())
    assert any("chunk#" in by for by in shuffled) and not any("_fp#" in by for by in shuffled)
