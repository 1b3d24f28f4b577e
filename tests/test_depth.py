"""Depth reports against counting every base of every read."""

from __future__ import annotations

import pytest

from helixframe.operators import coverage
from helixframe.operators import coverage as CV
from tests.conftest import scale_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return scale_folder(data_dir, request.param)


def test_runs_cross_borders_of_buckets(spark):
    """One read of 10 bases on a made-up contig of three million."""
    lines = spark.createDataFrame([(1, ">c"), (2, "A" * 1_500_000), (3, "N" * 5 + "A" * 1_500_000), (4, ">empty")], "line_no long, text string")
    reads = spark.createDataFrame([(None, "c", 2_097_147, "10M"), ("s", "c", 3_000_000, "3M1D40M")], "sample string, contig string, start_pos long, cigar string")
    found = sorted(map(tuple, CV.depth_runs(reads, lines).collect()), key=lambda r: (r[0] or "", r[2]))
    n, end = (1_500_000, 1_500_005, 0, "ref_n"), 3_000_005
    assert found == [(None, "c", 0, n[0], 0, "no_coverage"), (None, "c", *n), (None, "c", n[1], 2_097_147, 0, "no_coverage"),
                     (None, "c", 2_097_147, 2_097_157, 1, "low_coverage"), (None, "c", 2_097_157, end, 0, "no_coverage"),
                     ("s", "c", 0, n[0], 0, "no_coverage"), ("s", "c", *n), ("s", "c", n[1], 3_000_000, 0, "no_coverage"),
                     ("s", "c", 3_000_000, end, 1, "low_coverage")]


def test_bases_are_counted_where_their_reads_lie(spark):
    reads = spark.createDataFrame([("s", "c", 995, "10M", "ACGTACGTAC", "?" * 10)] * 2,
                                  "sample string, contig string, start_pos long, cigar string, sequence string, qual string")
    counts = coverage.pileup_allele_counts(reads)
    assert sorted((r.pos, r.a + r.c + r.g + r.t) for r in counts.collect()) == [(pos, 2) for pos in range(995, 1005)]
    plan = counts._jdf.queryExecution().sparkPlan().toString() + counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(contig" in plan and "hashpartitioning(sample" not in plan


def test_quantiles_come_from_counts_per_depth(spark):
    depth = spark.range(1, 300_001).selectExpr("'s' as sample", "id as depth").unionByName(
        spark.createDataFrame([(None, 7)], "sample string, depth long"))
    found = coverage.approx_depth_quantiles(depth)
    assert sorted((r.sample or "", r.level, r.depth, r.n_positions) for r in found.collect()) == [
        ("", 0.5, 7, 1), ("", 0.9, 7, 1), ("", 0.99, 7, 1),
        ("s", 0.5, 150_000, 300_000), ("s", 0.9, 270_000, 300_000), ("s", 0.99, 297_000, 300_000)]
    assert "percentile_approx" not in found._jdf.queryExecution().toString()
