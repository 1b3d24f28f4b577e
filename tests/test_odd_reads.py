"""Reads without qualities, short reads and unplaced reads."""

from __future__ import annotations

import os
from helixframe.operators.sorting import coordinate_ranks
from helixframe.plans import realign_jobs


def test_reads_without_contig_are_sorted_by_name(spark):
    rows = [("b", 0, None, 1), ("a", 4, None, 9), ("a", 0, None, 99), ("z", 0, "c1", 5)]
    reads = spark.createDataFrame(rows, "read_name string, flag int, contig string, start_pos long")
    contigs = spark.createDataFrame([("c1", 0)], "contig string, contig_index int")
    ranked = sorted(coordinate_ranks(reads, contigs).collect(), key=lambda r: r["rank"])
    assert [(r.read_name, r.flag) for r in ranked] == [("z", 0), ("a", 0), ("a", 4), ("b", 0)]


def test_reads_without_qualities_are_scored(spark, data_dir):
    assert realign_jobs.score_consensuses(spark, os.path.join(data_dir, "odd")).count() > 0
