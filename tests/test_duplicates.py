"""Duplicate marking on reads made up for these tests."""

from __future__ import annotations

from helixframe.operators import duplicates

READS = ("read_name string, flag int, contig string, start_pos long, end_pos long, cigar string, qual string, read_group string")
GROUPS = "read_group string, sample string, library string, platform string, run_date timestamp, insert_size int"


def test_templates_are_summarised_once(spark, tmp_path):
    # A pair, its worse copy, an exact repeat of one of its reads, lone reads at the pair's end and elsewhere.
    rows = [("best", 99, "c", 10, 14, "4M", "????", "g"), ("best", 147, "c", 50, 54, "4M", "????", "g"),
            ("best", 147, "c", 50, 54, "4M", "????", "g"),
            ("worse", 99, "c", 10, 14, "4M", "??//", "g"), ("worse", 147, "c", 50, 54, "4M", "????", "g"),
            ("lone", 0, "c", 10, 14, "4M", "IIII", "g"), ("alone", 0, "c", 11, 15, "4M", "++++", "g"),
            ("copy", 0, "c", 11, 15, "4M", None, "g"), ("other library", 0, "c", 10, 14, "4M", "????", None)]
    spark.createDataFrame(rows, READS).write.parquet(str(tmp_path / "reads"))
    groups = spark.createDataFrame([("g", "s", "l", "ILLUMINA", None, None)], GROUPS)
    marked = duplicates.mark_duplicates(spark.read.parquet(str(tmp_path / "reads")), groups)
    assert marked.count() == len(rows)
    assert {r.read_name for r in marked.collect() if r.flag & 0x400} == {"worse", "lone", "copy"}
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
