"""Jobs that are stopped part-way, go on afterwards and give the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from helixframe.operators.reads import flagstat
from helixframe.plans.common import reads
from helixframe.plans.duplicate_jobs import mark_duplicates
from helixframe.sources.alignments import flatten
from helixframe.streaming import jobs as streaming
from tests.conftest import scale_folder


class Stopped(Exception):
    pass


def stop(*_args, **_kwargs):
    raise Stopped


def rows(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_stream_counts_files_once_over_restarts(spark, data_dir, tmp_path):
    folder, source = scale_folder(data_dir, "sf0.001"), tmp_path / "arriving"
    table, groups = spark.read.parquet(f"{folder}/alignments.parquet"), spark.read.parquet(f"{folder}/read_groups.parquet")
    for part in range(3):
        table.where(f"pmod(hash(read_name), 3) = {part}").coalesce(1).write.mode("append").parquet(str(source))
        streaming.streaming_flagstat(spark, str(source), groups, str(tmp_path / "state"), str(tmp_path / "result"))
        found = streaming.latest_result(spark, str(tmp_path / "result"))
        expected = flagstat(flatten(spark.read.schema(table.schema).parquet(str(source))), groups)
        assert rows(found, *streaming.FLAGSTAT_COLUMNS) == rows(expected, *streaming.FLAGSTAT_COLUMNS)
    assert expected.agg({"total": "sum"}).first()[0] == reads(spark, folder).count()


def test_small_files_are_streamed_together(spark, data_dir, tmp_path):
    folder = scale_folder(data_dir, "sf0.001")
    table, groups = spark.read.parquet(f"{folder}/alignments.parquet"), spark.read.parquet(f"{folder}/read_groups.parquet")
    table.repartition(5).write.parquet(str(tmp_path / "arrived"))
    streaming.streaming_flagstat(spark, str(tmp_path / "arrived"), groups, str(tmp_path / "state"), str(tmp_path / "result"))
    assert len(list((tmp_path / "result").glob("epoch=*"))) == 1
    expected = flagstat(flatten(table), groups)
    assert rows(streaming.latest_result(spark, str(tmp_path / "result")), *streaming.FLAGSTAT_COLUMNS) == rows(expected, *streaming.FLAGSTAT_COLUMNS)
