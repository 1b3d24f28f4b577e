"""BAM files in byte ranges of any size, and one record byte by byte."""

from __future__ import annotations

import random
import struct
from collections import Counter

import pytest

from helixframe.sources.bam import COLUMNS, _decoded, encoded, read_bam, write_bam

NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def made_rows(n: int) -> list[tuple]:
    """Reads made up for the test: short and very long ones, some without place, bases or group."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        size = rng.choice([0, 1, 50, 51, 100]) if i % 60 else 90_000
        bases, qual = "".join(rng.choices("ACGTN", k=size)) or None, "".join(map(chr, rng.choices(range(33, 75), k=size))) or None
        placed = size and rng.random() < 0.9
        start = rng.randrange(10_000) if placed else None
        rows.append((f"read:{i}", rng.randrange(4096), rng.choice(["c1", "c2"]) if placed else None, start, start + size + 2 if placed else None,
                     rng.randrange(256), f"{size}M2D3H" if placed else None, bases, qual, rng.choice([None, "c2"]),
                     rng.choice([None, 0, 77]), rng.randrange(-500, 500), rng.choice([None, "g.1"])))
    odd = [("no_start", 0, "c1", None, 9, 0, "3M", "ACG", None, None, None, 0, None), ("no_end", 0, "c1", 5, None, 0, "3M", "ACG", None, None, None, 0, None)]
    return rows + rows[:5] + odd


def test_ranges_of_any_size_give_all_rows_once(spark, tmp_path):
    rows = made_rows(4000)
    contigs = spark.createDataFrame([("c1", 10 ** 6), ("c2", 5)], "contig string, contig_length long")
    path = str(tmp_path / "reads")
    write_bam(spark.createDataFrame(rows, COLUMNS).coalesce(2), contigs, path, "@RG\tID:g.1\n", file_bytes=2_500_000)
    assert len(list((tmp_path / "reads").iterdir())) > 2
    for size in (50_011, 400_000, 1 << 30):
        assert Counter(map(tuple, read_bam(spark, path, size).collect())) == Counter(rows)
    with pytest.raises(FileExistsError):
        write_bam(spark.createDataFrame(rows[:1], COLUMNS), contigs, path)


def test_a_record_byte_by_byte():
    row = dict(zip(NAMES, ("r1", 99, "c2", 7, 10, 60, "1S3M", "ACGT", "!I5?", "c1", 20, -13, "g")))
    record = bytes.fromhex(
        "37000000" "01000000" "07000000" "03" "3c" "0000" "0200" "6300" "04000000" "00000000" "14000000" "f3ffffff"
        "723100" "14000000" "30000000" "1248" "0028141e" "52475a6700")
    record = struct.pack("<i", len(record) - 4) + record[4:]
    assert encoded(row, {"c1": 0, "c2": 1}) == record
    assert _decoded(record, ["c1", "c2"]) == tuple(row.values())
