"""Raw reads and FASTQ files from aligned reads."""

from __future__ import annotations

from pathlib import Path

from helixframe.operators.fastq import raw_pairs, raw_reads, write_fastq
from helixframe.plans.common import reads


def test_mates_have_the_same_place_in_both_files(spark, tmp_path):
    made = [(f"r{i:03}", flag, "g" if i % 3 else None, "ACGN", "abcd") for i in range(90) for flag in (0x41, 0x91)]
    made += [("alone", 0x41, "g", "AC", "ab"), ("single", 0, "g", "AC", "ab"), ("r001", 0x841, "g", "A", "a"),
             ("short", 0x41, "g", "AC", "a"), ("empty", 0, "g", "", ""), ("none", 0, "g", None, None)]
    pairs = raw_pairs(spark.createDataFrame(made, "read_name string, flag int, read_group string, sequence string, qual string"))
    assert raw_reads(pairs).count() == 182
    write_fastq(spark, pairs, f"{tmp_path}/fastq")
    names = {}
    for file in ("1", "2"):
        for group in Path(tmp_path, "fastq").glob("read_group=*"):
            parts = sorted(Path(group, f"file={file}").glob("part-*"))
            lines = "".join(p.read_text() for p in parts).splitlines()
            names[group.name, file] = [line.removesuffix(f"/{file}") for line in lines[::4]]
            assert set(lines[1::4]) == {"ACGN" if file == "1" else "NCGT"}
    groups = {group for group, _ in names}
    assert len(groups) == 2 and all(names[g, "1"] == names[g, "2"] for g in groups)
    assert sum(map(len, names.values())) == 180
    alone = "".join(p.read_text() for p in Path(tmp_path, "fastq").glob("read_group=g/file=unpaired/part-*"))
    assert sorted(alone.splitlines()[::4]) == ["@alone/1", "@single"]
