"""Hand-built rows covering boundaries, ties and nulls, checked against the
rules the operators implement (or against brute-force Python)."""

from __future__ import annotations

from pyspark.sql import Row

from helixframe import schemas
from helixframe.operators import duplicates as D
from helixframe.operators import intervals as IV
from helixframe.operators import mates as M
from helixframe.operators import reads as R
from helixframe.operators.normalize import left_normalize, trim_alleles

Q30 = "?"  # Phred+33 character of quality 30


def read_rows(spark, rows):
    defaults = {f.name: None for f in schemas.READS.fields}
    full = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schemas.READS)


def test_home_and_halo_bins(spark):
    spans = [(300, 400, 0, None), (9900, 10000, 0, None), (9901, 10001, 1, 0), (10000, 10100, 1, 0),
             (10300, 10400, 1, 0), (10301, 10401, 1, None), (9999, 10301, 1, None)]
    df = read_rows(spark, [dict(read_name=f"r{i}", flag=0, contig="c", start_pos=s, end_pos=e, mapq=60)
                           for i, (s, e, _, _) in enumerate(spans)])
    home = {r.read_name: r.bin for r in R.assign_home_bins(df).collect()}
    halo = {r.read_name: r.halo_bin for r in R.select_halo_reads(df).collect()}
    for i, (_, _, hb, hl) in enumerate(spans):
        assert home[f"r{i}"] == hb
        assert halo.get(f"r{i}") == hl


def test_duplicate_example(spark):
    groups = spark.createDataFrame([Row(read_group="gA", sample="s", library="A", platform="ILLUMINA",
                                        platform_unit=None, center=None, run_date=None, insert_size=None,
                                        description=None, file_name="f"),
                                    Row(read_group="gB", sample="s", library="B", platform="ILLUMINA",
                                        platform_unit=None, center=None, run_date=None, insert_size=None,
                                        description=None, file_name="f")], schemas.READ_GROUPS)
    q60 = "]" * 50   # quality 60 on 50 bases: score 3000 per pair of mates? 60*50 = 3000 per read
    q30 = "?" * 50
    q20 = "5" * 50

    def pair(name, rg, cigar, start, qual1, qual2):
        return [dict(read_name=name, flag=99, contig="c", start_pos=start, end_pos=start + 50 - (3 if cigar.startswith("3S") else 0),
                     mapq=60, cigar=cigar, sequence="A" * 50, qual=qual1, read_group=rg),
                dict(read_name=name, flag=147, contig="c", start_pos=300, end_pos=350, mapq=60, cigar="50M",
                     sequence="A" * 50, qual=qual2, read_group=rg)]
    rows = (pair("a", "gA", "50M", 100, q30, q30) + pair("b", "gA", "3S47M", 103, q30, q30)
            + pair("c", "gB", "50M", 100, q20, q20)
            + [dict(read_name="d", flag=0, contig="c", start_pos=100, end_pos=150, mapq=60, cigar="50M",
                    sequence="A" * 50, qual=q30, read_group="gA")])
    del q60
    reads = read_rows(spark, rows)
    marked = D.mark_duplicates(reads, groups)
    dup = {}
    for r in marked.collect():
        dup.setdefault(r.read_name, set()).add(bool(r.flag & 0x400))
    assert dup == {"a": {False}, "b": {True}, "c": {False}, "d": {True}}
    again = D.mark_duplicates(marked, groups)
    assert sorted((r.read_name, r.flag) for r in again.collect()) == sorted((r.read_name, r.flag) for r in marked.collect())
    assert marked.count() == reads.count()


def test_target_merge_keeps_touching_spans_apart(spark):
    df = spark.createDataFrame([("c", 10, 60), ("c", 50, 100), ("c", 100, 150)], "contig string, start_pos long, end_pos long")
    out = sorted((r.start_pos, r.end_pos) for r in IV.merge_intervals(df, ["contig"], adjacent=False).collect())
    assert out == [(10, 100), (100, 150)]
    merged = sorted((r.start_pos, r.end_pos) for r in IV.merge_intervals(df, ["contig"], adjacent=True).collect())
    assert merged == [(10, 150)]


def test_overlap_join_equals_naive(spark):
    left = [("c", s, s + ln) for s, ln in [(0, 5), (3, 2000), (999, 2), (1500, 1), (2999, 1)]]
    right = [("c", s, s + ln) for s, ln in [(4, 1), (1000, 1), (1000, 600), (5, 1), (2999, 5)]] + [("d", 0, 10)]
    l_df = spark.createDataFrame(left, "lc string, ls long, le long")
    r_df = spark.createDataFrame(right, "rc string, rs long, re long")
    got = sorted(tuple(r) for r in IV.overlap_join(l_df, r_df, ("lc", "ls", "le"), ("rc", "rs", "re"), bin_size=100)
                 .select("ls", "le", "rs", "re").collect())
    want = sorted((a[1], a[2], b[1], b[2]) for a in left for b in right if a[0] == b[0] and a[1] < b[2] and b[1] < a[2])
    assert got == want


def brute_aligned(row):
    out = []
    import re
    pos, off = row["start_pos"], 0
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", row["cigar"]):
        n = int(n)
        if op in "M=X":
            for i in range(n):
                out.append((pos + i, off + i, row["sequence"][off + i]))
            pos += n
            off += n
        elif op in "IS":
            off += n
        elif op in "DN":
            pos += n
    return out


def test_left_normalisation_in_repeat(spark):
    # Made-up genome with a TTTT run and a CACACA repeat: deletions move to the left end of their repeat.
    fasta_lines = spark.createDataFrame([(1, ">c1 test"), (2, "ACGTTTTGCA"), (3, "GGCACACAT")], "line_no long, text string")
    df = spark.createDataFrame([("c1", 5, "TT", "T"), ("c1", 2, "G", "GT"), ("c1", 14, "CAC", "C"), ("c1", 0, "A", "C")],
                               "contig string, pos long, ref string, alt string")
    got = sorted(tuple(r) for r in left_normalize(df, fasta_lines).collect())
    assert got == sorted([("c1", 2, "GT", "G"), ("c1", 2, "G", "GT"), ("c1", 11, "GCA", "G"), ("c1", 0, "A", "C")])
    trimmed = trim_alleles(spark.createDataFrame([("c1", 3, "TTT", "TT"), ("c1", 3, "GAC", "GTC")],
                                                 "contig string, pos long, ref string, alt string"))
    assert sorted(tuple(r) for r in trimmed.collect()) == [("c1", 3, "TT", "T"), ("c1", 4, "A", "T")]


def test_fix_mate_information(spark):
    rows = [dict(read_name="t", flag=65, contig="c", start_pos=100, end_pos=150, mapq=60, read_group="g",
                 mate_contig=None, mate_start=None, template_length=0),
            dict(read_name="t", flag=129 + 16, contig="c", start_pos=300, end_pos=350, mapq=60, read_group="g",
                 mate_contig="x", mate_start=1, template_length=5),
            dict(read_name="lone", flag=0, contig="c", start_pos=5, end_pos=10, mapq=60, read_group="g",
                 template_length=7)]
    out = {(r.read_name, r.flag & 0xC0): r for r in M.fix_mate_information(read_rows(spark, rows)).collect()}
    first, second = out[("t", 0x40)], out[("t", 0x80)]
    assert (first.mate_contig, first.mate_start, first.template_length) == ("c", 300, 250)
    assert (second.mate_contig, second.mate_start, second.template_length) == ("c", 100, -250)
    assert first.flag & 0x20 and not second.flag & 0x20
    assert out[("lone", 0)].template_length == 7


def test_downsampling_keeps_templates_whole(spark):
    rows = [dict(read_name=f"t{i}", flag=f, contig="c", start_pos=i, end_pos=i + 5, read_group="g")
            for i in range(400) for f in (99, 147)]
    df = read_rows(spark, rows)
    kept = D.downsample_templates(df, 0.1, seed=7).collect()
    names = {}
    for r in kept:
        names.setdefault(r.read_name, 0)
        names[r.read_name] += 1
    assert all(v == 2 for v in names.values())
    assert 4 < len(names) < 80
    again = D.downsample_templates(df.repartition(5), 0.1, seed=7).collect()
    assert sorted(r.read_name for r in again) == sorted(r.read_name for r in kept)


def test_overlap_semi_and_anti(spark):
    left = spark.createDataFrame([("c", 0, 5), ("c", 0, 5), ("c", 10, 20), ("c", 30, 31)], "lc string, ls long, le long")
    right = spark.createDataFrame([("c", 4, 12)], "rc string, rs long, re long")
    semi = sorted(tuple(r) for r in IV.overlap_join(left, right, ("lc", "ls", "le"), ("rc", "rs", "re"), "left_semi").collect())
    anti = sorted(tuple(r) for r in IV.overlap_join(left, right, ("lc", "ls", "le"), ("rc", "rs", "re"), "left_anti").collect())
    assert semi == [("c", 0, 5), ("c", 0, 5), ("c", 10, 20)]
    assert anti == [("c", 30, 31)]
