"""CIGAR parsing as Spark column expressions.

A CIGAR is parsed once per row into an array of elements with the offsets of
each element on the reference and on the read, so that later steps can walk it
with ``inline`` and ``sequence`` without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: CIGAR operations that consume reference bases / read bases.
REF_OPS = ("M", "D", "N", "=", "X")
READ_OPS = ("M", "I", "S", "=", "X")
ALIGNED_OPS = ("M", "=", "X")

VALID_CIGAR = r"^([0-9]+[MIDNSHP=X])+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count(group: Column) -> Column:
    """A regex group as a length, 0 when absent or when the CIGAR is null."""
    return F.coalesce(F.when(group != "", group.cast("long")), F.lit(0).cast("long"))


def cigar_ops(cigar: str | Column) -> Column:
    """array<struct<len:int, op:string>> of the CIGAR's elements."""
    c = _col(cigar)
    lens = F.regexp_extract_all(c, F.lit(r"([0-9]+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(c, F.lit(r"[0-9]+([MIDNSHP=X])"), 1)
    return F.zip_with(lens, ops, lambda n, o: F.struct(n.cast("int").alias("len"), o.alias("op")))


def ops_length(ops: str | Column, which: tuple[str, ...]) -> Column:
    """Sum of the lengths of elements whose operation is in ``which``."""
    return F.aggregate(_col(ops), F.lit(0).cast("long"),
                       lambda acc, e: acc + F.when(e["op"].isin(*which), e["len"]).otherwise(0))


def cigar_length(cigar: str | Column, which: tuple[str, ...]) -> Column:
    return ops_length(cigar_ops(cigar), which)


def reference_span(cigar: str | Column) -> Column:
    return cigar_length(cigar, REF_OPS)


def read_length(cigar: str | Column) -> Column:
    return cigar_length(cigar, READ_OPS)


def leading_clip(cigar: str | Column) -> Column:
    """Soft and hard clipped bases before the first aligned element."""
    c = _col(cigar)
    h = F.regexp_extract(c, r"^([0-9]+)H", 1)
    s = F.regexp_extract(c, r"^(?:[0-9]+H)?([0-9]+)S", 1)
    return _count(h) + _count(s)


def trailing_clip(cigar: str | Column) -> Column:
    """Soft and hard clipped bases after the last aligned element."""
    c = _col(cigar)
    h = F.regexp_extract(c, r"([0-9]+)H$", 1)
    s = F.regexp_extract(c, r"([0-9]+)S(?:[0-9]+H)?$", 1)
    return _count(h) + _count(s)


def leading_soft_clip(cigar: str | Column) -> Column:
    return _count(F.regexp_extract(_col(cigar), r"^(?:[0-9]+H)?([0-9]+)S", 1))


def trailing_soft_clip(cigar: str | Column) -> Column:
    return _count(F.regexp_extract(_col(cigar), r"([0-9]+)S(?:[0-9]+H)?$", 1))


def with_elements(df: DataFrame, cigar: str = "cigar", out: str = "elems") -> DataFrame:
    """Add ``out``: array<struct<idx, op, len, ref_off, read_off>>.

    ``ref_off`` and ``read_off`` are the element's 0-based offsets from the
    alignment start on the reference and in the stored read sequence;
    ``md_off`` counts the aligned and deleted reference bases before it (the
    MD tag's coordinate); ``prev_op`` and ``next_op`` name its neighbours.
    """
    tmp = f"_{out}_ops"
    df = df.withColumn(tmp, cigar_ops(cigar))
    ops = F.col(tmp)

    def prefix(which, i):
        return F.aggregate(F.slice(ops, 1, i), F.lit(0).cast("long"),
                           lambda acc, e: acc + F.when(e["op"].isin(*which), e["len"]).otherwise(0))

    elems = F.transform(ops, lambda e, i: F.struct(
        i.alias("idx"), e["op"].alias("op"), e["len"].alias("len"),
        prefix(REF_OPS, i).alias("ref_off"), prefix(READ_OPS, i).alias("read_off"),
        prefix(ALIGNED_OPS + ("D",), i).alias("md_off"),
        F.when(i > 0, F.try_element_at(ops, i)["op"]).alias("prev_op"),
        F.when(i + 1 < F.size(ops), F.try_element_at(ops, i + 2)["op"]).alias("next_op")))
    return df.withColumn(out, elems).drop(tmp)
