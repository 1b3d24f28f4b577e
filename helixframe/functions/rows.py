"""Row-level helpers: exact-repeat removal and small lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 96-bit fingerprint of all (or the given) columns, null-aware.

    Two hashes with different algorithms plus a null mask, so rows that differ
    only in which column is null still differ.
    """
    cols = columns or df.columns
    mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(*[F.col(c) for c in cols], mask).alias("h1"),
                    F.hash(*[F.col(c) for c in cols], mask).alias("h2"))


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows, keeping only the columns in ``keep``.

    Repeats are detected on every column of ``df``; only the fingerprint and
    the kept columns are shuffled, not the whole row.
    """
    if keep is None:
        return df.dropDuplicates()
    fp = fingerprint(df)
    return (df.select(fp.alias("_fp"), *keep)
              .dropDuplicates(["_fp"] + list(keep))
              .drop("_fp"))
