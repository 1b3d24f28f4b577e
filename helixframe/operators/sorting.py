"""Coordinate sorting of alignment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.numbering import number_rows

UNPLACED_ORDER = 1 << 40


def coordinate_ranks(reads: DataFrame, contigs: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``rank`` (0..n-1) in coordinate order.

    Contigs in FASTA order (unknown contigs after, by name), then start,
    read name and flag; rows without a contig last.  Ranks are numbered per
    (contig, start bucket) so no task holds the whole table.
    """
    r = reads.join(contigs.select("contig", "contig_index"), "contig", "left")
    placed = F.col("contig").isNotNull()
    o1 = F.when(~placed, F.lit(UNPLACED_ORDER + 1)).otherwise(F.coalesce("contig_index", F.lit(UNPLACED_ORDER)))
    o2 = F.when(placed & F.col("contig_index").isNull(), F.col("contig")).otherwise(F.lit(""))
    start = F.when(placed, F.col("start_pos"))  # rows without a contig go by name and flag
    o3 = F.coalesce(F.floor(start / bucket_width), F.lit(-1))
    return number_rows(r, [o1, o2, o3], [start.asc_nulls_first(), F.col("read_name"), F.col("flag")],
                       out="rank", first=0).drop("contig_index")


def write_sorted(spark, reads: DataFrame, contigs: DataFrame, path: str) -> DataFrame:
    """Write a coordinate-sorted Parquet copy; the order is recorded in the
    folder's ``_sort_order`` marker and in the ``rank`` column."""
    from helixframe.session import refuse_existing, rename_path
    import uuid
    refuse_existing(spark, path)
    ranked = coordinate_ranks(reads, contigs)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    ranked.repartitionByRange("rank").sortWithinPartitions("rank").write.parquet(staging)
    marker = spark.createDataFrame([("coordinate",)], "sort_order string")
    marker.coalesce(1).write.json(f"{staging}/_sort_order")
    rename_path(spark, staging, path)
    return spark.read.parquet(path)
