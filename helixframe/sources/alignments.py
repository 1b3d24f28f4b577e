"""Alignment records: flattening, validation and read-group attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C


def flatten(alignments: DataFrame) -> DataFrame:
    """Flat read schema: the nested contig becomes ``contig`` and ``contig_length``."""
    cols = []
    for name in alignments.columns:
        if name == "contig":
            dtype = alignments.schema["contig"].dataType
            if hasattr(dtype, "fields"):
                cols += [F.col("contig.name").alias("contig"),
                         F.col("contig.length").alias("contig_length")]
            else:
                cols.append(F.col("contig"))
        else:
            cols.append(F.col(name))
    return alignments.select(*cols)


def read_group_info(read_groups: DataFrame) -> DataFrame:
    """One row per read group with its header attributes.

    A group may appear in several files' headers; each attribute is the
    smallest non-null value over its lines (platform upper-cased first), and
    the run date the earliest.
    """
    return (read_groups.groupBy("read_group").agg(
        F.min("sample").alias("sample"),
        F.min("library").alias("library"),
        F.min(F.upper("platform")).alias("platform"),
        F.min("run_date").alias("run_date"),
        F.min("insert_size").alias("insert_size")))


def with_read_group_info(reads: DataFrame, read_groups: DataFrame,
                         columns: tuple[str, ...] = ("sample", "library")) -> DataFrame:
    """Attach read-group attributes; reads of unknown groups get nulls.

    The read-group table holds one row per header line, so it stays small;
    adaptive execution broadcasts it when its measured size allows.
    """
    info = read_group_info(read_groups).select("read_group", *columns)
    return reads.join(info, "read_group", "left")


def tags_map(attributes: str = "attributes"):
    """SAM tags ``TAG:TYPE:VALUE`` (tab-separated) as a map TAG -> TYPE:VALUE.

    A repeated tag keeps its last value.
    """
    entries = F.transform(
        F.filter(F.split(F.col(attributes), "\t"), lambda s: s != ""),
        lambda s: F.struct(F.substring_index(s, ":", 1).alias("key"),
                           F.substr(s, F.instr(s, ":") + 1).alias("value")))
    last_only = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]))
    return F.when(F.col(attributes).isNull() | (F.col(attributes) == ""),
                  F.create_map().cast("map<string,string>")).otherwise(F.map_from_entries(last_only))


def validation_reason(df: DataFrame) -> F.Column:
    """Why a flat alignment record is invalid, or null when it is valid."""
    cig = F.col("cigar")
    seq, qual = F.col("sequence"), F.col("qual")
    read_len = C.read_length(cig)
    span = C.reference_span(cig)
    return (F.when((F.col("flag") < 0) | (F.col("flag") > 4095), F.lit("flag out of range"))
             .when(seq.isNull() != qual.isNull(), F.lit("sequence and qual not both set"))
             .when(seq.isNotNull() & (F.length(seq) != F.length(qual)), F.lit("qual length differs from sequence"))
             .when(cig.isNotNull() & ~cig.rlike(C.VALID_CIGAR), F.lit("malformed cigar"))
             .when(cig.isNotNull() & seq.isNotNull() & (read_len != F.length(seq)),
                   F.lit("cigar read length differs from sequence"))
             .when(cig.isNotNull() & F.col("start_pos").isNotNull()
                   & ~F.col("end_pos").eqNullSafe(F.col("start_pos") + span),
                   F.lit("end_pos disagrees with cigar")))


LOADED_COLUMNS = ["read_name", "flag", "contig", "contig_length", "start_pos", "end_pos", "mapq",
                  "cigar", "md", "sequence", "qual", "mate_contig", "mate_start",
                  "template_length", "read_group", "sample", "library", "tags"]


def load_alignment_table(alignments: DataFrame, read_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate columnar alignment records and attach sample and library.

    Returns ``(loaded, quarantine)``: valid rows in the flat read schema with
    a ``tags`` map, and invalid rows with a ``reason``.  One output row per
    input row; repeats are kept.
    """
    flat = flatten(alignments).withColumn("_reason", validation_reason(flatten(alignments)))
    quarantine = flat.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    valid = flat.filter(F.col("_reason").isNull()).drop("_reason")
    valid = with_read_group_info(valid, read_groups).withColumn("tags", tags_map())
    return valid.select(*LOADED_COLUMNS), quarantine
