"""Read filters, binning, dictionaries and SAM rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.sources.alignments import read_group_info

#: Flags that exclude a read from calling: unmapped, secondary, QC fail,
#: duplicate, supplementary.
NOT_CALLABLE = FL.UNMAPPED | FL.SECONDARY | FL.QC_FAIL | FL.DUPLICATE | FL.SUPPLEMENTARY

CALLABLE_COLUMNS = ["read_name", "flag", "contig", "start_pos", "end_pos", "mapq", "cigar", "md",
                    "sequence", "qual", "read_group"]


def callable_condition() -> F.Column:
    seq = F.col("sequence")
    return (F.col("end_pos").isNotNull() & FL.lacks(NOT_CALLABLE)
            & (F.col("mapq") >= 20) & (F.col("mapq") < 255)
            & seq.isNotNull() & F.col("qual").isNotNull()
            & (F.length(seq) == F.length("qual"))
            & (C.read_length("cigar") == F.length(seq)))


def filter_callable(reads: DataFrame) -> DataFrame:
    """Reads fit for variant calling: placed, primary, not duplicate or QC-failed,
    20 <= mapq < 255, and sequence, qualities and CIGAR of one length."""
    return reads.filter(callable_condition())


def calling_reads_condition() -> F.Column:
    """The read set the activity profile uses (sequence required, qual optional)."""
    return (F.col("end_pos").isNotNull() & FL.lacks(NOT_CALLABLE)
            & (F.col("mapq") >= 20) & (F.col("mapq") < 255) & F.col("sequence").isNotNull())


def assign_home_bins(reads: DataFrame, fragment_length: int = 10000) -> DataFrame:
    """Key each placed read by the fragment holding its last aligned base."""
    return (reads.filter(F.col("end_pos").isNotNull())
            .withColumn("bin", F.floor((F.col("end_pos") - 1) / fragment_length).cast("long")))


def select_halo_reads(reads: DataFrame, fragment_length: int = 10000, halo: int = 300) -> DataFrame:
    """Reads just past a fragment boundary, keyed to the previous fragment.

    Kept when start > halo and (start - 1) or (end - 1) lies within ``halo``
    bases after a boundary; ``halo_bin = (start - halo - 1) div L``.
    """
    s, e = F.col("start_pos"), F.col("end_pos")
    keep = (e.isNotNull() & (s > halo)
            & ((F.pmod(s - 1, F.lit(fragment_length)) < halo)
               | (F.pmod(e - 1, F.lit(fragment_length)) < halo)))
    return reads.filter(keep).withColumn(
        "halo_bin", F.floor((s - halo - 1) / fragment_length).cast("long"))


def join_fragments_home_reads(fragments: DataFrame, reads: DataFrame,
                              fragment_length: int = 10000) -> DataFrame:
    """Inner join of fragments to the reads whose home bin they are."""
    home = assign_home_bins(reads, fragment_length)
    frag = fragments.select("contig", "bin", F.col("start_pos").alias("fragment_start"),
                            F.col("end_pos").alias("fragment_end"))
    return home.join(frag, ["contig", "bin"])


def shard_reads_with_halo(fragments: DataFrame, reads: DataFrame, fragment_length: int = 10000,
                          halo: int = 300) -> DataFrame:
    """Home reads of each processed bin plus the halo reads borrowed by it.

    A bin is processed only when it has a fragment and at least one home read,
    so halo reads keyed to other bins are dropped.
    """
    cols = ["contig", "bin", "read_name", "flag", "start_pos", "end_pos"]
    home = join_fragments_home_reads(fragments, reads, fragment_length)
    occupied = home.select("contig", "bin").distinct()
    halo_rows = (select_halo_reads(reads, fragment_length, halo)
                 .withColumnRenamed("halo_bin", "bin")
                 .join(occupied, ["contig", "bin"], "left_semi"))
    return (home.select(*cols, F.lit(False).alias("is_halo"))
            .unionByName(halo_rows.select(*cols, F.lit(True).alias("is_halo"))))


def sequence_dictionary(reads: DataFrame) -> DataFrame:
    """Distinct contigs, with their lengths, among placed reads."""
    return (reads.filter(F.col("end_pos").isNotNull())
            .groupBy("contig").agg(F.max("contig_length").alias("contig_length")))


def read_group_dictionary(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Read groups used by placed reads, with sample, library and platform."""
    used = (reads.filter(F.col("end_pos").isNotNull() & F.col("read_group").isNotNull())
            .select("read_group").distinct())
    info = read_group_info(read_groups).select("read_group", "sample", "library", "platform")
    return used.join(info, "read_group", "left")


def sam_header(seq_dict: DataFrame, rg_dict: DataFrame, contig_order: DataFrame) -> DataFrame:
    """Ordered ``@SQ`` then ``@RG`` header lines, numbered from 1.

    ``contig_order`` gives FASTA order (contig, contig_index); contigs absent
    from it follow, by name.  The header is small (contigs plus read groups),
    so a single ordered window numbers it.
    """
    sq = (seq_dict.join(contig_order.select("contig", "contig_index"), "contig", "left")
          .select(F.lit(0).alias("_section"),
                  F.coalesce("contig_index", F.lit(1 << 62)).alias("_o1"), F.col("contig").alias("_o2"),
                  F.concat(F.lit("@SQ\tSN:"), "contig", F.lit("\tLN:"),
                           F.col("contig_length").cast("string")).alias("text")))
    rg = rg_dict.select(
        F.lit(1).alias("_section"), F.lit(0).cast("long").alias("_o1"), F.col("read_group").alias("_o2"),
        F.concat_ws("", F.concat(F.lit("@RG\tID:"), "read_group"),
                    F.when(F.col("sample").isNotNull(), F.concat(F.lit("\tSM:"), "sample")),
                    F.when(F.col("library").isNotNull(), F.concat(F.lit("\tLB:"), "library")),
                    F.when(F.col("platform").isNotNull(), F.concat(F.lit("\tPL:"), "platform"))).alias("text"))
    lines = sq.unionByName(rg)
    w = Window.orderBy("_section", "_o1", "_o2")
    return lines.select(F.row_number().over(w).cast("long").alias("line_no"), "text")


def to_sam_records(reads: DataFrame) -> DataFrame:
    """SAM text line per read (1-based positions, '*' and 0 for missing)."""
    def dec(c):
        return F.col(c).cast("string")
    mate = (F.when(F.col("mate_contig").isNull(), F.lit("*"))
             .when(F.col("contig").isNotNull() & (F.col("mate_contig") == F.col("contig")), F.lit("="))
             .otherwise(F.col("mate_contig")))
    fields = F.concat_ws(
        "\t",
        F.col("read_name"), dec("flag"), F.coalesce("contig", F.lit("*")),
        F.coalesce((F.col("start_pos") + 1).cast("string"), F.lit("0")),
        dec("mapq"), F.coalesce("cigar", F.lit("*")), mate,
        F.coalesce((F.col("mate_start") + 1).cast("string"), F.lit("0")),
        dec("template_length"), F.coalesce("sequence", F.lit("*")), F.coalesce("qual", F.lit("*")),
        F.when(F.col("md").isNotNull(), F.concat(F.lit("MD:Z:"), "md")),
        F.when(F.col("attributes").isNotNull() & (F.col("attributes") != ""), F.col("attributes")))
    return reads.select("read_name", fields.alias("text"))


def flagstat(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Per-sample counts of records by flag category (all rows count)."""
    info = read_group_info(read_groups).select("read_group", "sample")
    r = reads.select("flag", "read_group", "contig", "mate_contig").join(info, "read_group", "left")
    prim = FL.primary()
    mapped = FL.lacks(FL.UNMAPPED)
    paired = prim & FL.has(FL.PAIRED)
    both = paired & FL.lacks(FL.UNMAPPED | FL.MATE_UNMAPPED)

    def n(cond):
        return F.count_if(cond).cast("long")
    return r.groupBy("sample").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        n(FL.has(FL.SECONDARY)).alias("secondary"),
        n(FL.has(FL.SUPPLEMENTARY)).alias("supplementary"),
        n(FL.has(FL.DUPLICATE)).alias("duplicates"),
        n(FL.has(FL.QC_FAIL)).alias("qc_failed"),
        n(mapped).alias("mapped"),
        n(paired).alias("paired"),
        n(paired & FL.has(FL.PROPER_PAIR) & mapped).alias("properly_paired"),
        n(both).alias("both_mapped"),
        n(paired & FL.has(FL.MATE_UNMAPPED) & mapped).alias("singletons"),
        n(both & F.col("mate_contig").isNotNull() & F.col("contig").isNotNull()
          & (F.col("mate_contig") != F.col("contig"))).alias("mate_other_contig"))


def mapq_distribution(reads: DataFrame) -> DataFrame:
    """Mapping-quality histogram per contig over placed primary rows."""
    return (reads.filter(FL.primary() & F.col("end_pos").isNotNull())
            .groupBy("contig", "mapq").agg(F.count(F.lit(1)).cast("long").alias("n")))
