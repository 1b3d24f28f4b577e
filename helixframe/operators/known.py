"""Known variants: validation against the genome, allele tables, indel candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.functions.rows import distinct_rows
from helixframe.operators.normalize import left_normalize, trim_alleles
from helixframe.sources import fasta

MAX_INDEL_SIZE = 500
SNP_SOURCE = "known_snps.vcf"


def validate_refs(known_variants: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """Every line with ``matches`` (REF equals the genome, case ignored) and
    ``genome_ref`` (the genome over the REF span, null when the contig is
    unknown or the span runs past its end)."""
    kv = known_variants.withColumn("_s", F.col("pos") - 1).withColumn("_e", F.col("pos") - 1 + F.length("ref"))
    span = kv.select(F.col("chrom").alias("contig"), "_s", "_e").distinct()
    g = fasta.reference_span(span, fasta_lines, "_s", "_e", ["contig", "_s", "_e"], out="_g")
    g = g.withColumnRenamed("contig", "chrom")
    kv = kv.join(g.select("chrom", "_s", "_e", "_g", "__g_lo", "__g_n"), ["chrom", "_s", "_e"], "left")
    complete = (F.col("__g_lo") == F.col("pos") - 1) & (F.col("__g_n") == F.length("ref"))
    genome_ref = F.when(complete, F.col("_g"))
    return (kv.withColumn("genome_ref", genome_ref)
              .withColumn("matches", F.coalesce(F.upper("ref") == F.col("genome_ref"), F.lit(False)))
              .drop("_s", "_e", "_g", "__g_lo", "__g_n"))


def validate_known_variant_refs(known_variants: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """Distinct lines whose REF disagrees with the genome (the quarantine)."""
    v = validate_refs(known_variants, fasta_lines).filter(~F.col("matches"))
    return v.select("source", "chrom", "pos", "ref", "alt", "genome_ref").dropDuplicates(
        ["source", "chrom", "pos", "ref", "alt"])


def split_alleles(known_variants: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """Matching lines, one row per alternate allele, trimmed and left-normalised.

    Columns: source, id, contig, pos (0-based), ref, alt.
    """
    v = validate_refs(known_variants, fasta_lines).filter("matches")
    v = v.withColumn("_alt", F.explode(F.split("alt", ",")))
    a = v.select("source", "id", F.col("chrom").alias("contig"), (F.col("pos") - 1).alias("pos"),
                 F.upper("ref").alias("ref"), F.upper("_alt").alias("alt"))
    return left_normalize(trim_alleles(a), fasta_lines)


def known_variant_split_normalize(known_variants: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """One clean allele table: sources and ids gathered per distinct allele."""
    a = split_alleles(known_variants, fasta_lines)
    return a.groupBy("contig", "pos", "ref", "alt").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("id")).alias("ids"))


def indels_from_known(known_variants: DataFrame, fasta_lines: DataFrame,
                      max_indel_size: int = MAX_INDEL_SIZE) -> DataFrame:
    """Indel candidates from the known-indel files, normalised and distinct."""
    kv = known_variants.filter(F.col("source").startswith("known_indels"))
    v = validate_refs(kv, fasta_lines).filter("matches")
    v = v.withColumn("_alt", F.explode(F.split("alt", ",")))
    a = v.select(F.col("chrom").alias("contig"), (F.col("pos") - 1).alias("pos"),
                 F.upper("ref").alias("ref"), F.upper("_alt").alias("alt"))
    a = a.filter((F.length("ref") != F.length("alt")) & F.col("ref").rlike("^[ACGT]+$")
                 & F.col("alt").rlike("^[ACGT]+$")
                 & (F.abs(F.length("ref") - F.length("alt")) <= max_indel_size))
    return left_normalize(trim_alleles(a), fasta_lines).distinct()


def read_indels(reads: DataFrame, fasta_lines: DataFrame, max_indel_size: int = MAX_INDEL_SIZE) -> DataFrame:
    """Every I and D element of the reads as a left-normalised indel.

    Columns: read_group, read_name, flag, start_pos, end_pos, contig, pos, ref, alt.
    Elements with no aligned base before them have no anchor and are skipped.
    """
    keep = ["read_group", "read_name", "flag", "contig", "start_pos", "end_pos", "cigar", "sequence"]
    r = reads.filter(F.col("end_pos").isNotNull() & F.col("cigar").isNotNull() & F.col("sequence").isNotNull()
                     & FL.lacks(FL.UNMAPPED | FL.SECONDARY | FL.DUPLICATE | FL.SUPPLEMENTARY))
    r = distinct_rows(r, keep=keep)
    r = C.with_elements(r)
    r = r.withColumn("e", F.explode(F.filter("elems", lambda e: e["op"].isin("I", "D")
                                             & (e["len"] <= max_indel_size) & (e["ref_off"] > 0)
                                             & F.exists("elems", lambda x: x["op"].isin(*C.ALIGNED_OPS)
                                                        & (x["idx"] < e["idx"])))))
    anchor = F.col("start_pos") + F.col("e.ref_off") - 1
    is_del = F.col("e.op") == "D"
    ev = r.select("read_group", "read_name", "flag", "start_pos", "end_pos", "contig",
                  anchor.alias("pos"), is_del.alias("_del"), F.col("e.len").alias("_len"),
                  F.when(~is_del, F.substr("sequence", F.col("e.read_off") + 1, F.col("e.len"))).alias("_ins"))
    ev = ev.withColumn("_s", F.col("pos")).withColumn(
        "_e", F.col("pos") + 1 + F.when(F.col("_del"), F.col("_len")).otherwise(0))
    span = ev.select("contig", "_s", "_e").distinct()
    g = fasta.reference_span(span, fasta_lines, "_s", "_e", ["contig", "_s", "_e"], out="_g")
    ev = ev.join(g.select("contig", "_s", "_e", "_g", "__g_n"), ["contig", "_s", "_e"])
    ev = ev.filter(F.col("__g_n") == F.length("_g")).filter(
        F.length("_g") == 1 + F.when(F.col("_del"), F.col("_len")).otherwise(0))
    ev = ev.select("read_group", "read_name", "flag", "start_pos", "end_pos", "contig", "pos",
                   F.when(F.col("_del"), F.col("_g")).otherwise(F.col("_g")).alias("ref"),
                   F.when(F.col("_del"), F.substr("_g", F.lit(1), F.lit(1)))
                    .otherwise(F.concat(F.col("_g"), F.upper("_ins"))).alias("alt"))
    return left_normalize(ev, fasta_lines)


def indels_from_reads(reads: DataFrame, fasta_lines: DataFrame,
                      max_indel_size: int = MAX_INDEL_SIZE) -> DataFrame:
    """Distinct observed indels with the number of reads showing each."""
    ind = read_indels(reads, fasta_lines, max_indel_size)
    per_read = ind.dropDuplicates(["read_group", "read_name", "flag", "start_pos", "contig", "pos", "ref", "alt"])
    return per_read.groupBy("contig", "pos", "ref", "alt").agg(F.count(F.lit(1)).cast("long").alias("support"))


def known_positions(known_variants: DataFrame | None) -> DataFrame | None:
    """Distinct 0-based positions covered by known SNP records."""
    if known_variants is None:
        return None
    snps = known_variants.filter(F.col("source") == SNP_SOURCE)
    cov = snps.select(F.col("chrom").alias("contig"),
                      F.explode(F.sequence(F.col("pos") - 1,
                                           F.greatest(F.col("pos") - 2 + F.length("ref"), F.col("pos") - 1)))
                      .alias("pos"))
    return cov.distinct()


def snp_sites(alleles: DataFrame) -> DataFrame:
    """Single-base substitutions of an allele table."""
    return alleles.filter((F.length("ref") == 1) & (F.length("alt") == 1) & (F.col("ref") != F.col("alt")))
