"""Known variants from VCF records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_sites_table(known_variants: DataFrame) -> DataFrame:
    """VCF records with their 0-based reference span [pos-1, pos-1+len(ref)).

    Columns: source, chrom, site_pos (the VCF position), ref, alt, site_start, site_end.
    """
    return known_variants.select(
        "source", "chrom", F.col("pos").alias("site_pos"), "ref", "alt",
        (F.col("pos") - 1).alias("site_start"), (F.col("pos") - 1 + F.length("ref")).alias("site_end"))


def info_map(info: str = "info") -> F.Column:
    """INFO text to a map: key=value entries to value, bare flags to ''."""
    entries = F.filter(F.split(F.col(info), ";"), lambda s: (s != "") & (s != "."))
    pairs = F.transform(entries, lambda s: F.struct(
        F.substring_index(s, "=", 1).alias("key"),
        F.when(F.instr(s, "=") > 0, F.substr(s, F.instr(s, "=") + 1)).otherwise(F.lit("")).alias("value")))
    last_only = F.filter(pairs, lambda e, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda x: x["key"] == e["key"]))
    return F.when(F.col(info).isNull(), F.lit(None)).otherwise(F.map_from_entries(last_only))


def load_known_variants(known_variants: DataFrame) -> DataFrame:
    """VCF records as sites: one row per distinct line and alternate allele.

    Positions become 0-based; alleles are upper-cased; INFO is parsed.
    """
    d = known_variants.dropDuplicates()
    d = d.withColumn("alt1", F.explode(F.split("alt", ",")))
    return d.select("source", F.col("chrom").alias("contig"), (F.col("pos") - 1).alias("pos"), "id",
                    F.upper("ref").alias("ref"), F.upper("alt1").alias("alt"), "qual", "filter",
                    info_map().alias("info"))
