"""Known-variant, genotyping and VCF jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.functions.rows import distinct_rows
from helixframe.operators import duplicates as D
from helixframe.operators import genotype as G
from helixframe.operators import known as K
from helixframe.operators import vcf_text
from helixframe.operators.coverage import coverage_reads
from helixframe.operators.reads import CALLABLE_COLUMNS, filter_callable
from helixframe.plans.common import reads, tables
from helixframe.session import job_folder, materialize
from helixframe.sources import fasta, sinks
from helixframe.sources.alignments import read_group_info
from helixframe.sources.vcf import load_known_variants as load_sites


def validate_known_variant_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Known-variant lines whose REF disagrees with the genome (quarantined)."""
    t = tables(spark, folder)
    return K.validate_known_variant_refs(t.known_variants(), t.fasta_lines())


def known_variant_split_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """One clean, split, trimmed and left-normalised allele table."""
    t = tables(spark, folder)
    return K.known_variant_split_normalize(t.known_variants(), t.fasta_lines())


def indels_from_known(spark: SparkSession, folder: str) -> DataFrame:
    """Realignment candidates from the known-indel files."""
    t = tables(spark, folder)
    return K.indels_from_known(t.known_variants(), t.fasta_lines())


def indels_from_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Observed, left-normalised indels with read support."""
    t = tables(spark, folder)
    return K.indels_from_reads(reads(spark, folder), t.fasta_lines())


def known_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Genome positions covered by known SNP records."""
    return K.known_positions(tables(spark, folder).known_variants())


def load_known_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Known-variant records as sites, one row per alternate allele."""
    return load_sites(tables(spark, folder).known_variants())


def write_sites_vcf(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the known-variant files into one sorted sites-only VCF file."""
    t = tables(spark, folder)
    lines = vcf_text.sites_vcf_lines(t.known_variants(), fasta.contigs(t.fasta_lines()))
    path = job_folder(spark, "sites") + ".vcf"
    sinks.write_single_text(spark, lines, path)
    return sinks.read_text_lines(spark, path)


def _sample_table(read_groups: DataFrame) -> DataFrame:
    return read_group_info(read_groups).select("read_group", "sample")


def _genotype_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Callable reads with duplicate-marking losers dropped, exact repeats once, sample attached."""
    t = tables(spark, folder)
    kept = distinct_rows(filter_callable(D.mark_duplicates(filter_callable(reads(spark, folder)), t.read_groups())),
                         keep=CALLABLE_COLUMNS)
    return kept.join(_sample_table(t.read_groups()).filter(F.col("sample").isNotNull()), "read_group")


def _snp_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return K.snp_sites(K.known_variant_split_normalize(t.known_variants(), t.fasta_lines()))


def genotype_known_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Diploid genotype, PL, GQ, depth and allele counts per sample at known SNPs."""
    return G.genotype_sites(_genotype_reads(spark, folder), _snp_sites(spark, folder))


def allele_counts_at_known_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Reference, alternate and other base counts per sample at known SNPs."""
    t = tables(spark, folder)
    r = coverage_reads(D.mark_duplicates(reads(spark, folder), t.read_groups()), t.read_groups())
    return G.allele_counts(r, _snp_sites(spark, folder))


def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    calls = genotype_known_sites(spark, folder).filter(F.col("gt") != "0/0")
    alleles = K.known_variant_split_normalize(t.known_variants(), t.fasta_lines())
    return G.annotate_known_ids(calls, alleles)


def annotate_known_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Known IDs attached to the non-reference genotype calls."""
    return _annotated(spark, folder).select("sample", "contig", "pos", "ref", "alt", "gt", "id")


def write_calls_vcf(spark: SparkSession, folder: str) -> DataFrame:
    """Write the annotated calls as one sorted multi-sample VCF file."""
    t = tables(spark, folder)
    calls = materialize(_annotated(spark, folder))
    samples = sorted(r["sample"] for r in calls.select("sample").distinct().collect())
    lines = vcf_text.calls_vcf_lines(calls, fasta.contigs(t.fasta_lines()), samples)
    path = job_folder(spark, "calls") + ".vcf"
    sinks.write_single_text(spark, lines, path)
    return sinks.read_text_lines(spark, path)


def sample_swap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise genotype concordance between samples at confident known sites."""
    return G.sample_swap_check(materialize(genotype_known_sites(spark, folder)))
