"""Declared schemas of the input tables and the flat read schema."""

from pyspark.sql import types as T

CONTIG_STRUCT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("length", T.LongType()),
])

#: Alignment records as a loader hands them over (contig nested).
ALIGNMENTS = T.StructType([
    T.StructField("read_name", T.StringType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("contig", CONTIG_STRUCT),
    T.StructField("start_pos", T.LongType()),
    T.StructField("end_pos", T.LongType()),
    T.StructField("mapq", T.IntegerType()),
    T.StructField("cigar", T.StringType()),
    T.StructField("md", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("qual", T.StringType()),
    T.StructField("mate_contig", T.StringType()),
    T.StructField("mate_start", T.LongType()),
    T.StructField("template_length", T.LongType()),
    T.StructField("read_group", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

READ_GROUPS = T.StructType([
    T.StructField("read_group", T.StringType()),
    T.StructField("sample", T.StringType()),
    T.StructField("library", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("platform_unit", T.StringType()),
    T.StructField("center", T.StringType()),
    T.StructField("run_date", T.TimestampType()),
    T.StructField("insert_size", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

SAM_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

FASTA_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

KNOWN_VARIANTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("qual", T.DoubleType()),
    T.StructField("filter", T.StringType()),
    T.StructField("info", T.StringType()),
])

INPUT_SCHEMAS = {
    "alignments": ALIGNMENTS,
    "read_groups": READ_GROUPS,
    "sam_lines": SAM_LINES,
    "fasta_lines": FASTA_LINES,
    "known_variants": KNOWN_VARIANTS,
}

#: Flat read schema used by every operator (contig flattened).
READS = T.StructType([
    T.StructField("read_name", T.StringType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("contig", T.StringType()),
    T.StructField("contig_length", T.LongType()),
    T.StructField("start_pos", T.LongType()),
    T.StructField("end_pos", T.LongType()),
    T.StructField("mapq", T.IntegerType()),
    T.StructField("cigar", T.StringType()),
    T.StructField("md", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("qual", T.StringType()),
    T.StructField("mate_contig", T.StringType()),
    T.StructField("mate_start", T.LongType()),
    T.StructField("template_length", T.LongType()),
    T.StructField("read_group", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

READ_COLUMNS = [f.name for f in READS.fields]
