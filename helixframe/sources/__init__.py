"""Readers and writers: Parquet reads, SAM text, BAM, FASTA and VCF."""
