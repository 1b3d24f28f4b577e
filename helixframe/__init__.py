"""helixframe: DNA sequencing analysis as Spark DataFrame jobs.

Aligned reads, a reference genome and known variants are loaded as DataFrames;
operators mark duplicate reads, realign reads around indels, recalibrate base
qualities, join genomic intervals, compute coverage and quality reports and call
variants.  Every operator is a plain function from DataFrames to DataFrames, so
Catalyst plans the whole job and Spark distributes it.

Coordinates are 0-based and half-open everywhere except in SAM and VCF text,
which keep their 1-based positions; sources and sinks convert.
"""

__version__ = "0.1.0"
