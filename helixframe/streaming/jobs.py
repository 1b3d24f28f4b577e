"""Running per-sample reports over a stream of alignment files.

Counts are a streaming aggregation whose state and source offsets live in the
query's checkpoint folder, so a restarted query continues where it stopped
and counts every arriving row exactly once.  Each completed micro-batch
writes the full current result to ``<output>/epoch=<id>``; rewriting an epoch
after a failure replaces it with the same rows, and readers take the highest
complete epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe import schemas
from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.operators.reads import flagstat as flagstat_counts
from helixframe.sources.alignments import flatten, read_group_info

#: Files that have arrived are read together up to so many bytes. Every batch sends the read groups to all
#: executors, so a batch per file would send them as often as there are files.
BATCH_SIZE = 1 << 32

FLAGSTAT_COLUMNS = ["sample", "total", "secondary", "supplementary", "duplicates", "qc_failed", "mapped", "paired",
                    "properly_paired", "both_mapped", "singletons", "mate_other_contig"]


def read_stream(spark: SparkSession, source: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Alignment files arriving under ``source`` as a stream (declared schema)."""
    return (spark.readStream.schema(schemas.ALIGNMENTS).option("maxBytesPerTrigger", batch_size)
            .parquet(source))


def _epoch_writer(output: str, finish=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id:010d}")
    return write


def latest_result(spark: SparkSession, output: str) -> DataFrame:
    """The highest complete epoch's result."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(output)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    epochs = sorted(st.getPath().getName() for st in fs.listStatus(p)
                    if st.getPath().getName().startswith("epoch=")
                    and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if not epochs:
        raise FileNotFoundError(f"no completed epoch under {output}")
    return spark.read.parquet(f"{output}/{epochs[-1]}")


def _run(query_builder, checkpoint: str, output: str, until_done: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def streaming_flagstat(spark: SparkSession, source: str, read_groups: DataFrame, checkpoint: str, output: str,
                       until_done: bool = True):
    """Per-sample flag counts kept current as alignment files arrive."""
    stream = flatten(read_stream(spark, source))
    counts = flagstat_counts(stream, read_groups)
    q = _run(counts.writeStream.outputMode("complete").foreachBatch(_epoch_writer(output)), checkpoint, output,
             until_done)
    return q


def streaming_sample_coverage(spark: SparkSession, source: str, read_groups: DataFrame, contig_lengths: DataFrame,
                              checkpoint: str, output: str, until_done: bool = True):
    """Aligned bases and reads per sample and contig, accumulated as reads arrive."""
    stream = flatten(read_stream(spark, source))
    counted = stream.filter(FL.lacks(FL.SECONDARY | FL.SUPPLEMENTARY | FL.UNMAPPED | FL.QC_FAIL)
                            & F.col("cigar").isNotNull())
    samples = read_group_info(read_groups).select("read_group", "sample")
    counted = counted.join(samples, "read_group", "left")
    agg = counted.groupBy("sample", "contig").agg(
        F.count(F.lit(1)).cast("long").alias("n_reads"),
        F.sum(C.cigar_length("cigar", C.ALIGNED_OPS)).cast("long").alias("aligned_bases"))

    def finish(batch: DataFrame) -> DataFrame:
        j = batch.join(contig_lengths.select("contig", "contig_length"), "contig", "left")
        return j.select("sample", "contig", "n_reads", "aligned_bases",
                        (F.col("aligned_bases") / F.col("contig_length")).alias("mean_depth"))
    return _run(agg.writeStream.outputMode("complete").foreachBatch(_epoch_writer(output, finish)), checkpoint,
                output, until_done)
