"""Token ids of a corpus as compact files, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixframe.llm.remembering import kept_by_worker
from helixframe.llm.simple8b import decode, encode
from helixframe.llm.tokenizing import WordIds
from helixframe.session import ship_package

#: Ids after which a block ends; documents are never cut.
BLOCK_IDS = 100_000

#: One row per block: its place (part, then block), the ids before it in its part,
#: its documents with their numbers of ids, and the coded ids.
BLOCKS = ("part int, block int, ids_before long, doc_ids array<long>, lengths array<long>, "
          "words binary, escaped binary")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    The tokenizer is a file of the tokenizers library that drops white space.
    Documents come in ascending order of doc_id, nulls first, across parts and
    blocks, each followed by ``end_id``. Ids are Simple-8b words; blocks are rows of
    Parquet files, so any store that Spark reaches can hold them, and a task's
    output counts once it is whole. A null text is an empty document. Rows that
    share a doc_id follow each other. An existing ``path`` is an error.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        data = f.read()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part = kept_by_worker(WordIds, data), TaskContext.get().partitionId()
        held, size, block, before = [], 0, 0, 0

        def row() -> pa.RecordBatch:
            words, escaped = encode(np.concatenate([ids for _, ids in held]))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "ids_before": before, "doc_ids": [doc for doc, _ in held],
                "lengths": [len(ids) for _, ids in held], "words": words.tobytes(), "escaped": escaped.tobytes()}],
                schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, ids_of(text.as_py() or b"", end_id)))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield row()
                    held, before, block, size = [], before + size, block + 1, 0
        if held:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("escaped", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""
    ship_package(spark)
    stored = spark.read.schema(BLOCKS).parquet(path)
    ends = F.sum("n").over(Window.orderBy("part"))  # one row per part
    parts = (stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .select("part", (ends - F.col("n")).alias("part_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escaped"], np.uint64),
                             int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["ids_before"] + ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.int64()),
                ], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = stored.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"),
                                            "n_tokens", "ids_crc32")
