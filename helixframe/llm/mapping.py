"""Functions over blocks of whole texts, applied to a table of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helixframe.llm.words import blocks
from helixframe.session import ship_package


def map_texts(docs: DataFrame, make: Callable[[list[bytes]], list[pa.Array]], results: str,
              keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and what ``make`` returns
    for the texts, as columns declared by ``results``.

    ``make`` gets some whole texts as UTF-8, a null as an empty one, and returns
    an array per result column. No rows are shuffled. A kept column with the
    name of a result gives way to it.
    """
    ship_package(docs.sparkSession)
    added = StructType.fromDDL(results)
    names = [c for c in keep or docs.columns if c not in added.names]
    schema = StructType([docs.schema[c] for c in names] + added.fields)
    others = [c for c in names if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = dict(zip(others, batch.columns)) | {"text": batch.column(len(others)).view(pa.string())}
            for first, texts in blocks(batch.column(len(others)).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [held[c].slice(first, len(texts)) for c in names] + make(texts), schema.names)

    sent = docs.select(*[F.col(f"`{c}`") for c in others], F.col("text").cast("binary").alias("text as utf-8"))
    return sent.mapInArrow(run, schema)
