"""Embedding vectors as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from helixframe.session import ship_package

#: Steps per unit, and the largest size of a component in steps. Larger components
#: count as this, which keeps sums of squares within 64 bits.
STEPS, LARGEST = 256, 1 << 22


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``column`` as little-endian 32-bit integers, floor(256 * x), and
    their Euclidean length in a last column, size.

    Rows whose vector is null or empty, or holds a null, infinite or undefined
    component, are left out.
    """
    ship_package(vectors.sparkSession)
    others = [f for f in vectors.schema if f.name not in (column, "size")]
    schema = StructType([*others, StructField(column, BinaryType()), StructField("size", DoubleType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(len(others))
            lengths = np.diff(held.offsets.to_numpy())
            usable = lengths * held.is_valid().to_numpy(zero_copy_only=False) > 0
            values = held.values.slice(held.offsets[0].as_py(), int(lengths.sum())).to_numpy(zero_copy_only=False).astype(float)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            ends = np.cumsum(lengths)
            usable &= bad[ends] == bad[ends - lengths]
            steps = np.clip(np.floor(np.where(np.isfinite(values), values, 0) * STEPS), -LARGEST, LARGEST).astype("<i4")
            rows = np.flatnonzero(usable)
            data = [steps[end - n:end].tobytes() for end, n in zip(ends[rows], lengths[rows])]
            squares = np.concatenate([[0.0], np.cumsum(steps.astype(float) ** 2)])
            sizes = np.sqrt(squares[ends[rows]] - squares[ends[rows] - lengths[rows]])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.columns[:-1]), pa.array(data, pa.binary()), pa.array(sizes)], schema.names)

    return vectors.select(*[f"`{f.name}`" for f in others], f"`{column}`").mapInArrow(convert, schema)


def stacked(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, as rows of a matrix."""
    data = vectors.to_pylist()
    return np.frombuffer(b"".join(data), "<i4").reshape(len(data), -1)
