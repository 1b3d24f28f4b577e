"""Vectors as short codes: a byte for each part, which names the nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from helixframe.llm.vectors import stacked, whole_vectors

#: Distinct parts whose distances to all entries are held at once.
LEAVES = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For the rows of ``parts``, blocks of distinct ones, each with the number of rows
    that are like it, its nearest row of ``entries`` and the squared distance.

    In lexicographic order the distinct parts are the leaves of a trie, from first to
    last as a depth-first walk meets them. Every node holds the distances that its
    coordinates have added up to all entries, so parts with a common beginning share
    that sum. Ties go to the entry with the lower index.
    """
    order = np.lexsort(parts.T[::-1])
    parts = parts[order]
    #: The first coordinate in which a row differs from the one before.
    differs = parts[1:] != parts[:-1]
    branch = np.concatenate([[0], np.where(differs.any(1), differs.argmax(1), parts.shape[1])])
    starts = np.flatnonzero(branch < parts.shape[1])
    counts = np.diff(np.append(starts, len(parts)))
    for first in range(0, len(starts), LEAVES):
        leaves = parts[starts[first:first + LEAVES]]
        forks = branch[starts[first:first + LEAVES]].copy()
        forks[0] = 0
        nodes, sums = np.zeros(len(leaves), int), np.zeros((1, len(entries)), np.int64)
        for place in range(parts.shape[1]):
            new = np.flatnonzero(forks <= place)  # where a node of this depth begins
            sums = sums[nodes[new]] + (leaves[new, place, None] - entries[:, place]) ** 2
            nodes = np.cumsum(forks <= place) - 1
        nearest = sums.argmin(1)
        yield leaves, counts[first:first + LEAVES], nearest, sums[np.arange(len(leaves)), nearest]


def _cut(vectors: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as (part, row, place), filled up with zeros to the codebooks' size."""
    rows = stacked(vectors).astype(np.int64)
    rows = np.pad(rows, ((0, 0), (0, books.shape[0] * books.shape[2] - rows.shape[1])))
    return rows.reshape(len(rows), books.shape[0], -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id") -> np.ndarray:
    """Codebooks of ``vectors`` (``key``, embedding as whole numbers): part, entry, place.

    The first ones are the parts of the ``entries`` vectors with the smallest keys.
    Each round moves every entry to the mean of its nearest parts, rounded down;
    entries without any stay. Tasks sum up their own vectors, so only sums per entry
    are shuffled, and only codebooks reach the driver. The vectors are read
    ``rounds`` + 1 times.
    """
    first = stacked(pa.array([r.embedding for r in vectors.select(key, "embedding").orderBy(key, "embedding").limit(entries).collect()]))
    books = np.pad(first, ((0, 0), (0, -first.shape[1] % parts))).reshape(len(first), parts, -1).transpose(1, 0, 2).astype(np.int64)
    for _ in range(rounds):
        now = books

        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            sums, found = np.zeros(now.shape, np.int64), np.zeros(now.shape[:2], np.int64)
            for batch in batches:
                for part, rows in enumerate(_cut(batch.column(0), now) if batch.num_rows else []):
                    for leaves, counts, nearest, _ in nearest_entries(rows, now[part]):
                        np.add.at(sums[part], nearest, leaves * counts[:, None])
                        np.add.at(found[part], nearest, counts)
            part, entry = np.nonzero(found)
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": found[part, entry], "sums": [*sums[part, entry]]},
                                             pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()),
                                                        ("sums", pa.list_(pa.int64()))]))

        moved = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])]
        books = books.copy()
        for row in moved.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
            books[row.part, row.entry] = [row[f"s{i}"] // row.n for i in range(books.shape[2])]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with its embedding replaced by code (a byte per part) and error, the
    squared distance between the vector and what its code stands for."""
    others = [f for f in vectors.schema if f.name not in ("embedding", "size", "code", "error")]
    schema = StructType([*others, StructField("code", BinaryType()), StructField("error", LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, rows in enumerate(_cut(batch.column(len(others)), books)):
                order, at = np.lexsort(rows.T[::-1]), 0
                for _, counts, nearest, distance in nearest_entries(rows, books[part]):
                    alike = order[at:at + counts.sum()]
                    code[alike, part] = np.repeat(nearest, counts)
                    error[alike] += np.repeat(distance, counts)
                    at += len(alike)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                                             schema.names)

    return vectors.select(*[f"`{f.name}`" for f in others], "embedding").mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with the vector that each code stands for, as ``embedding`` in units."""
    places = F.flatten(F.array(*[
        F.element_at(F.lit((book / 256).tolist()), F.conv(F.hex(F.substring("code", part + 1, 1)), 16, 10).cast("int") + 1)
        for part, book in enumerate(books)]))
    return codes.withColumn("embedding", places)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Compress the column embedding of ``vectors``: its rows with code and error in
    place of it, and the codebooks (part, entry, place) that give codes their meaning.

    Components count as floor(256 * x). Vectors that are null or empty, or have a null,
    infinite or undefined component, are left out, as are those that are longer or
    shorter than the vector with the smallest key. If the length isn't a multiple of
    ``parts`` (``entries`` is at most 256), the last part is filled up with zeros.
    Repeated rows are coded alike. With fewer than ``entries`` vectors the codebooks
    are smaller; an empty table gives an empty result.
    """
    whole = whole_vectors(vectors)
    least = whole.agg(F.min(F.struct(key, F.octet_length("embedding").alias("n"))).alias("first")).first().first
    if least is None:
        return encode_vectors(whole, np.zeros((parts, 0, 0), np.int64)), np.zeros((parts, 0, 0), np.int64)
    whole = whole.where(F.octet_length("embedding") == least.n)
    books = learn_codebooks(whole, parts, entries, rounds, key)
    return encode_vectors(whole, books), books
