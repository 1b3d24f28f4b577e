"""Near-duplicate groups of documents by MinHash with exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.components import connected_components
from helixframe.llm.words import SPACED_WORDS, blocks, mixed, run_hashes, word_hashes
from helixframe.session import materialize, ship_package

#: Minima per document, as bands of rows. Two texts at a similarity of 0.85 share
#: no band with a probability of 5 in 100,000; at 0.8, of 15 in 10,000.
BANDS, ROWS = 21, 6
#: Distinct texts, and shingles, that one comparison holds in memory at most.
CELL_TEXTS, CELL_SHINGLES = 2048, 2_000_000
#: Texts whose copies make up this fraction (one in so many) of all documents are common.
COMMON = 1000


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles, as 64-bit hashes. A text of fewer
    words is one shingle; a text without words has none."""
    hashes, starts, ends = word_hashes(texts, SPACED_WORDS)
    runs = run_hashes(hashes, words)
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        else:
            yield run_hashes(hashes[start:end], end - start) if end > start else runs[:0]


def _sketcher(words: int):
    """Arrow function: texts to set size, set identity, band keys and signature."""
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    shifts = draw.integers(0, 1 << 64, BANDS * ROWS, dtype=np.uint64)
    joiners = draw.integers(0, 1 << 64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)

    def minima(sets: list[np.ndarray]) -> np.ndarray:
        """The minimum of every universal hash function over each non-empty set."""
        flat = np.concatenate(sets) & np.uint64(0xFFFFFFFF)
        offsets = np.cumsum([0] + [len(s) for s in sets[:-1]])
        out = np.empty((len(factors), len(sets)), np.uint64)
        held = np.empty_like(flat)
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            np.multiply(flat, factor, out=held)
            np.add(held, shift, out=held)
            np.minimum.reduceat(held, offsets, out=out[i])
        return out.T >> np.uint64(32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                sets = list(shingle_sets(texts, words))
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, signatures = [None] * len(sets), [None] * len(sets)
                if full:
                    least = minima([sets[i] for i in full])
                    keys = mixed((least.reshape(-1, BANDS, ROWS) * joiners).sum(2) + np.arange(BANDS, dtype=np.uint64))
                    for i, key, low in zip(full, keys.view(np.int64), least.astype(np.uint8)):
                        bands[i], signatures[i] = key, low.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ], ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return sketch


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether two sets share at least ``percent`` of their union, for all pairs of
    a bounded cell, from one incidence matrix of the shingles that recur."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    recurs = count[column] > 1
    owner, column = owner[recurs], (np.cumsum(count > 1) - 1)[column[recurs]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 8_000_000 // len(sets))
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [left, left + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - left)), np.float32)
        held[owner[a:b], column[a:b] - left] = 1
        shared += held @ held.T
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def _alike(signatures: list[bytes], percent: int) -> np.ndarray:
    """Which members of a cell have a partner whose signature agrees in nearly the
    share of places that ``percent`` asks for (five standard deviations less)."""
    held = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    p, n = percent / 100, held.shape[1]
    least = n * p - 5 * (n * p * (1 - p)) ** 0.5
    found = np.zeros(len(held), bool)
    for i in range(len(held)):
        if not found[i]:
            near = np.count_nonzero(held == held[i], axis=1) >= least
            if np.count_nonzero(near) > 1:
                found |= near
    return found


def _confirmer(words: int, percent: int):
    """Arrow function: rows sorted by cell to links between members of a cell."""

    def confirm(ids: np.ndarray, texts: list[bytes], signatures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keep = np.flatnonzero(_alike(signatures, percent))
        if len(keep) < 2:
            return ids[:0], ids[:0]
        order = keep[np.argsort(ids[keep], kind="stable")]
        ids = ids[order]
        sets = [s for _, held in blocks([texts[i] for i in order]) for s in shingle_sets(held, words)]
        linked = _links(sets, percent)
        label = np.arange(len(ids), dtype=np.int32)
        while True:  # to the smallest member that links lead to
            least = np.where(linked, label, np.int32(len(ids))).min(1)
            least = np.minimum(label, least)[np.minimum(label, least)]
            if (least == label).all():
                break
            label = least
        moved = label != np.arange(len(ids))
        return ids[moved], ids[label[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, ([], [], [])
        for batch in batches:
            out = []
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "text", "signature"))):
                if key != cell:
                    if len(held[0]) > 1:
                        out.append(confirm(np.array(held[0], np.int64), *held[1:]))
                    cell, held = key, ([], [], [])
                elif held[0][-1] == row[0] and held[1][-1] == row[1] and held[2][-1] == row[2]:
                    continue  # a repeated row
                for values, value in zip(held, row):
                    values.append(value)
            if out:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*out)], ["a", "b"])
        if len(held[0]) > 1:
            yield pa.RecordBatch.from_arrays([*confirm(np.array(held[0], np.int64), *held[1:])], ["a", "b"])

    return run


def _cells(bands: DataFrame) -> DataFrame:
    """Members (cell, doc_id) of every set of texts that share a band.

    Bands with the same members count once. A band with more members than one
    comparison may hold is cut into parts, and each two parts make a cell.
    """
    bands = bands.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    members = [F.sum(F.pmod(F.xxhash64("doc_id", F.lit(i)), F.lit(1 << 40))).alias(f"members{i}") for i in (1, 2)]
    same = (bands.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), *members)
            .where("n > 1").groupBy("n", "size", "members1", "members2").agg(F.min("band").alias("band")))
    parts = F.greatest(F.ceil(F.col("n") / CELL_TEXTS), F.ceil(F.col("size") / CELL_SHINGLES))
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("parts"))
    pairs = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: o != F.col("part")),
                        lambda o: F.xxhash64("band", F.least(o, F.col("part")), F.greatest(o, F.col("part"))))
    return (bands.select("doc_id", "band").join(same.select("band", parts.alias("parts")), "band")
            .withColumn("part", part)
            .select("doc_id", F.explode(F.when(F.col("parts") == 1, F.array("band")).otherwise(pairs)).alias("cell")))


def _labelled(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Add to ``sketches`` the component of every document with words.

    A text with very many copies would send all of them to one task. Such texts,
    each a ``COMMON``-th of all documents or more and so at most ``COMMON``, are
    broadcast; all others are joined by key.
    """
    texts = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    texts = texts.join(groups, "node", "left").select("set_key", "copies", F.coalesce("component", "node").alias("component"))
    least = max(2, sketches.count() / COMMON)
    common = F.broadcast(texts.where(F.col("copies") >= least).drop("copies"))
    others = texts.where(F.col("copies") < least).drop("copies")
    marked = sketches.join(common, "set_key", "left")
    settled = F.col("set_key").isNull() | F.col("component").isNotNull()
    return marked.where(settled).unionByName(marked.where(~settled).drop("component").join(others, "set_key", "left"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are nearly equal.

    ``docs`` has ``doc_id`` (long) and ``text``. Two documents are linked when
    the intersection of their sets has at least ``percent`` percent of the
    union. Returns one row per input row: doc_id, n_shingles (size of the set),
    component_id (the smallest doc_id that links lead to) and kept (whether the
    document is that one).

    Texts with equal sets are joined first, so copies cost one comparison. A
    null, empty or blank text has no shingles and no links. Rows that share a
    doc_id count as one document. A row without a doc_id is kept, with a null
    component. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = materialize(texts.mapInArrow(
        _sketcher(words), "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"))
    first = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(
        sketches.join(first.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"])
        .dropDuplicates(["doc_id", "set_key"]).select("doc_id", "n_shingles", "bands", "signature"))
    cells = _cells(distinct).join(distinct.select("doc_id", "signature"), "doc_id")
    members = texts.join(cells, "doc_id").repartition("cell").sortWithinPartitions("cell", "doc_id")
    links = members.mapInArrow(_confirmer(words, percent), "a long, b long")
    groups = connected_components(links)
    found = _labelled(sketches.select("doc_id", "n_shingles", "set_key"), groups)
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
