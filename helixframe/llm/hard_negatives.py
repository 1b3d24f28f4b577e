"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.vectors import stacked, whole_vectors
from helixframe.session import materialize

#: Vectors and anchors that meet in one task, at most; and into how many ranges of
#: length the vectors are dealt, at most.
BLOCK, RANGES = 16_384, 64
#: Coordinates of an anchor whose feasible ranges are looked up.
FOCUS = 3
#: Rows that set the first threshold of a search for the best.
PROBE = 512
#: Columns of the result.
RESULT = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long",
          "negative_score": "long"}


class LengthBucket:
    """Vectors of similar length with a sorted list per coordinate, to find those whose
    inner product with an anchor reaches a threshold."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        sizes = np.sqrt((rows.astype(float) ** 2).sum(1))
        order = np.lexsort((keys, -sizes))
        self.keys, self.labels, self.sizes = keys[order], labels[order], sizes[order]
        self.longest = float(self.sizes[0]) if len(order) else 0.0
        self.rows, self.single = rows[order].astype(float), rows[order].astype(np.float32)
        directions = (self.rows / np.maximum(self.sizes, 1e-300)[:, None]).T
        self.lists = np.argsort(directions, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(directions, self.lists, axis=1)
        self.directions = directions

    def _reaching(self, anchor: np.ndarray, size: float, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more; None stands for all.

        Two unit vectors whose angle is at most that of the threshold differ by no more
        than it in their angles to any axis. That bounds each coordinate.
        """
        if least <= 0:
            return None
        if size * self.longest * (1 + 1e-9) < least:
            return np.empty(0, int)
        angle = math.acos(min(1.0, least / (size * self.longest))) + 1e-6
        direction, found = anchor / size, None
        for place in np.argsort(-np.abs(direction))[:FOCUS]:
            own = math.acos(max(-1.0, min(1.0, float(direction[place]))))
            low, high = math.cos(min(math.pi, own + angle)) - 1e-9, math.cos(max(0.0, own - angle)) + 1e-9
            if found is None:
                start, end = np.searchsorted(self.sorted[place], (low, high))
                found = self.lists[place, start:end]
            else:
                value = self.directions[place, found]
                found = found[(value >= low) & (value <= high)]
        return found

    def scores(self, anchor: np.ndarray, size: float, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score ``least`` or more, and their exact scores."""
        rows = self._reaching(anchor, size, least)
        # Sums of 32-bit floats are exact while they stay below 2**24.
        held = self.single if size * self.longest < 1 << 24 else self.rows
        anchor = anchor.astype(held.dtype)
        if rows is None or len(rows) > len(held) // 8:
            score = held @ anchor
            rows = np.arange(len(held)) if rows is None else rows
            score = score[rows]
        else:
            score = held[rows] @ anchor
        reached = score >= least
        return rows[reached], score[reached].astype(np.int64)

    def best_alike(self, key: int, label: int, anchor: np.ndarray, size: float, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``n`` best rows with the anchor's label, itself aside."""
        probe = np.flatnonzero((self.labels[:PROBE] == label) & (self.keys[:PROBE] != key))
        known = np.sort(self.rows[probe] @ anchor)[-n:]
        rows, score = self.scores(anchor, size, float(known[0]) if len(known) == n else -math.inf)
        alike = (self.labels[rows] == label) & (self.keys[rows] != key)
        rows, score = rows[alike], score[alike]
        first = np.lexsort((self.keys[rows], -score))[:n]
        return self.keys[rows[first]], score[first]


def _bucket(table: pa.Table) -> LengthBucket:
    """The distinct rows of ``table`` (key, label, embedding)."""
    table = table.group_by(["key", "label", "embedding"]).aggregate([])
    return LengthBucket(table["key"].to_numpy(), table["label"].to_numpy(), stacked(table["embedding"]))


def _best_positives(n: int):
    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and vectors.num_rows:
            bucket = _bucket(vectors)
            for key, label, size, anchor in zip(anchors["key"].to_pylist(), anchors["label"].to_pylist(),
                                                anchors["size"].to_pylist(), stacked(anchors["embedding"]).astype(float)):
                keys, scores = bucket.best_alike(key, label, anchor, size, n)
                found += [(key, k, s) for k, s in zip(keys.tolist(), scores.tolist())]
        names = ["anchor_id", "positive_id", "positive_score"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names)
    return search


def _best_negatives(n: int, least: int, most: int):
    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and vectors.num_rows:
            bucket = _bucket(vectors)
            for key, label, size, pairs, anchor in zip(anchors["key"].to_pylist(), anchors["label"].to_pylist(), anchors["size"].to_pylist(),
                                                       anchors["positives"].to_pylist(), stacked(anchors["embedding"]).astype(float)):
                lows = [-(-least * p["positive_score"] // 100) for p in pairs]
                rows, scores = bucket.scores(anchor, size, min(lows))
                other = bucket.labels[rows] != label
                rows, scores = rows[other], scores[other]
                order = np.lexsort((bucket.keys[rows], -scores))
                keys, falling = bucket.keys[rows[order]], -scores[order]
                for pair, low in zip(pairs, lows):
                    start, end = np.searchsorted(falling, -(most * pair["positive_score"] // 100)), np.searchsorted(falling, -low, "right")
                    found += [(key, pair["positive_id"], pair["positive_score"], k, -s)
                              for k, s in zip(keys[start:min(end, start + n)].tolist(), falling[start:min(end, start + n)].tolist())]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5, names)
    return search


class _Dealt:
    """Vectors dealt into blocks of similar length, where groups of anchors visit them."""

    def __init__(self, vectors: DataFrame, anchors: int):
        n = min(RANGES, -(-vectors.count() // BLOCK))
        edges = sorted(set(vectors.approxQuantile("size", [i / n for i in range(1, n)], 0.001))) if n > 1 else []
        reach = sum((F.when(F.col("size") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
        ranged = vectors.withColumn("reach", reach)
        self.ranges = {r.reach: (-(-r.n // BLOCK), r.longest)
                       for r in ranged.groupBy("reach").agg(F.count("*").alias("n"), F.max("size").alias("longest")).collect()}
        self.groups = max(1, -(-anchors // BLOCK))
        blocks = F.element_at(F.create_map(*[F.lit(x) for r, (n, _) in self.ranges.items() for x in (r, n)]), F.col("reach"))
        self.vectors = (ranged.withColumn("block", F.pmod("place", blocks))
                        .withColumn("visitors", F.explode(F.sequence(F.lit(0), F.lit(self.groups - 1)))))

    def visit(self, anchors: DataFrame, least: Column, search, schema: str) -> DataFrame:
        """What ``search`` finds for ``anchors`` in all blocks long enough to score ``least``."""
        blocks = F.array(*[F.struct(F.lit(r).alias("reach"), F.lit(n).alias("n"), F.lit(longest).alias("longest"))
                           for r, (n, longest) in self.ranges.items()])
        sent = (anchors.withColumn("visitors", F.pmod(F.xxhash64("key"), F.lit(self.groups)).cast("int"))
                .withColumn("range", F.explode(F.filter(blocks, lambda b: b["longest"] * F.col("size") >= least)))
                .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("range.n") - 1)))
                .withColumn("reach", F.col("range.reach")).drop("range"))
        by = ["reach", "block", "visitors"]
        return sent.groupBy(*by).cogroup(self.vectors.groupBy(*by)).applyInArrow(search, schema)


def _first(found: DataFrame, by: list[str], kind: str, n: int) -> DataFrame:
    """The ``n`` best rows of ``found`` for every value of ``by``, each only once."""
    order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the hardest usable negatives.

    ``vectors`` has vec_id, label and embedding; ``anchors`` says which rows are
    anchors. Components count as floor(256 * x), and a score is an inner product. An
    anchor's positives are its ``positives`` best other rows of its label. Negatives are
    the ``negatives`` best rows of other labels whose score is between ``least`` and
    ``most`` percent of the positive's, above which they are probably unmarked
    positives. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Every row is compared, in blocks of similar length: a block is
    visited by the anchors that it may have matches for, and sorted lists of coordinates
    narrow each search before exact scores decide.

    Rows with a null vec_id or label, or a vector that is null, empty, of another length than
    that of the smallest vec_id, or has a null, infinite or undefined component, take no
    part. Repeated rows count once; of several rows with an anchor's vec_id, the smallest
    by label and vector is the anchor. An empty table gives an empty result.
    """
    held = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("key"), F.col("label").cast("long").alias("label"), anchors.alias("anchor"), "embedding")
    held = materialize(whole_vectors(held).withColumn("place", F.monotonically_increasing_id()))
    first = held.agg(F.min(F.struct("key", F.octet_length("embedding").alias("n"))).alias("first")).first().first
    held = held.where(F.octet_length("embedding") == (first.n if first else 0))
    chosen = (held.where("anchor").groupBy("key").agg(F.min(F.struct("label", "embedding", "size")).alias("row"))
              .select("key", "row.*"))
    dealt = _Dealt(held.select("key", "label", "embedding", "size", "place"), chosen.count())
    if not dealt.ranges:
        return held.select(*[F.lit(0).cast(t).alias(c) for c, t in RESULT.items()]).limit(0)
    found = dealt.visit(chosen, F.lit(-math.inf), _best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    pairs = _first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("key")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = materialize(chosen.join(pairs, "key"))
    lowest = F.array_min(F.transform("positives", lambda p: p["positive_score"])) * (least / 100) - 1
    found = dealt.visit(known, lowest, _best_negatives(negatives, least, most),
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        *[F.col(c).cast(t).alias(c) for c, t in RESULT.items()])
