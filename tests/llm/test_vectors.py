"""Vector codes and hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from helixframe.llm import hard_negatives, jobs
from helixframe.llm.hard_negatives import LengthBucket, mine_hard_negatives
from helixframe.llm.vector_codes import compress_vectors, decode_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_rows(n: int, width: int = 32, seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    shared = [rng.gauss(0, 0.2) for _ in range(width)]
    centres = [[x + rng.gauss(0, 0.07) for x in shared] for _ in range(3)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.12))) for c in centres[i % 3]], i % 3) for i in range(n)]
    rows += [(n + i, rows[7][1], 1) for i in range(20)]  # one vector many times
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.5] * (width - 1)]
    return rows + [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, rows[3][1], None), (6001, [0.0] * width, 2)]


def usable(rows: list[tuple], width: int = 32) -> dict[int, tuple[list[int], int | None]]:
    return {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}


def test_codes_equal_brute_force(spark, tmp_path):
    rows = made_rows(150)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = usable(rows)
    cut = {i: [v[p * 2:p * 2 + 2] for p in range(16)] for i, (v, _) in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for parts in cut.values():
                groups.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[j])] if j in groups else e for j, e in enumerate(book)]
    found = {i: [nearest(parts[p], books[p]) for p in range(16)] for i, parts in cut.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = {(i, "".join(f"{j:02x}" for _, j in f), error[i], sum(error[o] for o in error if kept[o][1] == kept[i][1]), digest)
                for i, f in found.items()}
    assert set(map(tuple, jobs.encode_embeddings(spark, str(tmp_path)).collect())) == expected


def test_codes_of_few_odd_and_no_vectors(spark):
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.shape[1] == 0
    rows = [(2, [0.5] * 5, 1), (1, [0.25] * 5, 1), (1, [0.25] * 5, 1), (3, [1.0] * 4, 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as code", "1 as error"), parts=2)
    found = {r.vec_id: (r.error, r.embedding[:5]) for r in decode_vectors(codes, books).collect()}
    assert found == {1: (0, [0.25] * 5), 2: (0, [0.5] * 5)} and codes.count() == 3


def test_trie_gives_nearest_entries_of_all_parts():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-6, 6, (20_000, 4)), rng.integers(-6, 6, (30, 4))
    seen = 0
    for leaves, counts, nearest, distance in nearest_entries(parts, entries):
        all_distances = ((leaves[:, None] - entries) ** 2).sum(2)
        assert (nearest == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
        seen += counts.sum()
    assert seen == len(parts)


@pytest.mark.parametrize("block", [32_768, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_rows(240)
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(3), (jobs.F.col("vec_id") % 9) == 0)
    vectors = {i: (v, label) for i, (v, label) in usable(rows).items() if label is not None}
    expected = set()
    for anchor, (a, label) in vectors.items():
        if anchor % 9:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, (v, _) in vectors.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if vectors[i][1] == label][:5]:
            usable_ones = [(i, -s) for s, i in scores if vectors[i][1] != label and 50 * positive <= -100 * s <= 95 * positive]
            expected |= {(anchor, p, rank, i, positive, s) for rank, (i, s) in enumerate(usable_ones[:3], 1)}
    assert set(map(tuple, found.collect())) == expected and len(expected) > 50
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), jobs.F.lit(True)).count() == 0


def test_coordinate_ranges_lose_no_row_and_spare_some():
    rng = np.random.default_rng(3)
    rows = rng.integers(-200, 200, (3000, 8))
    bucket = LengthBucket(np.arange(3000), np.zeros(3000, int), rows)
    spared = 0
    for anchor in rows[:60].astype(float):
        size, exact = float(np.sqrt(anchor @ anchor)), bucket.rows @ anchor
        least = float(np.sort(exact)[-5])
        found, scores = bucket.scores(anchor, size, least)
        assert sorted(found) == sorted(np.flatnonzero(exact >= least)) and (scores == exact[found]).all()
        spared += 3000 - len(bucket._reaching(anchor, size, least))
    assert spared > 60 * 1000
