"""A quality score for texts: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.mapping import map_texts
from helixframe.llm.remembering import WordMemory, kept_by_worker
from helixframe.session import ship_package

#: Labelled documents that the classifier learns from, at most, and how often it sees each.
SAMPLE_DOCS, PASSES = 8_000, 3
#: Features are numbered by this many bits of a hash.
FEATURE_BITS = 20
#: Step size of follow-the-regularised-leader, its damping, and its L1 and L2 penalties.
STEP, DAMPING, L1, L2 = 20.0, 1.0, 1e-5, 1e-5

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_MIX, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Stands for every pair of equal neighbours, whichever token repeats.
_REPEAT = np.uint64(1)


def _token_hashes(word: bytes) -> bytes:
    return np.array([zlib.crc32(t.encode()) for t in _TOKENS.findall(word.decode())], "<u4").tobytes()


class NgramFeatures:
    """Numbers of the features of a text: its tokens and its pairs of neighbouring tokens.

    A token is a run of letters and digits, or of signs; the case of letters counts.
    """

    def __init__(self):
        self.words = WordMemory(_token_hashes)

    def __call__(self, text: bytes) -> np.ndarray:
        one = np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), "<u4").astype(np.uint64)
        left, right = one[:-1], one[1:]
        two = np.where(left == right, _REPEAT, left * _MIX + right)
        return (np.concatenate([one, two]) * _SPREAD >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def learn_weights(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights per feature, and the bias as last one, from (features, label) pairs.

    A text's input is the share that each feature has among all of its features. Each
    example moves the weights of its own features only, and each feature's steps
    shrink with the squares of its past gradients.
    """
    z, squares = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(z, squares):
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((DAMPING + np.sqrt(squares)) / STEP + L2)

    inputs = []
    for features, label in examples:
        at, count = np.unique(features, return_counts=True)
        inputs.append((np.append(at, 1 << FEATURE_BITS), np.append(count / max(len(features), 1), 1.0), label))
    for _ in range(passes):
        for at, share, label in inputs:
            now, seen = weights(z[at], squares[at]), squares[at]
            gradient = (_probability(now @ share) - label) * share
            squares[at] = seen + gradient ** 2
            z[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(seen)) / STEP * now
    return weights(z, squares).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> DataFrame:
    """Rows (rank, text, label) of up to ``size`` different texts of ``docs`` that ``labels`` covers.

    The texts with the smallest hashes are taken, so the choice doesn't depend on
    the order of rows. Copies count as one text, with their largest label. Only hashes
    are joined to labels; the chosen texts are fetched afterwards.
    """
    ranked = docs.where("text is not null").withColumn("rank", F.xxhash64("text"))
    chosen = (ranked.select("doc_id", "rank").join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
              .groupBy("rank").agg(F.max("label").alias("label")).orderBy("rank").limit(size))
    return (ranked.select("rank", "text").join(F.broadcast(chosen), "rank")
            .groupBy("rank").agg(F.min("text").alias("text"), F.max("label").alias("label")))


def train_classifier(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> bytes:
    """Weights learnt from a bounded sample of ``docs`` (doc_id, text) with a label of 0 or 1
    in ``labels`` (doc_id, label), as 32-bit floats.

    One task learns from the sample, as each example builds on those before it; only
    the weights come back. Without any labelled text all weights are 0.
    """
    ship_package(docs.sparkSession)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, examples = NgramFeatures(), []
        for batch in batches:
            examples += [(features(text.as_py()), label) for text, label in zip(*batch.columns[1:], strict=True)]
        weights = learn_weights([(x, label.as_py()) for x, label in examples])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    sample = labelled_sample(docs, labels, size).select("rank", F.col("text").cast("binary").alias("text"), F.col("label").cast("int"))
    found = sample.repartition(1).sortWithinPartitions("rank").mapInArrow(learn, "weights binary").first()
    return found.weights if found else np.zeros((1 << FEATURE_BITS) + 1, np.float32).tobytes()


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  keep: list[str] | None = None) -> DataFrame:
    """Add score and predicted to ``docs``: how likely label 1 is for each whole text,
    from 0 to 1, and 1 where that is at least ``threshold``, else 0.

    The classifier learns from up to ``SAMPLE_DOCS`` different texts of ``learn_from``
    (doc_id, text) that ``labels`` (doc_id, label) covers; more don't change its cost. A text's score is a
    sparse dot product over its words and word pairs, so a very long text takes time
    in proportion, and repeated rows score alike. Texts that are null, empty or blank
    get the score of the bias alone. An empty ``docs`` gives an empty result; without
    labels all scores are 0.5. ``keep`` names the columns of ``docs`` to return (all);
    one called like a result gives way to it.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train_classifier(learn_from, labels))

    def score(texts: list[bytes]) -> list[pa.Array]:
        weight, features = np.frombuffer(weights.value, np.float32), kept_by_worker(NgramFeatures)
        found = [features(text) for text in texts]
        likely = _probability(np.array([(weight[x].mean(dtype=float) if len(x) else 0.0) for x in found]) + float(weight[-1]))
        return [pa.array(likely, pa.float64()), pa.array((likely >= threshold).astype(np.int32))]

    return map_texts(docs, score, "score double, predicted int", keep)
