"""The quality classifier on held-out texts, all made up for the test."""

from __future__ import annotations

import random

from helixframe.llm.quality_classifier import score_quality


def made_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(20, 200))]
    return " ".join(words) if good else rng.choice([" ".join(w + "###" for w in words), f"{words[0]} " * 60])


def test_held_out_texts_get_the_right_label(spark):
    rng = random.Random(8)
    rows = [(i, made_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    labelled = spark.createDataFrame([r for r in rows if r[0] % 3] + [(2001, None, 1), (2002, "x", None)], "doc_id long, text string, label int")
    odd = [(1000, None, 1), (1001, "", 1), (1002, " \n ", 1), (1003, made_text(rng, True) * 500, 1), (1004, "½ ### é", 0), (1004, "½ ### é", 0)]
    docs = spark.createDataFrame([r for r in rows if not r[0] % 3] + odd, "doc_id long, text string, score int").repartition(3)
    found = score_quality(docs, labelled.drop("label"), labelled.drop("text"))
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == 305 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found.values())
    right = sum(found[i].predicted == label for i, _, label in rows if not i % 3)
    assert right >= 295 and found[1003].predicted == 1
    assert found[1000].score == found[1001].score == found[1002].score


def test_without_labels_or_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert [tuple(r) for r in score_quality(docs, nothing, nothing).collect()] == [("some text", 0.5, 1)]
    assert score_quality(docs.limit(0), nothing, nothing).count() == 0
