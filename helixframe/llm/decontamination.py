"""Benchmark passages in documents: winnowed fingerprints of both sides, joined in Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from helixframe.llm.mapping import map_texts
from helixframe.llm.words import PLAIN_WORDS, run_hashes, word_hashes
from helixframe.session import job_folder

#: Size of the filter that spares most passages of documents the join. A benchmark that
#: fills it makes the join larger, never the result different.
FILTER_BITS = 1 << 25

#: A passage by the fingerprint it keeps and by all its words.
_PASSAGE = ["print", "passage"]


def _passages(words: np.ndarray, length: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and hash of each run of ``length`` words.

    The fingerprint of ``span`` words is the least hash of the shorter runs in them, so
    neighbouring passages mostly share it. A passage with fewer words is its own.
    """
    whole = run_hashes(words, length)
    if length < span:
        return whole, whole
    k = (span + 1) // 2
    runs = run_hashes(words, k)
    least = runs[:len(whole)].copy()
    for i in range(1, span - k + 1):
        np.minimum(least, runs[i:i + len(whole)], out=least)
    return least, whole


def _lists(owner: np.ndarray, count: int, **fields: np.ndarray) -> pa.Array:
    """A list of structs for each of ``count`` owners, from rows sorted by owner."""
    arrays = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int32)) for x in fields.values()]
    offsets = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(arrays, list(fields)))


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder, so that Spark knows its size when it plans joins."""
    path = job_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def benchmark_passages(benchmark: DataFrame, span: int) -> DataFrame:
    """One row (name, length, print, passage) for each different passage of an item."""

    def cut(texts: list[bytes]) -> list[pa.Array]:
        words, starts, ends = word_hashes(texts, PLAIN_WORDS)
        lengths = np.minimum(ends - starts, span)
        rows = [np.zeros((4, 0), np.uint64)]
        for n in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == n)
            count = ends[own] - starts[own] - n + 1
            place = np.arange(count.sum()) + np.repeat(starts[own] - np.cumsum(count) + count, count)
            least, whole = _passages(words, n, span)
            rows.append(np.stack([np.repeat(own, count).astype(np.uint64), np.full(len(place), n, np.uint64),
                                  least[place], whole[place]]))
        item, length, least, whole = np.unique(np.concatenate(rows, axis=1), axis=1)
        return [_lists(item, len(texts), length=length.astype(np.int32), print=least, passage=whole)]

    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("name"), "text")
    found = map_texts(items, cut, "passages array<struct<length: int, print: bigint, passage: bigint>>", ["name"])
    return found.select("name", F.inline("passages"))


def _filter_of(passages: DataFrame) -> np.ndarray:
    """Bits for all fingerprints and passages; at most ``FILTER_BITS`` reach the driver."""
    bit = passages.select(F.explode(F.array(*_PASSAGE)).alias("hash")).select(
        F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    slots = bit.groupBy(F.expr("bit div 64").alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(max(1, FILTER_BITS // 64), np.int64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bits.view(np.uint64)


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _likely_passages(docs: DataFrame, passages: DataFrame, span: int) -> DataFrame:
    """Rows (text_key, place, length, print, passage) for passages of different texts that
    the filter takes for the benchmark's."""
    lengths = sorted(r.length for r in passages.select("length").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(passages))

    def cut(texts: list[bytes]) -> list[pa.Array]:
        words, starts, _ = word_hashes(texts, PLAIN_WORDS)
        rows = [np.zeros((4, 0), np.uint64)]
        for n in lengths:
            least, whole = _passages(words, n, span)
            place = np.flatnonzero(_in_filter(bits.value, least))
            place = place[_in_filter(bits.value, whole[place])]
            rows.append(np.stack([place.astype(np.uint64), np.full(len(place), n, np.uint64), least[place], whole[place]]))
        place, length, least, whole = np.concatenate(rows, axis=1)
        order = np.argsort(place, kind="stable")
        place = place[order].astype(np.int64)
        doc = np.searchsorted(starts, place, "right") - 1
        return [_lists(doc, len(texts), place=place - starts[doc], length=length[order].astype(np.int32),
                       print=least[order], passage=whole[order])]

    texts = docs.where("text is not null").select(F.md5("text").alias("text_key"), "text")
    found = map_texts(texts, cut, "passages array<struct<place: int, length: int, print: bigint, passage: bigint>>",
                      ["text_key"])
    return found.where(F.size("passages") > 0).dropDuplicates(["text_key"]).select("text_key", F.inline("passages"))


@F.arrow_udf(LongType())
def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.translate(PLAIN_WORDS).split()) for text in texts.to_pylist()], pa.int64())


def _words_of(places: str, length: str) -> F.Column:
    """Sorted places of the words in runs that begin at the sorted ``places``."""
    following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.element_at(places, -1) + F.col(length)))
    return F.flatten(F.zip_with(places, following, lambda a, b: F.sequence(a, F.least(a + F.col(length), b) - 1)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10,
                            keep: list[str] | None = None) -> DataFrame:
    """Add to ``docs`` what it shares with ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    ``span`` words in a row that an item also has are a passage; an item with
    fewer words is one passage as a whole. New columns: n_words; hit_words, the
    sorted places of words inside passages, from 0; and hit_items, the sorted
    item_ids (as strings) they come from. ``keep`` names the columns of ``docs`` to
    return, all by default; one with the name of a new column gives way to it.

    Both sides are cut into passages by tasks. Spark joins them on their fingerprint and
    extends a hit to the whole passage by a second hash. Each different text is
    looked up once, however many documents have it.

    Null texts have no words, and items without words match nothing. An item
    without an item_id counts for hit_words but can't be listed. Repeated items
    are listed once. An empty benchmark leaves all documents clean. A very long text
    costs one row for each of its words that begins a shared passage.
    """
    passages = _stored(benchmark_passages(benchmark, span), "benchmark-passages")
    likely = _stored(_likely_passages(docs, passages, span), "likely-passages")
    shared = likely.join(passages, _PASSAGE, "left_semi")
    words = (shared.groupBy("text_key", "length").agg(F.array_sort(F.collect_list("place")).alias("places"))
             .groupBy("text_key").agg(F.flatten(F.collect_list(_words_of("places", "length"))).alias("words"))
             .select("text_key", F.array_sort(F.array_distinct("words")).alias("hit_words")))
    items = (shared.select("text_key", *_PASSAGE).distinct().join(passages, _PASSAGE)
             .groupBy("text_key").agg(F.array_sort(F.collect_set("name")).alias("hit_items")))
    found = _stored(words.join(items, "text_key"), "shared-passages").withColumnRenamed("text_key", "key of the text")

    new = ["n_words", "hit_words", "hit_items"]
    kept = [F.col(f"`{c}`") for c in keep or docs.columns if c not in new]
    n_words = _count_words(F.coalesce("text", F.lit("")).cast("binary")).alias("n_words")
    return docs.select(*kept, n_words, F.md5("text").alias("key of the text")).join(
        found, "key of the text", "left").select(
        *kept, "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"))
