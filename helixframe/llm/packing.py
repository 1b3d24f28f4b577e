"""Packing of tokenized documents into sequences of a fixed length, in order."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.remembering import kept_by_worker
from helixframe.llm.tokenizing import WordIds
from helixframe.session import ship_package

#: Tokens of padding that a cut inside a document is worth: after a sentence, and
#: elsewhere.
SENTENCE_CUT, PLAIN_CUT = 4, 64
#: Tokens that one optimisation spans. The last sequence of a span stays open.
SPAN_TOKENS = 1_000_000


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Places to cut at, from the first to the last, with no two neighbours more than
    ``length`` apart and the least sum of padding and ``costs``.

    ``places`` rise, in steps of at most ``length``. As padding is linear in a
    window's size, the best start for a window's end is a minimum over a sliding
    range of places, which a monotone queue holds.
    """
    where, cost = places.tolist(), costs.tolist()
    previous = [0] * len(where)
    queue: deque[tuple[int, int, int]] = deque([(where[0], where[0], 0)])
    for i in range(1, len(where)):
        at = where[i]
        while queue[0][1] < at - length:
            queue.popleft()
        key, _, previous[i] = queue[0]
        key += cost[i] + length  # cost so far plus the place, as later windows compare it
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, i))
    cuts, i = [], len(where) - 1
    while i:
        cuts.append(where[i])
        i = previous[i]
    return cuts[::-1]


class Packer:
    """Turns a stream of documents into pieces of sequences."""

    def __init__(self, length: int, sentence_ends: np.ndarray, first_sequence: int):
        self.length, self.sentence_ends, self.sequence = length, sentence_ends, first_sequence
        self.held: list[tuple[object, int, np.ndarray, int]] = []  # key, start, ids, tokens of the document
        self.size = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.held.append((key, 0, ids, len(ids)))
        self.size += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the held tokens may be cut, and what each cut costs."""
        ids = np.concatenate([x[2] for x in self.held])
        ends = np.cumsum([len(x[2]) for x in self.held])
        cost = np.full(len(ids) + 1, -1, np.int32)
        cost[:: max(1, self.length // 8)] = PLAIN_CUT
        cost[1:][self.sentence_ends[ids]] = SENTENCE_CUT
        cost[0] = cost[ends] = 0
        places = np.flatnonzero(cost >= 0)
        return places, cost[places]

    def pieces(self, last: bool) -> Iterator[tuple[object, int, int, int, int, int, int]]:
        """Rows of all full sequences held: key, start, length, crc32, tokens of the
        document, sequence and offset. Unless ``last``, the final one stays held."""
        if not self.held:
            return
        cuts = choose_cuts(*self._places(), self.length)
        held, self.held = deque(self.held), []
        at = offset = 0
        for cut in cuts if last else cuts[:-1]:
            while at < cut:
                key, start, ids, total = held.popleft()
                n = min(len(ids), cut - at)
                yield key, start, n, zlib.crc32(ids[:n].tobytes()), total, self.sequence, offset
                at, offset = at + n, offset + n
                if n < len(ids):
                    held.appendleft((key, start + n, ids[n:], total))
            self.sequence, offset = self.sequence + 1, 0
        self.held = list(held)
        self.size = sum(len(x[2]) for x in self.held)


def _encoder(data: str) -> tuple[WordIds, np.ndarray]:
    """The tokenizer, and which of its ids end a sentence."""
    ids = WordIds(data)
    ends = np.zeros(ids.words.tokenizer.get_vocab_size() + 1, bool)
    for token, i in ids.words.tokenizer.get_vocab().items():
        ends[i] = token.removesuffix("</w>")[-1:] in tuple(".!?")
    return ids, ends


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
                   key: str = "doc_id") -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    The tokenizer (a file of the tokenizers library that drops white space) gives a
    document's ids, followed by ``end_id``. Documents keep their order within an
    input partition, and no sequence spans two, so nothing is shuffled. Cuts are
    chosen by dynamic programming over the ends of documents and sentences (and
    some places in between, for texts without sentences), so that padding plus a
    penalty per cut document is smallest.

    Returns one row per piece: ``key``, start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (its place in the sequence). Pieces of a sequence follow
    each other without gaps. A null text is an empty document: one ``end_id``.
    Repeated rows are packed each on their own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        data = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, sentence_ends = kept_by_worker(_encoder, data)
        packer = Packer(length, np.append(sentence_ends, np.zeros(end_id + 1, bool)),
                        TaskContext.get().partitionId() << 32)
        kind = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if found := list(packer.pieces(last)):
                keys, *numbers = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind), *(pa.array(x, pa.int64()) for x in numbers)],
                    [key, *(x.split()[0] for x in PIECES.split(", "))])

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, ids_of(text.as_py() or b"", end_id))
                if packer.size >= SPAN_TOKENS:
                    yield from rows(False)
        yield from rows(True)

    kept = docs.select(key, F.col("text").cast("binary").alias("text"))
    return kept.mapInArrow(pack, f"`{key}` {kept.schema[key].dataType.simpleString()}, {PIECES}")
