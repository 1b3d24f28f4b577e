"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

import math
import sys
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.mapping import map_texts
from helixframe.llm.remembering import ENTRY_BYTES, LONGEST_WORD, REMEMBERED_BYTES, kept_by_worker

#: The labelled sample: documents per language, characters of each, and characters
#: per language. Its size does not grow with the corpus.
SAMPLE_DOCS, SAMPLE_DOC_CHARS, SAMPLE_CHARS = 60, 4000, 60_000
#: The answer for texts without a letter.
UNDETERMINED = "und"


def labelled_sample(labelled: DataFrame) -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` characters of text for every value of ``lang``.

    The texts with the smallest hashes are taken, so the sample doesn't depend on
    the order of rows; copies count as one text. Rows without text or lang are ignored.
    """
    usable = labelled.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("rank"), "text")
    order = Window.partitionBy("lang").orderBy("rank")
    first = usable.select("lang", "rank").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS)
    chosen = (usable.join(F.broadcast(first), ["lang", "rank"])
              .groupBy("lang", "rank").agg(F.min(F.substring("text", 1, SAMPLE_DOC_CHARS)).alias("part")))
    sample: dict[str, str] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        sample[row.lang] = (sample.get(row.lang, "") + " " + row.part)[:SAMPLE_CHARS]
    return sample


_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def spaced_words(text: str) -> str:
    """The runs of letters of ``text`` in lower case, each between single spaces."""
    return f" {' '.join(_LETTERS.findall(text.lower()))} "


class SuffixAutomaton:
    """All substrings of a text, as a graph whose paths from state 0 spell them.

    Once built, it lies in flat arrays: the letters that lead on from each state, and
    the states they lead to.
    """

    def __init__(self, text: str):
        steps: list[dict[str, int]] = [{}]
        length, link, last = [0], [-1], 0
        for letter in text:
            new = len(length)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and letter not in steps[at]:
                steps[at][letter] = new
                at = link[at]
            if at >= 0:
                to = steps[at][letter]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    split = len(length)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and steps[at].get(letter) == to:
                        steps[at][letter] = split
                        at = link[at]
                    link[to] = link[new] = split
            last = new
        self.letters = [sys.intern("".join(step)) for step in steps]
        self.states = array("i", [to for step in steps for to in step.values()])
        self.first = array("i", accumulate(map(len, steps), initial=0))

    def phrases(self, text: str) -> int:
        """Into how few substrings of the automaton's text ``text`` can be cut, when
        each is the longest match from where the last one ended. A letter that the
        automaton lacks is a phrase of its own."""
        letters, states, first = self.letters, self.states, self.first
        count = at = 0
        for letter in text:
            step = letters[at].find(letter)
            if step < 0:
                count += at != 0
                at, step = 0, letters[0].find(letter)
                if step < 0:
                    count += 1
                    continue
            at = states[first[at] + step]
        return count + (at != 0)


class CrossParser:
    """Phrases per language that whole texts need, summed over their words.

    Texts are parsed word by word, so each automaton holds the distinct words of its
    language's sample.
    """

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in sample]
        texts = [spaced_words(text) for _, text in sample]
        self.automata = [SuffixAutomaton(f" {' '.join(dict.fromkeys(t.split()))} ") for t in texts]
        #: A phrase costs the bits that point into the language's sample.
        self.bits = np.array([math.log2(len(t) + 2) for t in texts])
        self.most = REMEMBERED_BYTES // (ENTRY_BYTES + 4 * len(texts))
        self._start()

    def _start(self) -> None:
        self.places: dict[bytes, int] = {}
        self.costs = np.zeros((1024, len(self.languages) + 1), np.int32)

    def _learn(self, words: list[bytes]) -> None:
        """Parse each word once; the last column of ``costs`` counts its letters."""
        while len(self.places) + len(words) > len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        for word in words:
            place = self.places[word] = len(self.places)
            letters = spaced_words(word.decode())
            self.costs[place] = 0
            if len(letters) > 2:
                self.costs[place, :-1] = [a.phrases(letters) for a in self.automata]
                self.costs[place, -1] = len(letters)

    def __call__(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The language whose sample explains each text in the fewest bits, and by
        which share it beats the next one."""
        parts = [t.split() for t in texts]
        new = set().union(*parts).difference(self.places)
        if len(self.places) + len(new) > self.most:
            self._start()
            new = set().union(*parts)
        long = [word for word in new if len(word) > LONGEST_WORD]
        self._learn([*new.difference(long), *long])
        names, scores = [], []
        for words in parts:
            total = self.costs[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.int64)
            if not total[-1] or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            bits = total[:-1] * self.bits
            order = np.argsort(bits, kind="stable")
            names.append(self.languages[order[0]])
            scores.append(1.0 - float(bits[order[0]] / bits[order[1]]) if len(order) > 1 else 1.0)
        for word in long:  # the last ones learnt, so the places of others stay right
            del self.places[word]
        return names, scores


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score to ``docs``.

    ``labelled`` (text, lang) gives a bounded sample of text per language, and a
    suffix automaton of each. Every whole text is cut into the longest phrases
    that a language's sample holds, word by word, so that a distinct word is
    parsed once per worker; the language needing the fewest bits of phrases wins. A
    very long text takes time in proportion to its length.
    The score, 0 to 1, is the share of bits saved against the second best.

    A text that is null or has no letter gets ``und`` and 0. Ties go to the first
    language in alphabetical order, with a score of 0. With no labelled text, all
    are ``und``. ``keep`` names the columns of ``docs`` to return (all).
    """
    sample = tuple(sorted(labelled_sample(labelled).items()))

    def identify(texts: list[bytes]) -> list[pa.Array]:
        names, scores = kept_by_worker(CrossParser, sample)(texts)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(docs, identify, "lang_pred string, score double", keep)
