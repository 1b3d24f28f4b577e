"""Quality rules whose cutoffs are chosen to rarely reject good documents."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.session import materialize

_LOG = logging.getLogger(__name__)

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]"
#: Words in a row that count as repeated when they occur again.
REPEAT = 5

#: Measures that rules bound from above, each with its candidate cutoffs.
CUTOFFS = {
    "symbol_share": [x / 100 for x in (1, 2, 3, 5, 7, 10, 15, 20, 30, 40, 50)],
    "dup_line_share": [x / 100 for x in (5, 10, 15, 20, 25, 30, 40, 50, 60, 75)],
    "repeat_share": [x / 100 for x in (1, 2, 3, 5, 7, 10, 12, 15, 18)],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0],
}
#: One good document in so many decides in which order cutoffs are tried; the others test them.
ORDERING = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words of an array that lie in a run of ``REPEAT`` words found more than once."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def starts(p: Column) -> Column:
            twice = F.filter(p, lambda x, i: ((i > 0) & (F.get(p, i - 1)["run"] == x["run"]))
                             | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        def total(s: Column) -> Column:
            each = F.transform(s, lambda at, i: F.least(F.lit(REPEAT), F.coalesce(F.get(s, i + 1) - at, F.lit(REPEAT))))
            return F.aggregate(each, F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, starts), total)

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT)]))

    count = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs),
                 lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > REPEAT, count).otherwise(0)


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with counts over each whole text: n_words,
    word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_lines (that
    hold a word), n_dup_lines (of those, equal to an earlier one) and
    n_repeat_words (in runs of five words that the text repeats)."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep,
        F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    return split.select(
        *keep, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


def _at_most(found: int, total: int, rate: float) -> float:
    """The probability of at most ``found`` of ``total`` at a true rate of ``rate``."""
    terms = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
             + k * math.log(rate) + (total - k) * math.log1p(-rate) for k in range(found + 1)]
    return sum(map(math.exp, terms))


def surely_rare(rejected: int, total: int, rate: float, risk: float) -> bool:
    """Whether ``rejected`` of ``total`` would come up with a probability of at most
    ``risk`` if the true rate were ``rate``: the exact binomial upper bound on the
    rate is then at most ``rate``."""
    return rejected < total * rate and _at_most(rejected, total, rate) <= risk


#: Documents by the number of cutoffs that they exceed, for each measure.
Levels = dict[tuple[int, ...], int]


def _rejected(levels: Levels, bounds: dict[str, float]) -> int:
    """How many documents exceed any of ``bounds``."""
    places = [(m, CUTOFFS[name].index(bounds[name])) for m, name in enumerate(CUTOFFS) if name in bounds]
    return sum(n for level, n in levels.items() if any(level[m] > i for m, i in places))


def _strictest(ordering: Levels, tested: Levels, others: Levels, rate: float, risk: float) -> dict[str, float]:
    """The strictest cutoffs that together surely reject at most ``rate`` of good documents.

    Cutoffs are added one by one, first those that reject the fewest documents of
    ``ordering`` and of these the ones that reject most ``others``, up to the first
    that fails on ``tested``. As the order doesn't depend on ``tested``, the whole
    sequence has the risk of a single test.
    """
    tries = [(_rejected(ordering, {name: c}), -_rejected(others, {name: c}), name, c) for name in CUTOFFS for c in CUTOFFS[name]]
    total, bounds = sum(tested.values()), {}
    for _, caught, name, cutoff in sorted(tries):
        stricter = bounds | {name: min(cutoff, bounds.get(name, cutoff))}
        if caught and not surely_rare(_rejected(tested, stricter), total, rate, risk):
            break
        bounds = stricter if caught else bounds
    return bounds


def choose_cutoffs(measured: DataFrame, stratum: str, rate: float, risk: float) -> dict[str | None, dict[str, float]]:
    """The cutoffs of each stratum of ``measured``, whose column ``part`` is "tested" or
    "ordering" for good documents and "others" for the rest.

    With a probability of at least 1 - ``risk``, the cutoffs of every stratum that is
    large enough for a test together reject at most ``rate`` of its good documents.
    The other strata get cutoffs for which this holds over all strata, unless their
    own good documents speak against them or they have none.
    """
    exceeded = [sum((F.col(name) > c).cast("int") for c in cutoffs).alias(f"level {name}") for name, cutoffs in CUTOFFS.items()]
    counts = measured.select(F.col(stratum).alias("stratum"), "part", *exceeded)
    strata: dict[str | None, dict[str, Levels]] = defaultdict(lambda: defaultdict(dict))
    pool: dict[str, Levels] = defaultdict(lambda: defaultdict(int))
    for value, part, *level, n in counts.groupBy(*counts.columns).count().collect():
        strata[value][part][tuple(level)] = n
        pool[part][tuple(level)] += n

    def cutoffs(parts: dict[str, Levels]) -> dict[str, float]:
        return _strictest(parts["ordering"], parts["tested"], parts["others"], rate, risk / tests)

    own = [v for v, parts in strata.items() if surely_rare(0, sum(parts["tested"].values()), rate, risk / len(strata))]
    tests = len(own) + (len(own) < len(strata))
    chosen = {value: cutoffs(strata[value]) for value in own}
    pooled = cutoffs(pool) if len(own) < len(strata) else {}
    for value in strata.keys() - chosen.keys():
        good = defaultdict(int, strata[value]["tested"])
        for level, n in strata[value]["ordering"].items():
            good[level] += n
        lost = _rejected(good, pooled)
        fits = good and (not lost or 1 - _at_most(lost - 1, sum(good.values()), rate) > risk)
        chosen[value] = pooled if fits else {}
    if without := sorted(str(value) for value, bounds in chosen.items() if not bounds):
        _LOG.warning("no quality cutoffs for %s: too few good documents, or too many that cutoffs would reject", ", ".join(without))
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                  rate: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Measure every whole text and decide whether to keep the document.

    Returns ``key``, the counts of ``measure_texts``, base_failed (fewer than 10
    words, or over 20 % of words in repeated runs) and kept. A document is dropped
    when base_failed, or when a measure exceeds the cutoff of its stratum. Cutoffs
    come from the documents that ``labels`` (``key``, quality) calls good (1): in
    each stratum (a column of few values, nulls being one) at most a share of
    ``rate`` of the good documents is rejected, with a probability of 1 - ``risk``.
    Strata with too few labelled documents for that share cutoffs learnt from all
    strata. Strata that get no cutoff are logged as a warning.

    Null and empty texts have no words and fail. Repeated rows are judged alike.
    Of several labels of a document, all must call it good.
    """
    names = list(dict.fromkeys([key, stratum]))
    measured = materialize(measure_texts(docs, names).withColumns(_measures()))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = labels.groupBy(key).agg(F.min("quality").alias("quality")).where("quality = 1").select(
        key, F.when(F.pmod(F.xxhash64(key), F.lit(ORDERING)) == 0, "ordering").otherwise("tested").alias("part"))
    parts = measured.where(~failed).join(good, key, "left").withColumn("part", F.coalesce("part", F.lit("others")))
    cutoffs = choose_cutoffs(parts, stratum, rate, risk)
    over = F.lit(False)
    for value, bounds in cutoffs.items():
        for name, cutoff in bounds.items():
            over = over | (F.col(stratum).eqNullSafe(F.lit(value)) & (F.col(name) > cutoff))
    return measured.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~over).alias("kept"))
