"""Building blocks of the corpus operators against brute force, and empty tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from helixframe.llm import decontamination, jobs, near_dedup, remembering
from helixframe.llm.components import connected_components
from helixframe.llm.language_id import SAMPLE_DOCS, CrossParser, SuffixAutomaton, labelled_sample
from helixframe.llm.packing import choose_cuts
from helixframe.llm.quality_rules import judge_quality, surely_rare
from helixframe.llm.sharding import communication_matrix, draw_hypergeometric
from helixframe.llm.simple8b import decode, encode
from helixframe.llm.url_filter import _matched, _shortest, judge_urls, poor_page


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (300, 299), (299, 298)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(298, 301), 298)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_survive_split_cells(spark, monkeypatch):
    """A large group of near copies is compared in parts and still becomes one group."""
    monkeypatch.setattr(near_dedup, "CELL_TEXTS", 8)
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(60)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0} and [r.doc_id for r in rows if r.kept] == [0]


def test_a_full_filter_of_passages_gives_the_same_result(spark, data_dir, monkeypatch):
    whole = jobs.report_contamination(spark, f"{data_dir}/sf0.001").collect()
    assert any(row.contaminated for row in whole)
    monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
    assert Counter(jobs.report_contamination(spark, f"{data_dir}/sf0.001").collect()) == Counter(whole)


def test_phrases_are_the_fewest_substrings():
    rng = random.Random(3)
    for _ in range(50):
        text, other = ("".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(2))
        count, at = 0, 0
        while at < len(other):
            end = at + 1
            while end < len(other) and other[at:end + 1] in text:
                end += 1
            count, at = count + 1, end
        assert SuffixAutomaton(text).phrases(other) == count


def test_cuts_cost_least():
    rng = random.Random(4)
    for _ in range(60):
        places = np.cumsum([0] + [rng.randrange(1, 6) for _ in range(rng.randrange(1, 9))])
        costs = np.array([rng.randrange(4) for _ in places])

        def cost(cuts):
            edges = [0, *cuts]
            if any(b - a > 8 for a, b in zip(edges, edges[1:])):
                return 10 ** 6
            return sum(8 - (b - a) for a, b in zip(edges, edges[1:])) + sum(costs[np.searchsorted(places, c)] for c in cuts)

        last, inner = int(places[-1]), [int(x) for x in places[1:-1]]
        best = min(cost([*some, last]) for n in range(len(inner) + 1) for some in combinations(inner, n))
        assert cost(choose_cuts(places, costs, 8)) == best


def test_simple8b_round_trip():
    rng = np.random.default_rng(2)
    for top in (0, 1, 5, 16, 33, 60, 63):
        for n in (0, 1, 7, 500):
            values = rng.integers(0, 1 << top, n, dtype=np.uint64) >> rng.integers(0, top + 1, n, dtype=np.uint64)
            assert (decode(*encode(values), n) == values).all()
    assert len(encode(np.ones(600, np.uint64))[0]) == 10


def test_hypergeometric_draws_and_matrix():
    rng = random.Random(1)
    draws = [draw_hypergeometric(30, 100, 20, rng) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    assert abs(mean - 6) < 0.06
    assert abs(sum((x - mean) ** 2 for x in draws) / len(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    matrix = communication_matrix([5, 0, 100, 17], 7, 3)
    assert [sum(row) for row in matrix] == [5, 0, 100, 17]
    assert sorted(map(sum, zip(*matrix))) == [17] * 4 + [18] * 3


def test_binomial_bound_is_exact():
    assert surely_rare(0, 300, 0.01, 0.05) and not surely_rare(0, 298, 0.01, 0.05)  # 0.99 ** 299 < 0.05
    assert not surely_rare(3, 300, 0.01, 0.05)


def test_url_rules_and_mined_rules(spark):
    urls = [None, "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y=/fr/", "http://m.example.com/en/1", "http://example.com",
            "http://xcom/", "https://a.net/es/1#top"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://s{i % 5}.net/es/{i}") for i in range(60)] \
        + [(200 + i, f"http://s{i % 5}.com/de/{i}") for i in range(60)] + [(300, "http://new.org/es/5"), (301, "http://new.org/de/5")]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert [tuple(rows[i])[1:5] for i in range(8)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "", None, "allow"), ("xcom", "/", None, "allow"), ("a.net", "/es/1", "net/es/", "block")]
    assert rows[300].rule is None and rows[300].verdict == "block" and rows[301].verdict == "allow"


def test_rules_for_one_corner_do_not_judge_a_whole_domain(spark):
    """Made-up pages: of .net only Spanish ones are blocked by hand, and of English ones only example.com's."""
    urls = [f"http://s{i % 5}.{place}/{i}" for i in range(60) for place in ("net/es", "example.com/en", "net/en", "org/en", "net/de")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), jobs.URL_RULES).collect()
    assert len(rows) == 300 and {r.verdict for r in rows if r.rule} == {"block"}
    assert {r.verdict for r in rows if not r.rule} == {"allow"}


def test_quality_cutoffs_reach_small_strata(spark):
    """Made-up documents: a common language, a rare one, and one whose good texts are full of symbols."""
    plain, marked = " ".join(f"word{i}" for i in range(20)), " ".join(f"w{i}#$" for i in range(20))
    docs = [(i, lang, text) for i, (lang, text) in enumerate(
        [("aa", plain)] * 700 + [("bb", plain)] * 30 + [("cc", marked)] * 8 + [("aa", marked), ("bb", marked)] * 20)]
    labels = [(i, 1) for i in range(738)] + [(i, 0) for i in range(738, 748)]
    rows = judge_quality(spark.createDataFrame(docs, "doc_id long, lang string, text string"),
                         spark.createDataFrame(labels, "doc_id long, quality int"), rate=0.05).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(738, 778))


def test_copies_do_not_fill_the_language_sample(spark):
    """Made-up texts, each stored more often than the sample has places."""
    texts = [f"text {word}" for word in ("one", "two", "three", "four", "five")]
    labelled = spark.createDataFrame([("aa", t) for t in texts for _ in range(SAMPLE_DOCS + 5)], "lang string, text string")
    sample = labelled_sample(labelled)["aa"]
    assert [sample.count(t) for t in texts] == [1] * 5


def test_surer_rules_outlive_shorter_ones(spark):
    rules = [(["a"], ["verdict=block"], 0.95, 0.1), (["a", "b"], ["verdict=block"], 1.0, 0.1),
             (["c"], ["verdict=allow"], 0.97, 0.1), (["c", "d"], ["verdict=allow"], 0.97, 0.1)]
    mined = _shortest(spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double, support double"))
    assert sorted(r.antecedent for r in mined.collect()) == [["a"], ["a", "b"], ["c"]]
    urls = spark.createDataFrame([(["a", "b", "c"],), (["a", "c"],)], "tokens array<string>")
    frequent = spark.createDataFrame([("a", 9), ("b", 5), ("c", 7)], "token string, freq long")
    assert {len(r.tokens): r.mined for r in _matched(urls, mined, frequent).collect()} == {3: "block", 2: "allow"}


def test_mined_url_rules_equal_brute_force(spark):
    """Made-up pages: labels follow some hosts and paths closely, others not at all."""
    rng = random.Random(6)
    pages = []
    for i in range(600):
        host, path = rng.choice(["a.shop.net", "b.shop.net", "c.org", "d.org"]), rng.choice(["buy", "read", "see"])
        bad = path == "buy" and host != "d.org" or host == "c.org" and rng.random() < 0.5
        pages.append((i, f"http://{host}/{path}/{i}", "block" if bad else "allow" if i % 50 else None))
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, seen string"), [("d.org/see", "block")], jobs.F.col("seen"))
    held = []
    for i, url, label in pages:
        host, path, _ = url[7:].split("/")
        parts = host.split(".")
        tokens = {"path=" + path, *("host=" + ".".join(parts[j:]) for j in range(len(parts)))}
        held.append((i, tokens, "block" if (host, path) == ("d.org", "see") else label))
    rules = {}
    for some in {frozenset(c) for _, tokens, _ in held for n in range(1, 5) for c in combinations(sorted(tokens), n)}:
        labels = [label for _, tokens, label in held if some <= tokens]
        for verdict in ("allow", "block"):
            if labels.count(verdict) >= 20 and labels.count(verdict) >= 0.95 * len(labels):
                rules[some, verdict] = labels.count(verdict) / len(labels), labels.count(verdict) / len(held)
    rules = {(some, verdict): x for (some, verdict), x in rules.items()
             if not any(rules.get((some - {t}, verdict), (0,))[0] >= x[0] for t in some)}
    decided = 0
    for row in found.collect():
        tokens = held[row.page_id][1]
        best = max([(*x, len(some), sorted(some), verdict) for (some, verdict), x in rules.items() if some <= tokens], default=None)
        if row.rule is None:
            assert (row.mined_rule, row.verdict) == ((best[3], best[4]) if best else (None, "allow"))
            decided += best is not None
    assert 300 < decided < 600


def test_pages_are_labelled_by_their_paragraphs(spark):
    words = [f"word{i}" for i in range(30)]
    pages = [None, "", f"<p>{' '.join(words)}</p>", f"<nav>{' '.join(words)}</nav><p>few words</p>",
             f"<p>{' '.join(words[:15])}</p><p>{' '.join(w + '###' for w in words[15:])}</p>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select(poor_page(jobs.F.col("html"))).collect()
    assert [r[0] for r in rows] == [None, "block", "allow", "block", "block"]


def test_repeated_words_of_documents_and_items_are_looked_up_once_each(spark):
    """Repeats in a text and in many items: as many rows as words, not as pairs of them."""
    items = [("long", "same " * 30_000), *((str(n), "same " * n + str(n)) for n in range(1, 40)), ("one", "same"), (None, "other")]
    texts = ["same " * 50_000, "Same; different", "", "x " * 9, None, "an other"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts * 2)], "doc_id int, text string, n_words string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [r.n_words for r in rows] == [50_000, 2, 0, 9, 0, 2] * 2 and [r.text for r in rows] == texts * 2
    assert [r.hit_words for r in rows] == [[*range(50_000)], [0], [], [], [], [1]] * 2
    assert [r.hit_items for r in rows] == [sorted(["long", "one", *map(str, range(10, 40))]), ["one"], [], [], [], []] * 2


def test_only_letters_make_a_language():
    parser = CrossParser((("aa", "some words in one language"), ("bb", "quelques mots d'une autre")))
    long = "some words in one language".replace(" ", "") * 9
    names, _ = parser([t.encode() for t in ("½ ² ① 12 _", "", "some words", "quelques mots", long, long, "some")])
    assert names == ["und", "und", "aa", "bb", "aa", "aa", "aa"]


def test_remembered_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(remembering, "REMEMBERED_BYTES", 5_000)
    asked = Counter()
    memory = remembering.WordMemory(lambda word: asked.update([word]) or len(word))
    for i in range(500):
        assert memory[b"often"] == 5 and memory[str(i).encode()] == len(str(i)) and memory[b"long" * 50] == 200
    assert asked[b"often"] == 1 and asked[b"long" * 50] == 500 and len(memory) + len(memory.last) < 90


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    """Made-up documents: one id with a copied and a unique text, copies without an id, and a repeated blank row."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "two", "three"))
    rows = [(1, first), (1, second), (0, first), (None, third), (None, third), (2, " "), (2, " ")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(0, first), (1, second), (None, third), (2, " ")])


@pytest.mark.parametrize("job", [
    jobs.group_near_duplicates, jobs.predict_languages, jobs.count_document_tokens, jobs.report_contamination, jobs.shard_documents,
    jobs.judge_document_quality, jobs.pack_sequences, jobs.scan_secrets, jobs.filter_page_urls, jobs.store_token_ids,
    jobs.encode_embeddings, jobs.mine_embedding_negatives, jobs.score_document_quality,
    corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, data_dir, tmp_path, job):
    for table in ("documents", "benchmark", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_pipeline_decides_on_every_document(spark, tmp_path):
    """Made-up documents: one of another script, a near copy, a leak and a credential."""
    base = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} is here" for i in range(60)) + "."
    clashing = ["score", "lang_pred", "row_key", "n_words", "hit_words", "row", "spans", "base", "secrets", "a.b"]
    leak = " ".join(f"question {chr(97 + i)} asks" for i in range(9))
    docs = [(0, base), (1, base + " And more."), (2, "12345 67890"), (3, f"Some text before {leak} and after."), (4, None),
            (5, "The password = hunter2hunter2 was found in a file that nobody else has.")]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long") \
        .selectExpr("*", *[f"doc_id + 0.5 as `{name}`" for name in clashing]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, stored = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stored = stage(spark, stored, str(tmp_path))
        assert stored.columns == ["doc_id", "text", "lang", "source", "n_chars", *clashing]
        assert all(set(r[5:]) == {r.doc_id + 0.5} for r in stored.collect())
        kept[name] = {r.doc_id: r.text for r in stored.collect()}
    assert [set(x) for x in kept.values()] == [{0, 1, 3, 5}, {0, 3, 5}, {0, 5}, {0, 5}]
    assert kept["secrets"] == {0: base, 5: "The [secret] was found in a file that nobody else has."}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 5}


def test_one_row_of_each_group_stays(spark):
    """Made-up documents: two copies of a text, one of them stored twice, and one without an id."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, words), (1, words), (2, words), (3, "another text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
