"""URL filtering by stated rules and by associations mined from labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.session import materialize

#: Mined rules must hold for this share of all URLs that have their tokens, labelled or
#: not, and be found in this share of all URLs, and in this many.
CONFIDENCE, SUPPORT, LEAST_URLS = 0.95, 0.001, 20
ALLOW, BLOCK = "allow", "block"
_VERDICT = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _stated(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Text (0 for the rule, 1 for the verdict) of the longest rule that fits."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r[0]), r)):
        host, slash, path = rule[0].partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found.append(F.when(fits & F.startswith("path", F.lit(slash + path)), rule[value]))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _tokens() -> Column:
    """A URL's set of tokens: every domain that holds its host, and the parts of its
    path that aren't only digits."""
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(F.lit("host="), F.array_join(
        F.slice(labels, i + 1, F.size(labels)), ".")))
    steps = F.filter(F.split("path", "/"), lambda s: s.rlike(r"[^0-9]"))
    return F.array_sort(F.array_distinct(F.concat(domains, F.transform(steps, lambda s: F.concat(F.lit("path="), s)))))


def _shortest(mined: DataFrame) -> DataFrame:
    """``mined`` without rules that only add a token to another rule's and aren't surer."""
    shorter = F.transform("antecedent", lambda t: F.array_sort(F.array_remove("antecedent", t)))
    longer = (mined.select("antecedent", "consequent", "confidence", F.explode(shorter).alias("part"))
              .join(mined.select(F.col("antecedent").alias("part"), "consequent", F.col("confidence").alias("sure")), ["part", "consequent"])
              .where("sure >= confidence"))
    return mined.join(longer, ["antecedent", "consequent"], "left_anti")


def _matched(urls: DataFrame, mined: DataFrame, frequent: DataFrame) -> DataFrame:
    """The surest mined rule (tokens and verdict) for every token set of ``urls`` that one matches.

    An inverted index holds each rule once, under its rarest token by ``frequent``
    (token, freq), so a token that most URLs have leads to few rules.
    """
    indexed = (mined.withColumn("token", F.explode("antecedent")).join(frequent, "token")
               .groupBy("antecedent", "consequent", "confidence", "support")
               .agg(F.min(F.struct("freq", "token"))["token"].alias("token")))
    surest = F.max(F.struct("confidence", "support", F.size("antecedent").alias("size"), "antecedent", F.col("consequent")[0].alias("verdict")))
    return (urls.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(indexed, "token")
            .where(F.forall("antecedent", lambda t: F.array_contains("tokens", t)))
            .groupBy("tokens").agg(surest.alias("rule"))
            .select("tokens", F.col("rule.antecedent").alias("mined_rule"), F.substr("rule.verdict", F.lit(len(_VERDICT) + 1)).alias("mined")))


def poor_page(html: Column) -> Column:
    """Label pages by what they hold: "block" where paragraphs have fewer than ten words, or
    signs in more than a fifth of them, else "allow"; null without ``html``."""
    text = F.regexp_replace(F.array_join(F.regexp_extract_all(html, F.lit(r"(?s)<p>(.*?)</p>"), F.lit(1)), " "), "<[^>]*>|&(#x27|quot);", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    marked = F.regexp_count(text, F.lit(r"[^\s#*$%&|<>!]*[#*$%&|<>!]\S*"))
    return F.when(html.isNotNull(), F.when((words < 10) | (marked * 5 > words), BLOCK).otherwise(ALLOW))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], label: Column | None = None, key: str = "page_id",
               confidence: float = CONFIDENCE, support: float = SUPPORT) -> DataFrame:
    """Judge every ``url`` of ``pages``: ``key``, host, path, rule, verdict and mined_rule.

    ``rules`` is a short list of (host and path, "allow" or "block"), such as
    ("example.com/en/", "block"). A rule fits its host and all subdomains where
    the path starts with the rule's; the longest decides. Where none does, ``label``, an
    expression over ``pages``, says what a look at the page itself suggests. From URLs so
    labelled, frequent token combinations are mined, and those that nearly always go
    with one verdict judge the URLs without a stated rule; mined_rule shows the tokens
    that decided. Of such combinations, only those without superfluous tokens are
    used, and none that fewer than ``LEAST_URLS`` URLs have. What none matches is allowed.

    A URL that is null or has no ``://`` has an empty host and path. A null label
    speaks for neither verdict. Repeated rows are judged alike. An empty table gives an
    empty result.
    """
    host, path = url_parts(F.col("url"))
    urls = materialize(pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"),
                                    (F.lit(None).cast("string") if label is None else label).alias("label"))
                       .withColumns({"rule": _stated(rules, 0), "verdict": _stated(rules, 1), "tokens": _tokens()}))
    verdict = F.coalesce("verdict", "label", F.lit("none"))
    items = urls.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), verdict)).alias("items"))
    least = max(support, min(1.0, LEAST_URLS / max(urls.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(items)
    mined = materialize(model.associationRules.select(F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence", "support")
                        .where(F.col("consequent")[0].isin(_VERDICT + ALLOW, _VERDICT + BLOCK)))
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (urls.join(_matched(urls.where("verdict is null"), _shortest(mined), frequent), "tokens", "left")
            .select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"),
                    F.when(F.col("verdict").isNull(), F.col("mined_rule")).alias("mined_rule")))
