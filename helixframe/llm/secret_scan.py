"""Credentials in texts, told from copied examples by how many owners show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.session import materialize

#: Kind, pattern, the group that holds the value, and its least length. In order of
#: precedence; the last kind is only reported where it looks live.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("mixed", r"[A-Za-z0-9_-]{24,}", 0, 24),
]
BASE = [kind for kind, *_ in KINDS[:3]]
#: A value shown by this many owners or more is a copied example.
COPIED = 3

_SPAN = "struct<start:int,rank:int,end:int,value:long>"


def _spans(text: Column, rank: int) -> Column:
    """Where one kind matches: an array of start, rank, end and hash of the value.

    Starts add up from the lengths of what lies between and in the matches.
    """
    _, pattern, group, least = KINDS[rank]
    between, whole, value = (F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    matches = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("between"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(held: Column, match: Column) -> Column:
        begin = held["at"] + F.length(match["between"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(match["value"]).alias("value"))
        fits = F.length(match["value"]) >= least
        if rank == len(BASE):  # random keys mix letters of both cases and digits
            fits = fits & match["value"].rlike("[A-Z]") & match["value"].rlike("[a-z]") & match["value"].rlike("[0-9]")
        return F.struct(end.alias("at"), F.when(fits, F.array_append(held["spans"], span)).otherwise(held["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(matches, start, step, lambda held: held["spans"])) \
        .otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_secrets(docs: DataFrame, owner: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of start, kind, end, owners and live.

    Whole texts are searched for assignments to password-like names, access key
    ids and long hexadecimal strings. Positions count code points, ends are
    exclusive, and the array is sorted by start. ``owners`` is the number of
    distinct values of the column ``owner`` whose documents show the same value
    anywhere in the table; a value of ``COPIED`` owners or more is a copied example,
    any other is live. Long strings of mixed letters and digits that no other kind
    overlaps are added where they are live.

    A null text has no secrets. Rows without an owner count as one owner together.
    Repeated rows get equal results. ``keep`` names the columns to return (all).
    """
    names = [c for c in keep or docs.columns if c != "secrets"]
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(*names, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("its owner"),
                        F.concat(*[_spans(text, i) for i in range(len(BASE))]).alias("base"),
                        _spans(text, len(BASE)).alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = materialize(parts.withColumn("spans", F.concat("base", free)).drop("base", "more")
                        .withColumn("row", F.monotonically_increasing_id()))
    spans = found.select("row", "its owner", F.explode("spans").alias("span")).select("row", "its owner", "span", "span.value")
    owners = spans.groupBy("value", "its owner").count().groupBy("value").agg(F.count("*").alias("owners"))
    kind = F.array(*[F.lit(kind) for kind, *_ in KINDS])[F.col("span.rank")]
    judged = (spans.join(owners, "value")
              .where((F.col("span.rank") < len(BASE)) | (F.col("owners") < COPIED))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.rank", kind.alias("kind"), "span.end", "owners",
                  (F.col("owners") < COPIED).alias("live")))).alias("secrets")))
    secrets = F.transform("secrets", lambda s: s.dropFields("rank"))
    empty = F.array().cast("array<struct<start:int,kind:string,end:int,owners:long,live:boolean>>")
    return found.join(judged, "row", "left").select(*names, F.coalesce(secrets, empty).alias("secrets"))


def mask_live_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every live secret replaced. Overlapping ones become one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(held: Column, span: Column) -> Column:
        before = F.substr(text, held["at"] + 1, span["start"] - held["at"])
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= held["at"], F.concat(held["text"], before, F.lit(mask)))
                        .otherwise(held["text"]).alias("text"))

    live = F.filter(secrets, lambda s: s["live"])
    masked = F.aggregate(live, start, step, lambda held: F.concat(held["text"], F.substr(text, held["at"] + 1)))
    return F.when(F.size(live) > 0, masked).otherwise(text)
