"""Allele trimming and left-normalisation of indels against the genome.

An indel anchored at ``p`` that inserts or deletes ``S`` (length m) can move
one base left while the genome base at the anchor equals the last base of
``S``; after ``k`` moves ``S`` is rotated right by ``k``.  The largest ``k``
is the common prefix of the reversed genome left of the anchor and
``reverse(S)`` repeated, found with array functions on the JVM.

Intermediate values are bound once with ``let`` (a one-element ``transform``)
so that Catalyst's projection collapsing does not copy large expressions into
every later reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.sources import fasta


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def _cpl(a: Column, b: Column) -> Column:
    n = F.least(F.length(a), F.length(b))
    eq = F.zip_with(F.split(F.substr(a, F.lit(1), n), ""), F.split(F.substr(b, F.lit(1), n), ""),
                    lambda x, y: x == y)
    first_diff = F.array_position(eq, False)
    return F.when(first_diff == 0, n).otherwise(first_diff - 1).cast("long")


def common_prefix_length(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two strings."""
    return let(F.struct(a.alias("a"), b.alias("b")), lambda s: _cpl(s["a"], s["b"]))


def _trim(s: Column) -> Column:
    """struct(pos, ref, alt) with common suffix, then prefix, removed (one base kept)."""
    def suffix_cut(t):
        cs = F.least(_cpl(F.reverse(t["ref"]), F.reverse(t["alt"])),
                     F.least(F.length(t["ref"]), F.length(t["alt"])) - 1)
        return let(cs, lambda c: F.struct(
            t["pos"].alias("pos"),
            F.substr(t["ref"], F.lit(1), F.length(t["ref"]) - c).alias("ref"),
            F.substr(t["alt"], F.lit(1), F.length(t["alt"]) - c).alias("alt")))

    def prefix_cut(t):
        cp = F.least(_cpl(t["ref"], t["alt"]), F.least(F.length(t["ref"]), F.length(t["alt"])) - 1)
        return let(cp, lambda c: F.struct(
            (t["pos"] + c).alias("pos"), F.substr(t["ref"], c + 1).alias("ref"),
            F.substr(t["alt"], c + 1).alias("alt")))
    return let(let(s, suffix_cut), prefix_cut)


def trim_alleles(df: DataFrame, pos: str = "pos", ref: str = "ref", alt: str = "alt") -> DataFrame:
    """Remove the longest common suffix, then prefix, keeping one base in each."""
    t = _trim(F.struct(F.col(pos).alias("pos"), F.col(ref).alias("ref"), F.col(alt).alias("alt")))
    others = [c for c in df.columns if c not in (pos, ref, alt)]
    out = df.select(*others, t.alias("_t"))
    return out.select(*others, F.col("_t.pos").alias(pos), F.col("_t.ref").alias(ref),
                      F.col("_t.alt").alias(alt)).select(*df.columns)


def _shift(df: DataFrame, fasta_lines: DataFrame, window: int) -> DataFrame:
    """One normalisation pass with ``window`` bases of left context.

    Input columns include contig, pos (anchor), _s (inserted/deleted bases),
    _anchor; output adds the moved values and ``_more`` (window exhausted).
    """
    df = df.withColumn("_cs", F.greatest(F.col("pos") - window + 1, F.lit(0))).withColumn("_ce", F.col("pos") + 1)
    span = df.select("contig", "_cs", "_ce").distinct()
    ctx = fasta.reference_span(span, fasta_lines, "_cs", "_ce", ["contig", "_cs", "_ce"], out="_ctx")
    ctx = ctx.select("contig", "_cs", "_ce", "_ctx", F.col("__ctx_n").alias("_ctx_n"))
    df = df.join(ctx, ["contig", "_cs", "_ce"], "left").drop("_cs", "_ce")

    def moved(v):
        m = F.length(v["s"])
        ok = v["ctx"].isNotNull() & (v["n"] == F.least(v["pos"] + 1, F.lit(window))) & (m > 0)
        rev_ctx = F.reverse(v["ctx"])
        pattern = F.substr(F.repeat(F.reverse(v["s"]), (F.lit(window) / m).cast("int") + 2), F.lit(1),
                           F.length(v["ctx"]))
        k = F.when(ok, F.least(_cpl(rev_ctx, pattern), v["pos"])).otherwise(F.lit(0).cast("long"))

        def apply(kk):
            r = F.pmod(kk, m)
            rotated = F.concat(F.substr(v["s"], m - r + 1, r), F.substr(v["s"], F.lit(1), m - r))
            return F.struct(
                (v["pos"] - kk).alias("pos"),
                F.when(kk > 0, rotated).otherwise(v["s"]).alias("s"),
                F.when(kk > 0, F.substr(rev_ctx, kk + 1, F.lit(1))).otherwise(v["anchor"]).alias("anchor"),
                (ok & (kk >= window) & (v["pos"] - window + 1 > 0)).alias("more"))
        return let(k, apply)
    v = F.struct(F.col("pos").alias("pos"), F.col("_s").alias("s"), F.col("_anchor").alias("anchor"),
                 F.col("_ctx").alias("ctx"), F.col("_ctx_n").alias("n"))
    df = df.withColumn("_mv", let(v, moved))
    return (df.withColumn("pos", F.col("_mv.pos")).withColumn("_s", F.col("_mv.s"))
              .withColumn("_anchor", F.col("_mv.anchor")).withColumn("_more", F.col("_mv.more"))
              .drop("_mv", "_ctx", "_ctx_n"))


def left_normalize(df: DataFrame, fasta_lines: DataFrame, window: int = 1000) -> DataFrame:
    """Left-normalise anchored indels in ``df`` (contig, pos, ref, alt; upper-case).

    Rows that are not simple anchored indels (one allele of length one sharing
    the first base with the other) pass unchanged.  A second pass with a wide
    window handles the rare indel whose repeat runs past the first window.
    """
    kind = let(F.struct(F.col("ref").alias("r"), F.col("alt").alias("a")), lambda s: F.when(
        (F.length(s["r"]) == 1) & (F.length(s["a"]) > 1) & (F.substr(s["a"], F.lit(1), F.lit(1)) == s["r"]),
        F.lit("ins")).when(
        (F.length(s["a"]) == 1) & (F.length(s["r"]) > 1) & (F.substr(s["r"], F.lit(1), F.lit(1)) == s["a"]),
        F.lit("del")))
    cols = df.columns
    df = df.withColumn("_kind", kind)
    todo = df.filter(F.col("_kind").isNotNull())
    rest = df.filter(F.col("_kind").isNull())
    todo = (todo.withColumn("_s", F.when(F.col("_kind") == "del", F.substr("ref", F.lit(2)))
                            .otherwise(F.substr("alt", F.lit(2))))
                .withColumn("_anchor", F.substr("ref", F.lit(1), F.lit(1)))
                .withColumn("_orig_pos", F.col("pos")))
    done = _shift(todo, fasta_lines, window)
    more = done.filter("_more").select("contig", F.col("_orig_pos").alias("pos")).distinct()
    retry = todo.join(more, ["contig", "pos"], "left_semi")
    again = _shift(retry, fasta_lines, window * 100).drop("_more")
    done = done.filter(~F.col("_more")).drop("_more").unionByName(again)
    is_del = F.col("_kind") == "del"
    done = (done.withColumn("ref", F.when(is_del, F.concat("_anchor", "_s")).otherwise(F.col("_anchor")))
                .withColumn("alt", F.when(is_del, F.col("_anchor")).otherwise(F.concat("_anchor", "_s"))))
    return done.select(*cols).unionByName(rest.select(*cols))
