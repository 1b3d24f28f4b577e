"""Scores of SNP calls, learnt from the calls that a catalogue of variants confirms.

Artefacts betray themselves by their reads: the odd base sits on one strand, near read
ends, at low quality or on badly placed reads. A logistic regression learns from these
features how calls at known variants differ from the rest. The rest holds real variants
too, which look like the known ones. So the chance of being listed, divided by its mean
among known calls, tells how likely a call is real.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.operators.genotype import bases_at_sites
from helixframe.session import materialize

SITE = ["contig", "pos", "ref", "alt"]
FEATURES = ["quality_per_read", "allele_imbalance", "strand_imbalance", "alt_base_quality", "alt_mapping_quality",
            "alt_end_distance", "other_share", "relative_depth"]
#: Strength of the pull towards weights of 0, as a number of calls: it fades as calls grow in number.
PRIOR_CALLS = 10
#: Sites are dealt into this many parts.
PARTS = 3
#: Bases further from the end of their read than this are equally trustworthy.
FAR_FROM_END = 25


def call_features(reads: DataFrame, calls: DataFrame) -> DataFrame:
    """The calls that have an alternate allele, with what their reads say about them.

    ``reads`` are callable and carry a sample; ``calls`` have sample, contig, pos, ref, alt, gt,
    dp, ad and qual. Every feature is a number; a call without reads of its own is left out.
    """
    calls = calls.where(F.col("gt").isin("0/1", "1/1") & (F.col("dp") > 0))
    seen = bases_at_sites(reads, calls.select(*SITE).distinct(), ["sample", "flag", "mapq", "start_pos", "end_pos"])
    seen = seen.where(F.col("op").isin(*C.ALIGNED_OPS))
    is_alt = F.col("base") == F.col("alt")
    end_distance = F.least(F.col("site_pos") - F.col("start_pos"), F.col("end_pos") - 1 - F.col("site_pos"), F.lit(FAR_FROM_END))

    def alt_mean(value: F.Column) -> F.Column:
        return F.coalesce(F.avg(F.when(is_alt, value)), F.lit(0.0))

    piles = seen.groupBy("sample", F.col("site_contig").alias("contig"), F.col("site_pos").alias("pos"), "ref", "alt").agg(
        F.count("*").alias("n_reads"), F.count_if(is_alt).alias("n_alt"), F.count_if(is_alt & FL.has(FL.REVERSE)).alias("n_reverse"),
        F.count_if(~is_alt & (F.col("base") != F.col("ref"))).alias("n_other"), alt_mean(F.col("quality")).alias("alt_base_quality"),
        alt_mean(F.col("mapq")).alias("alt_mapping_quality"), alt_mean(end_distance).alias("alt_end_distance"))
    usual = calls.groupBy("sample").agg(F.avg("dp").alias("usual_depth"))
    expected = F.when(F.col("gt") == "0/1", 0.5).otherwise(1.0)
    return calls.join(piles, ["sample", *SITE]).join(usual, "sample").select(
        "sample", *SITE, "gt", "dp", "qual", (F.col("qual") / F.col("dp")).alias("quality_per_read"),
        F.abs(F.col("ad")[1] / F.col("dp") - expected).alias("allele_imbalance"),
        # In standard deviations of a fair coin, so that few reads can't look one-sided.
        (F.abs(2 * F.col("n_reverse") - F.col("n_alt")) / F.sqrt(F.greatest("n_alt", F.lit(1)))).alias("strand_imbalance"),
        "alt_base_quality", "alt_mapping_quality", "alt_end_distance", (F.col("n_other") / F.col("n_reads")).alias("other_share"),
        F.log2(F.col("dp") / F.col("usual_depth")).alias("relative_depth"))


def _chance_of_being_listed(calls: DataFrame, part: int, n_known: int, n_other: int) -> DataFrame:
    """The calls of one part with ``listed``, learnt from the ``n_known`` and ``n_other`` calls of the other parts."""
    # Both kinds weigh the same, however many calls the catalogue lists.
    total = n_known + n_other
    weight = F.when(F.col("known"), total / (2 * n_known)).otherwise(total / (2 * n_other))
    learnt = calls.where(F.col("part") != part).withColumns({"label": F.col("known").cast("double"), "weight": weight})
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="plain"),
             StandardScaler(inputCol="plain", outputCol="scaled", withMean=True),
             PolynomialExpansion(inputCol="scaled", outputCol="features", degree=2),
             LogisticRegression(weightCol="weight", regParam=PRIOR_CALLS / total, probabilityCol="chances")]
    judged = Pipeline(stages=steps).fit(learnt).transform(calls.where(F.col("part") == part))
    chance = vector_to_array("chances")[1]
    return judged.select(*calls.columns, (chance * n_known / (chance * n_known + (1 - chance) * n_other)).alias("listed"))


def score_calls(features: DataFrame, known_alleles: DataFrame, keep_known: float = 0.99) -> DataFrame:
    """``features`` with ``known``, a ``score`` from 0 (artefact) to 1 (real), and ``passed``.

    ``passed`` is true from the score on that lets through the share ``keep_known`` of the known
    calls. Each part of the sites is scored by what the others teach, so a call's score doesn't
    depend on whether its own site is known. If there are too few known or other calls to
    compare, scores are null, and every call passes.
    """
    known = known_alleles.select(*SITE).distinct().withColumn("known", F.lit(True))
    calls = materialize(features.join(known, SITE, "left").withColumns(
        {"known": F.coalesce("known", F.lit(False)), "part": F.pmod(F.xxhash64(*SITE), F.lit(PARTS))}))
    counts = {r.part: r for r in calls.groupBy("part").agg(F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("other")).collect()}
    judged = []
    for part in range(PARTS):
        n_known, n_other = (sum(r[kind] for p, r in counts.items() if p != part) for kind in ("known", "other"))
        if not n_known or not n_other:
            return calls.drop("part").withColumns({"score": F.lit(None).cast("double"), "passed": F.lit(True)})
        judged.append(_chance_of_being_listed(calls, part, n_known, n_other))
    judged = materialize(reduce(DataFrame.unionByName, judged))
    usual = judged.where("known").agg(F.avg("listed")).first()[0]
    judged = judged.withColumn("score", F.least(F.col("listed") / usual, F.lit(1.0)))
    cutoff = judged.where("known").agg(F.percentile_approx("score", 1 - keep_known, 10_000)).first()[0]
    return judged.withColumn("passed", F.col("score") >= cutoff).drop("listed", "part")
