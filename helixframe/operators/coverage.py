"""Depth, pileup, activity profile and coverage reports.

Per-position results come from ``piles.sum_positions``: reads are dealt out by contig and
chunk, and only sums per position leave a task, never rows per base.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions import flags as FL
from helixframe.functions.rows import distinct_rows
from helixframe.operators import intervals as IV
from helixframe.operators import piles
from helixframe.operators.bases import base_rows
from helixframe.operators.prefix import running_sum
from helixframe.operators.reads import calling_reads_condition
from helixframe.sources import fasta
from helixframe.sources.alignments import read_group_info

#: Thresholds of the activity profile.
MIN_EVIDENCE_QUALITY = 10
MIN_NON_REF_READS = 2
MIN_NON_REF_FRACTION = 0.1
ACTIVE_PADDING = 25
#: Region cores and their assembly margin.
MAX_CORE = 300
REGION_MARGIN = 100
MAX_REGION_READS = 1000

DEPTH_OPS = C.ALIGNED_OPS + ("D",)


def with_sample(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    return reads.join(read_group_info(read_groups).select("read_group", "sample"), "read_group", "left")


def calling_reads(reads: DataFrame) -> DataFrame:
    """Reads used to find active positions; exact repeats are still there."""
    return reads.filter(calling_reads_condition())


def _evidence(bases: piles.Bases) -> dict[str, np.ndarray]:
    """Whether a read shows non-reference evidence at a position.

    Evidence is a mismatch against the genome with quality >= 10, an insertion
    or deletion right after the aligned base, or a soft clip next to it.
    Deleted positions count for depth but carry no evidence.
    """
    mismatch = (bases["quality"] >= MIN_EVIDENCE_QUALITY) & (bases["ref"] != 0) & (bases["base"] != bases["ref"])
    return {"non_ref": bases["aligned"] & (mismatch | bases["beside_gap"])}


def activity_profile(reads: DataFrame, fasta_lines: DataFrame, by_sample: DataFrame | None = None,
                     once: bool = False) -> DataFrame:
    """Depth and non-reference read counts per position (samples pooled, or per
    sample when ``by_sample`` supplies a read_group -> sample table). With
    ``once``, exact repeats of a read count once."""
    keep = ["sample"] if by_sample is not None else []
    r = reads if by_sample is None else reads.join(by_sample, "read_group")
    placed = piles.reads_by_chunk(r, keep, fasta.chunks(fasta_lines), once=once)
    return piles.sum_positions(placed, keep, DEPTH_OPS, {"non_ref": "long"}, _evidence).select("contig", *keep, "pos", "depth", "non_ref")


def active_positions(profile: DataFrame) -> DataFrame:
    return profile.filter((F.col("non_ref") >= MIN_NON_REF_READS)
                          & (F.col("non_ref") >= MIN_NON_REF_FRACTION * F.col("depth")))


def contig_lengths(fasta_lines: DataFrame, reads: DataFrame | None = None) -> DataFrame:
    """Contig lengths from the FASTA, falling back to the reads' header lengths."""
    cl = fasta.contigs(fasta_lines).select("contig", "contig_length")
    if reads is None:
        return cl
    from_reads = (reads.filter(F.col("contig").isNotNull()).groupBy("contig")
                  .agg(F.max("contig_length").alias("_rl")))
    return (cl.join(from_reads, "contig", "full")
            .select("contig", F.coalesce("contig_length", "_rl").alias("contig_length")))


def active_spans(profile: DataFrame, lengths: DataFrame) -> DataFrame:
    """Active positions padded by 25, clamped to the contig and merged."""
    act = active_positions(profile).join(lengths, "contig", "left")
    padded = act.select(
        "contig",
        F.greatest(F.col("pos") - ACTIVE_PADDING, F.lit(0)).alias("start_pos"),
        F.least(F.col("pos") + ACTIVE_PADDING + 1,
                F.coalesce("contig_length", F.lit(1 << 62))).alias("end_pos"))
    return IV.merge_intervals(padded, ["contig"], adjacent=True)


def active_regions(spans: DataFrame, lengths: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """Spans cut into cores of at most 300 bases, each extended by 100 for assembly."""
    s = spans.join(lengths, "contig", "left")
    n = F.ceil((F.col("end_pos") - F.col("start_pos")) / MAX_CORE)
    s = s.withColumn("_i", F.explode(F.sequence(F.lit(0), (n - 1).cast("long"))))
    core_start = F.col("start_pos") + F.col("_i") * MAX_CORE
    core_end = F.least(core_start + MAX_CORE, F.col("end_pos"))
    r = s.select("contig", "contig_length", core_start.alias("core_start"), core_end.alias("core_end"))
    r = r.select(
        F.concat_ws("", "contig", F.lit(":"), F.col("core_start").cast("string"), F.lit("-"),
                    F.col("core_end").cast("string")).alias("region_id"),
        "contig",
        F.greatest(F.col("core_start") - REGION_MARGIN, F.lit(0)).cast("long").alias("start_pos"),
        F.least(F.col("core_end") + REGION_MARGIN,
                F.coalesce("contig_length", F.lit(1 << 62))).cast("long").alias("end_pos"),
        F.col("core_start").cast("long"), F.col("core_end").cast("long"))
    ref = fasta.reference_span(r, fasta_lines, "start_pos", "end_pos", ["region_id"])
    return (r.join(ref.select("region_id", "ref_bases"), "region_id", "left")
            .select("region_id", "contig", "start_pos", "end_pos", "core_start", "core_end", "ref_bases"))


def region_reads(regions: DataFrame, reads: DataFrame, read_groups: DataFrame,
                 cap: int | None = MAX_REGION_READS) -> DataFrame:
    """Distinct calling reads overlapping each region, per sample, capped at ``cap``.

    The reads kept under the cap are those with the smallest hash of
    (read_name, flag), so the choice does not depend on partitioning or input
    order; the top-k is salted so a deep region is ranked in parallel.
    """
    r = with_sample(calling_reads(reads), read_groups)
    r = r.select("sample", "read_name", "flag", "contig", "start_pos", "end_pos", "cigar", "sequence", "qual",
                 "read_group")
    g = regions.select("region_id", F.col("contig").alias("r_contig"), F.col("start_pos").alias("r_start"),
                       F.col("end_pos").alias("r_end"))
    pairs = IV.overlap_join(r, g, ("contig", "start_pos", "end_pos"), ("r_contig", "r_start", "r_end"))
    pairs = pairs.dropDuplicates(["region_id", "sample", "read_name", "flag"])
    if cap is None:
        return pairs
    h = F.xxhash64("read_name", "flag")
    return IV.top_k_per_group(pairs.withColumn("_h", h), ["region_id", "sample"],
                              [F.col("_h"), F.col("read_name"), F.col("flag")], cap,
                              salt=F.xxhash64(F.col("_h"))).drop("_h", "rank")


def coverage_reads(marked: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Callable reads after duplicate marking, exact repeats once, with sample."""
    from helixframe.operators.reads import CALLABLE_COLUMNS, filter_callable
    r = distinct_rows(filter_callable(marked), keep=CALLABLE_COLUMNS)
    return with_sample(r, read_groups)


def depth_per_position(reads: DataFrame, fasta_lines: DataFrame | None = None,
                       exclude_n: bool = True) -> DataFrame:
    """Reads aligning a base or a deletion at each (sample, contig, pos).

    With ``fasta_lines``, only genome positions count and, if ``exclude_n``,
    N bases are left out.
    """
    chunks = fasta.chunks(fasta_lines) if fasta_lines is not None else None
    placed = piles.reads_by_chunk(reads, ["sample"], chunks, how="inner", bases=False)
    depth = piles.sum_positions(placed, ["sample"], DEPTH_OPS, {}, lambda bases: {})
    if chunks is not None and exclude_n:
        depth = depth.filter(F.coalesce("ref", F.lit("")) != "N")
    return depth.select("sample", "contig", "pos", "depth")


def depth_histogram(runs: DataFrame) -> DataFrame:
    """Positions per depth value per sample, N bases left out, from ``depth_runs``."""
    return runs.where("state != 'ref_n'").groupBy("sample", "depth").agg(F.sum(F.col("end_pos") - F.col("start_pos")).alias("positions"))


def deepest_positions(depth: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` deepest positions per sample, ties by contig then position."""
    top = IV.top_k_per_group(depth, ["sample"], [F.col("depth").desc(), F.col("contig"), F.col("pos")], k,
                             salt=F.xxhash64("contig", "pos"))
    return top.select("sample", F.col("rank").cast("int"), "contig", "pos", "depth")


def approx_depth_quantiles(depth: DataFrame, levels=(0.5, 0.9, 0.99)) -> DataFrame:
    """Depth quantiles over covered positions per sample.

    Positions are first counted per depth. Samples have few different depths, so memory grows
    neither with the genome nor with the number of samples, and the ranks are exact.
    """
    counts = depth.groupBy("sample", "depth").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("sample")
    ranked = counts.select("sample", "depth", F.sum("n").over(whole.orderBy("depth")).alias("upto"), F.sum("n").over(whole).alias("n_positions"))
    q = ranked.groupBy("sample", "n_positions").agg(F.array(*[
        F.min(F.when(F.col("upto") >= F.ceil(F.lit(float(x)) * F.col("n_positions")), F.col("depth"))) for x in levels]).alias("_q"))
    q = q.select("sample", "n_positions", F.posexplode("_q").alias("_i", "depth"))
    lv = F.try_element_at(F.array(*[F.lit(float(x)) for x in levels]), F.col("_i") + 1)
    return q.select("sample", lv.alias("level"), F.col("depth").cast("long"), "n_positions")


def coverage_per_contig(reads: DataFrame, fasta_lines: DataFrame) -> DataFrame:
    """Aligned bases and mean depth per sample and FASTA contig.

    Every FASTA contig appears for every sample with reads, also without reads.
    """
    aligned = C.cigar_length("cigar", C.ALIGNED_OPS)
    per = reads.groupBy("sample", "contig").agg(F.count(F.lit(1)).cast("long").alias("n_reads"),
                                                F.sum(aligned).cast("long").alias("aligned_bases"))
    contigs = fasta.contigs(fasta_lines).select("contig", "contig_length")
    samples = reads.select("sample").distinct()
    # Both sides are dimension tables (samples, FASTA contigs): the grid is
    # the report's own row set, not a pairing of data rows.
    grid = samples.crossJoin(F.broadcast(contigs))
    out = grid.join(per, (grid["contig"] == per["contig"]) & grid["sample"].eqNullSafe(per["sample"]), "left")
    return out.select(grid["sample"], grid["contig"], grid["contig_length"],
                      F.coalesce(per["n_reads"], F.lit(0).cast("long")).alias("n_reads"),
                      F.coalesce(per["aligned_bases"], F.lit(0).cast("long")).alias("aligned_bases"),
                      (F.coalesce(per["aligned_bases"], F.lit(0)) / grid["contig_length"]).alias("mean_depth"))


def pileup_allele_counts(reads: DataFrame, min_quality: int = 13) -> DataFrame:
    """Counts of A, C, G, T, N and deletions per sample and position.

    A read contributes its aligned base when its quality is at least 13, or a
    deletion where a D element covers the position.
    """
    def tell(bases: piles.Bases) -> dict[str, np.ndarray]:
        shown = np.where(bases["aligned"], np.where(bases["quality"] >= min_quality, bases["base"], 0), ord("-"))
        return {"counts": shown != 0, **{name: shown == ord(letter) for name, letter in zip(names, "ACGTN-")}}

    names = ["a", "c", "g", "t", "n", "del"]
    placed = piles.reads_by_chunk(reads, ["sample"])
    return piles.sum_positions(placed, ["sample"], DEPTH_OPS, dict.fromkeys(names, "long"), tell).select("sample", "contig", "pos", *names)


def soft_clip_hotspots(reads: DataFrame, min_reads: int = 3) -> DataFrame:
    """Positions where at least ``min_reads`` reads are soft-clipped.

    A leading clip marks the read's start, a trailing clip its end - 1;
    depth counts reads aligning a base there.
    """
    lead = C.leading_soft_clip("cigar") > 0
    trail = C.trailing_soft_clip("cigar") > 0
    marks = (reads.filter(lead).select("contig", F.col("start_pos").alias("pos"))
             .unionByName(reads.filter(trail).select("contig", (F.col("end_pos") - 1).alias("pos"))))
    hot = marks.groupBy("contig", "pos").agg(F.count(F.lit(1)).cast("long").alias("n_clipped")).filter(
        F.col("n_clipped") >= min_reads)
    rows = base_rows(reads, ["contig"], C.ALIGNED_OPS)
    rows = rows.join(hot.select("contig", "pos"), ["contig", "pos"], "left_semi")
    depth = rows.groupBy("contig", "pos").agg(F.count(F.lit(1)).cast("long").alias("depth"))
    return hot.join(depth, ["contig", "pos"], "left").select(
        "contig", "pos", "n_clipped", F.coalesce("depth", F.lit(0).cast("long")).alias("depth"))


def fragment_gc_content(fasta_lines: DataFrame, callable_reads: DataFrame, length: int = 1000) -> DataFrame:
    """GC fraction and home-read count per reference fragment."""
    frags = fasta.fragments(fasta_lines, length)
    acgt = F.length(F.regexp_replace("bases", "[^ACGT]", ""))
    gc = F.length(F.regexp_replace("bases", "[^GC]", ""))
    f = frags.select("contig", "bin", acgt.cast("long").alias("n_bases_acgt"), gc.alias("_gc"))
    counts = (callable_reads.withColumn("bin", F.floor((F.col("end_pos") - 1) / length).cast("long"))
              .groupBy("contig", "bin").agg(F.count(F.lit(1)).cast("long").alias("n_reads")))
    return (f.join(counts, ["contig", "bin"], "left")
            .select("contig", "bin",
                    F.when(F.col("n_bases_acgt") > 0, F.col("_gc") / F.col("n_bases_acgt")).alias("gc_fraction"),
                    "n_bases_acgt", F.coalesce("n_reads", F.lit(0).cast("long")).alias("n_reads")))


def letter_runs(fasta_lines: DataFrame, letters: str = "N") -> DataFrame:
    """Maximal runs of genome letters of the character class ``letters``: contig, start_pos, end_pos."""
    border = f"(?<=[{letters}])(?![{letters}])|(?<![{letters}])(?=[{letters}])"
    pieces = fasta.chunks(fasta_lines).select("contig", "chunk_start", F.posexplode(
        F.split("chunk_bases", border)).alias("_i", "_piece")).withColumn("_len", F.length("_piece"))
    w = Window.partitionBy("contig", "chunk_start").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("chunk_start") + F.coalesce(F.sum("_len").over(w), F.lit(0))
    runs = pieces.select("contig", start.alias("start_pos"), (start + F.col("_len")).alias("end_pos"), "_piece")
    return IV.merge_intervals(runs.filter(F.col("_piece").rlike(f"^[{letters}]")), ["contig"], adjacent=True)


def runs_between_steps(steps: DataFrame, samples: list[str], fasta_lines: DataFrame, letters: str = "N") -> DataFrame:
    """Running totals of ``steps`` (who, contig, pos, step) as runs over the whole genome.

    Columns: who, contig, start_pos, end_pos, depth (the total) and masked, whether the
    genome has a letter of the class ``letters`` there. Neighbouring runs differ in one
    of them. Every one of ``samples`` has each contig from start to end; steps elsewhere are
    ignored.
    """
    lengths = fasta.contigs(fasta_lines).select("contig", "contig_length")
    edges = F.array(F.struct(F.col("start_pos").alias("pos"), F.lit(1).alias("n")), F.struct(F.col("end_pos").alias("pos"), F.lit(-1).alias("n")))
    fixed = letter_runs(fasta_lines, letters).select("contig", F.inline(edges)).unionByName(
        lengths.select("contig", F.lit(0).cast("long").alias("pos"), F.lit(0).alias("n")))
    fixed = fixed.select(F.explode(F.lit(samples) if samples else F.array().cast("array<string>")).alias("who"), "contig", "pos",
                         F.lit(0).cast("long").alias("step"), "n")
    summed = steps.groupBy("who", "contig", "pos").agg(F.sum("step").alias("step")).withColumn("n", F.lit(0))
    steps = (summed.unionByName(fixed).groupBy("who", "contig", "pos").agg(F.sum("step").alias("step"), F.sum("n").alias("n"))
             .join(lengths, "contig").where("pos < contig_length and (step != 0 or n != 0 or pos = 0)"))
    by = ["who", "contig"]
    runs = running_sum(running_sum(steps, "step", "pos", "depth", by), "n", "pos", "letters", by)
    # A run ends where the next one starts, which may lie in a later bucket of positions.
    bucket = runs.withColumn("bucket", F.floor(F.col("pos") / (1 << 20)))
    firsts = bucket.groupBy(*by, "bucket").agg(F.min("pos").alias("first"))
    firsts = firsts.select(*by, "bucket", F.lead("first").over(Window.partitionBy(*by).orderBy("bucket")).alias("after"))
    end = F.lead("pos").over(Window.partitionBy(*by, "bucket").orderBy("pos"))
    return bucket.withColumn("end_pos", end).join(firsts, [*by, "bucket"]).select(
        *by, F.col("pos").alias("start_pos"), F.coalesce("end_pos", "after", "contig_length").alias("end_pos"), "depth",
        (F.col("letters") > 0).alias("masked"))


def depth_runs(reads: DataFrame, fasta_lines: DataFrame, min_callable: int = 4) -> DataFrame:
    """Per sample, maximal runs of one depth and calling state over the whole genome.

    Depth counts reads aligning a base or a deletion. A read adds one where such an
    element of its CIGAR starts and takes it away where it ends, so work grows with
    reads and not with bases; running sums turn the steps into depths. States are
    'callable' (depth >= ``min_callable``), 'low_coverage', 'no_coverage' and 'ref_n'
    (N bases). What lies outside the FASTA's contigs is ignored. ``reads`` of no sample
    form the sample null.
    """
    # A text stands for each sample, as null can't be joined.
    who = F.coalesce(F.concat(F.lit("="), "sample"), F.lit(""))
    placed = C.with_elements(reads.select(who.alias("who"), "contig", "start_pos", "cigar"))
    spans = placed.select("who", "contig", "start_pos", F.explode(F.filter("elems", lambda e: e["op"].isin(*DEPTH_OPS))).alias("e"))
    start = F.col("start_pos") + F.col("e.ref_off")
    edges = F.array(F.struct(start.alias("pos"), F.lit(1).alias("step")), F.struct((start + F.col("e.len")).alias("pos"), F.lit(-1).alias("step")))
    samples = sorted(r.who for r in reads.select(who.alias("who")).distinct().collect())
    runs = runs_between_steps(spans.select("who", "contig", F.inline(edges)), samples, fasta_lines)
    state = (F.when(F.col("masked"), "ref_n").when(F.col("depth") >= min_callable, "callable")
             .when(F.col("depth") > 0, "low_coverage").otherwise("no_coverage"))
    return runs.select(F.when(F.col("who") != "", F.substr("who", F.lit(2))).alias("sample"), "contig", "start_pos", "end_pos", "depth",
                       state.alias("state"))


def callable_loci(runs: DataFrame) -> DataFrame:
    """Per sample, maximal runs of one calling state, from ``depth_runs``."""
    return IV.merge_intervals(runs, ["sample", "contig", "state"], adjacent=True).select("sample", "contig", "start_pos", "end_pos", "state")


def contigs(fasta_lines: DataFrame) -> DataFrame:
    return fasta.contigs(fasta_lines)
