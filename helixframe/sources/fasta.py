"""Reference genome from FASTA lines.

A FASTA file is a sequence of lines; each line's contig and offset depend on
all earlier lines.  Both are found with distributed running sums over line
numbers (a header count and a base count), never by collecting the file.
The genome is then held as fixed-length chunks ``(contig, chunk, bases)`` that
reads are joined to by chunk number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.prefix import running_sum

#: Chunk length used to join reads to the genome.
CHUNK = 1000

# Genome tables derived from one FASTA input are built once per session and
# persisted: every job joins reads to them several times.
_PERSISTED: dict = {}


def _memo(kind: str, fasta_lines: DataFrame, build, *args) -> DataFrame:
    key = (kind, fasta_lines.semanticHash(), args)
    hit = _PERSISTED.get(key)
    if hit is not None and hit.sparkSession is fasta_lines.sparkSession:
        return hit
    df = build(fasta_lines, *args).persist()
    _PERSISTED[key] = df
    return df


def genome_lines(fasta_lines: DataFrame) -> DataFrame:
    """Sequence lines with their contig and 0-based offset in it.

    Columns: contig, contig_index (FASTA order), line_no, offset, seq.
    """
    return _memo("lines", fasta_lines, _genome_lines)


def _genome_lines(fasta_lines: DataFrame) -> DataFrame:
    lines = fasta_lines.select("line_no", F.regexp_replace("text", r"[\r\n]+$", "").alias("text"))
    lines = lines.withColumn("_is_header", F.col("text").startswith(">").cast("long"))
    lines = running_sum(lines, "_is_header", "line_no", "contig_index")
    headers = (lines.filter(F.col("_is_header") == 1)
               .select("contig_index", F.regexp_extract("text", r"^>(\S*)", 1).alias("contig")))
    seq = (lines.filter((F.col("_is_header") == 0) & (F.col("contig_index") > 0))
           .select("contig_index", "line_no",
                   F.upper(F.regexp_replace("text", r"\s", "")).alias("seq")))
    seq = seq.withColumn("_len", F.length("seq").cast("long"))
    seq = running_sum(seq, "_len", "line_no", "offset", partition=["contig_index"], inclusive=False)
    return seq.join(headers, "contig_index").select("contig", "contig_index", "line_no", "offset", "seq")


def contigs(fasta_lines: DataFrame) -> DataFrame:
    """One row per FASTA contig: contig, contig_length, contig_index (FASTA order)."""
    return _memo("contigs", fasta_lines, _contigs)


def _contigs(fasta_lines: DataFrame) -> DataFrame:
    lines = fasta_lines.select("line_no", "text").withColumn(
        "_is_header", F.col("text").startswith(">").cast("long"))
    lines = running_sum(lines, "_is_header", "line_no", "contig_index")
    headers = (lines.filter(F.col("_is_header") == 1)
               .select("contig_index", F.regexp_extract("text", r"^>(\S*)", 1).alias("contig")))
    lengths = (lines.filter((F.col("_is_header") == 0) & (F.col("contig_index") > 0))
               .groupBy("contig_index")
               .agg(F.sum(F.length(F.regexp_replace("text", r"\s", ""))).cast("long").alias("contig_length")))
    return (headers.join(lengths, "contig_index", "left")
            .select("contig", F.coalesce("contig_length", F.lit(0).cast("long")).alias("contig_length"),
                    "contig_index"))


def fragments(fasta_lines: DataFrame, length: int = 10000) -> DataFrame:
    """Cut every contig into numbered fragments of ``length`` bases.

    See ``_fragments``; the result is persisted per FASTA input and length.
    """
    return _memo("fragments", fasta_lines, _fragments, length)


def _fragments(fasta_lines: DataFrame, length: int = 10000) -> DataFrame:
    """Cut every contig into numbered fragments of ``length`` bases.

    Columns: contig, contig_length, bin, start_pos, end_pos, bases.  Each line
    is split into the (at most a few) fragments it touches, and pieces are
    concatenated per fragment in offset order; a fragment group holds at most
    ``length / line length + 1`` pieces.
    """
    g = genome_lines(fasta_lines).filter(F.length("seq") > 0)
    g = g.withColumn("_end", F.col("offset") + F.length("seq"))
    g = g.withColumn("bin", F.explode(F.sequence(F.floor(F.col("offset") / length),
                                                  F.floor((F.col("_end") - 1) / length))))
    lo = F.greatest(F.col("offset"), F.col("bin") * length)
    hi = F.least(F.col("_end"), (F.col("bin") + 1) * length)
    pieces = g.select("contig", "bin", lo.alias("_lo"),
                      F.substr("seq", lo - F.col("offset") + 1, hi - lo).alias("_piece"))
    frags = pieces.groupBy("contig", "bin").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_lo", "_piece"))),
                                 lambda p: p["_piece"]), "").alias("bases"))
    cl = contigs(fasta_lines).select("contig", "contig_length")
    return (frags.join(cl, "contig")
            .select("contig", "contig_length", F.col("bin").cast("long").alias("bin"),
                    (F.col("bin") * length).cast("long").alias("start_pos"),
                    F.least((F.col("bin") + 1) * length, F.col("contig_length")).cast("long").alias("end_pos"),
                    "bases"))


def chunks(fasta_lines: DataFrame, length: int = CHUNK) -> DataFrame:
    """Genome chunks for joining: contig, chunk, chunk_start, chunk_bases."""
    return fragments(fasta_lines, length).select(
        "contig", F.col("bin").alias("chunk"), F.col("start_pos").alias("chunk_start"),
        F.col("bases").alias("chunk_bases"))


def blank_positions(chunks: DataFrame, positions: DataFrame, length: int = CHUNK) -> DataFrame:
    """``chunks`` with N in place of the bases at ``positions`` (contig, pos)."""
    spots = positions.groupBy("contig", F.floor(F.col("pos") / length).alias("chunk")).agg(
        F.collect_set((F.col("pos") % length).cast("int")).alias("spots"))
    blanked = F.reduce("spots", F.col("chunk_bases"), lambda bases, spot: F.overlay(bases, F.lit("N"), spot + 1, F.lit(1)))
    return chunks.join(spots, ["contig", "chunk"], "left").select(
        "contig", "chunk", "chunk_start", F.coalesce(blanked, F.col("chunk_bases")).alias("chunk_bases"))


def reference_span(spans: DataFrame, fasta_lines: DataFrame, start: str, end: str,
                   key: list[str], out: str = "ref_bases", length: int = CHUNK) -> DataFrame:
    """Attach the genome's bases over ``[start, end)`` to each span row.

    ``key`` identifies a span row.  Spans are exploded to the chunks they
    touch, joined by chunk number, and the pieces concatenated per span; a
    span of ``s`` bases makes ``s / length + 1`` pieces.  Parts of the span
    past the contig end or on unknown contigs yield no bases; ``out`` is null
    when no piece was found.
    """
    ch = chunks(fasta_lines, length)
    s = spans.select(*key, "contig", start, end).filter(F.col(end) > F.col(start))
    s = s.withColumn("chunk", F.explode(F.sequence(F.floor(F.col(start) / length),
                                                   F.floor((F.col(end) - 1) / length))))
    j = s.join(ch, ["contig", "chunk"])
    lo = F.greatest(F.col(start), F.col("chunk_start"))
    hi = F.least(F.col(end), F.col("chunk_start") + F.length("chunk_bases"))
    j = j.filter(hi > lo).select(*key, lo.alias("_lo"),
                                 F.substr("chunk_bases", lo - F.col("chunk_start") + 1, hi - lo).alias("_piece"))
    return j.groupBy(*key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_lo", "_piece"))),
                                 lambda p: p["_piece"]), "").alias(out),
        F.min("_lo").alias(f"_{out}_lo"), F.sum(F.length("_piece")).alias(f"_{out}_n"))
