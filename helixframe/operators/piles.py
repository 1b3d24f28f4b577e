"""Reads as arrays of bases, and sums over the bases at each position of the genome.

Spark deals reads out to the genome chunks that they touch; a task then expands a few thousand
reads at a time into numpy arrays, so no row is made for a single base.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions import cigar as C
from helixframe.functions.rows import fingerprint
from helixframe.session import ship_package
from helixframe.sources.fasta import CHUNK

#: Rows that are expanded together; each covers at most one chunk.
ROWS_AT_ONCE = 2048
UPPER = np.frombuffer(bytes(range(256)).upper(), np.uint8)

#: Arrays with one entry per base: row, pos, offset (in the read), aligned (False where deleted), base,
#: quality, ref (the genome's base), and beside_gap: next to a soft clip, or right before an insertion or deletion.
Bases = dict[str, np.ndarray]


def reads_by_chunk(reads: DataFrame, keep: list[str], chunks: DataFrame | None = None, how: str = "left",
                   bases: bool = True, once: bool = False) -> DataFrame:
    """Each read once per genome chunk that it touches; without ``bases``, its sequence and qualities are null.

    With ``once``, rows that are equal in every column of ``reads`` count once. They are found among the
    reads of a chunk, so that reads are shuffled a single time for this and for all that follows per chunk.

    Reads without a CIGAR are left out. Columns: ``keep``, contig, chunk, start_pos, cigar, sequence, qual and ``beneath``, the genome's
    bases under the read in this chunk: null off the genome, blank past the end of a contig.
    """
    columns = [*keep, "contig", "start_pos", "cigar", "sequence", "qual"]
    mark = [fingerprint(reads).alias("_fp")] if once else []
    reads = reads.select("*", *mark)
    if not bases:
        reads = reads.withColumns({c: F.lit(None).cast("string") for c in ("sequence", "qual")})
    end = F.greatest(F.col("start_pos") + C.reference_span("cigar"), F.col("start_pos") + 1)
    r = reads.filter(F.col("cigar").isNotNull()).select(*columns, end.alias("_end"), *(["_fp"] if once else []))
    r = r.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("start_pos") / CHUNK), F.floor((F.col("_end") - 1) / CHUNK))))
    if once:
        r = r.repartition("contig", "chunk").dropDuplicates()
    if chunks is None:
        return r.select(*columns, "chunk", F.lit(None).cast("string").alias("beneath"))
    low = F.greatest(F.col("start_pos"), F.col("chunk") * CHUNK)
    size = (F.least(F.col("_end"), (F.col("chunk") + 1) * CHUNK) - low).cast("int")
    beneath = F.rpad(F.substr(F.upper("chunk_bases"), (low - F.col("chunk_start") + 1).cast("int"), size), size, F.lit(" "))
    return r.join(chunks.select("contig", "chunk", "chunk_start", "chunk_bases"), ["contig", "chunk"], how).select(
        *columns, "chunk", beneath.alias("beneath"))


@lru_cache(1 << 14)
def _elements(cigar: str, ops: str) -> np.ndarray:
    """Operation, length, offsets on the genome and in the read, and neighbours of each element of one of ``ops``."""
    parts = [(int(n), op) for n, op in re.findall(r"([0-9]+)([MIDNSHP=X])", cigar)]
    found, ref, read = [], 0, 0
    for i, (n, op) in enumerate(parts):
        if op in ops:
            found.append((ord(op), n, ref, read, ord(parts[i - 1][1]) if i else 0, ord(parts[i + 1][1]) if i + 1 < len(parts) else 0))
        ref += n if op in C.REF_OPS else 0
        read += n if op in C.READ_OPS else 0
    return np.array(found, np.int64).reshape(-1, 6).T


def letters(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of a text column in one array, and where each row's begin (and the last one's end)."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    texts = pa.concat_arrays([c.cast(pa.large_string()) for c in chunks] or [pa.array([], pa.large_string())]).fill_null("")
    _, offsets, found = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    found = np.frombuffer(found, np.uint8) if found else np.zeros(0, np.uint8)
    return found[starts[0]:starts[-1]], starts - starts[0]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _stretches(texts: tuple[np.ndarray, np.ndarray], row: np.ndarray, offset: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` letters of each ``row``'s text from ``offset`` on, 0 past its end."""
    found, starts = texts
    there = np.clip(starts[row + 1] - starts[row] - offset, 0, size)
    out = (found if len(found) else np.zeros(1, np.uint8)).take(_ranges(starts[row] + offset, size), mode="clip")
    short = there < size
    if short.any():
        out[_ranges((np.cumsum(size) - size + there)[short], (size - there)[short])] = 0
    return out


def expand(reads: pa.RecordBatch, ops: tuple[str, ...]) -> Bases:
    """The bases (or deleted positions) that rows of ``reads_by_chunk`` have in their chunk."""
    cigars = reads.column("cigar").dictionary_encode()
    kinds = [_elements(c, "".join(ops)) for c in cigars.dictionary.to_pylist()] or [_elements("", "")]
    sizes = np.array([k.shape[1] for k in kinds])
    kind = cigars.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(kind)), sizes[kind])
    op, length, ref_off, read_off, before, after = np.concatenate(kinds, axis=1)[:, _ranges((np.cumsum(sizes) - sizes)[kind], sizes[kind])]
    starts, chunk = (reads.column(c).to_numpy(zero_copy_only=False) for c in ("start_pos", "chunk"))
    start, border = starts[row] + ref_off, chunk[row] * CHUNK
    low, high = np.maximum(start, border), np.minimum(start + length, border + CHUNK)
    size = np.maximum(high - low, 0)
    ends = np.cumsum(size)
    aligned = op != ord("D")
    # Past every text's end for deleted positions, which have no base.
    offset = np.where(aligned, read_off + low - start, 1 << 40)
    beside = np.zeros(size.sum(), bool)
    beside[ends[(size > 0) & (high == start + length) & np.isin(after, [ord(x) for x in "IDS"])] - 1] = True
    beside[(ends - size)[(size > 0) & (low == start) & (before == ord("S"))]] = True
    return {"row": np.repeat(row, size), "pos": _ranges(low, size), "offset": _ranges(offset, size), "aligned": np.repeat(aligned, size),
            "beside_gap": beside, "ref": _stretches(letters(reads.column("beneath")), row, low - np.maximum(starts, chunk * CHUNK)[row], size),
            "base": UPPER[_stretches(letters(reads.column("sequence")), row, offset, size)],
            "quality": _stretches(letters(reads.column("qual")), row, offset, size).astype(np.int16) - 33}


def sum_positions(reads: DataFrame, by: list[str], ops: tuple[str, ...], sums: dict[str, str],
                  tell: Callable[[Bases], dict[str, np.ndarray]]) -> DataFrame:
    """Sums over the bases at each covered position, from ``reads_by_chunk``.

    ``tell`` gives, for a batch of bases, the addends named in ``sums`` (with their types, long or
    double); bases whose ``counts`` it sets to False are left out. Columns: ``by`` (none or one text
    column), contig, pos, ref (the genome's base, null if unknown), depth and the sums. A chunk's sums
    are kept while its reads stream past, so memory doesn't grow with depth.
    """
    ship_package(reads.sparkSession)
    names = ["depth", *sums]

    def pile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        refs, contig, border = np.zeros(CHUNK, np.uint8), None, 0
        for batch in batches:
            if batch.num_rows:
                contig, border = batch.column("contig")[0].as_py(), batch.column("chunk")[0].as_py() * CHUNK
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = expand(part, ops)
                told = {"depth": None, **tell(found)}
                counts = told.pop("counts", None)
                place = found["pos"] - border
                refs[place] = found["ref"]
                who = part.column(by[0]).dictionary_encode(null_encoding="encode") if by else None
                keys = who.dictionary.to_pylist() if by else [None]
                if by:
                    place = place + CHUNK * who.indices.to_numpy(zero_copy_only=False)[found["row"]]
                for i, name in enumerate(names):
                    weights = told[name]
                    if weights is not None and weights.dtype == bool:
                        chosen, weights = weights if counts is None else weights & counts, None
                    else:
                        chosen, weights = counts, weights if counts is None or weights is None else weights[counts]
                    summed = np.bincount(place if chosen is None else place[chosen], weights, len(keys) * CHUNK).reshape(-1, CHUNK)
                    for key, values in zip(keys, summed):
                        if key not in totals:
                            totals[key] = np.zeros((len(names), CHUNK))
                        totals[key][i] += values
        shown = np.array([chr(x) if x > 32 else None for x in range(128)], object)
        for key, values in totals.items():
            at = np.flatnonzero(values[0])
            columns = [pa.array([key] * len(at), pa.string())] if by else []
            columns += [pa.array([contig] * len(at), pa.string()), pa.array(at + border), pa.array(shown[refs[at]], pa.string())]
            columns += [pa.array(v[at].astype(np.int64) if t == "long" else v[at]) for v, t in zip(values, ["long", *sums.values()])]
            yield pa.RecordBatch.from_arrays(columns, [*by, "contig", "pos", "ref", *names])

    schema = ", ".join([*(f"{c} string" for c in by), "contig string, pos long, ref string, depth long", *(f"{c} {t}" for c, t in sums.items())])
    return reads.groupBy("contig", "chunk").applyInArrow(pile, schema)
