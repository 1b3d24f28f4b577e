"""BAM files: read in byte ranges by many tasks, and written.

A BAM file is a chain of small gzip blocks, and records run on from block to block. A
task owns the records that start in its range's blocks. It finds its first block by its
header, and its first record as the first place from which several records in a row make
sense. So no index is needed, and any range can be read by itself.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.session import ship_package

BASES, OPERATIONS = "=ACMGRSVTWYHKDBN", "MIDNSHP=X"
#: Bytes of a file that one task reads, if not stated.
RANGE_BYTES = 32 << 20
#: Records in a row that must make sense for a place to count as a record's start.
CHAIN = 5
#: Uncompressed bytes of a block that is written, and the empty block that ends a file.
BLOCK = 0xFF00
END = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")

COLUMNS = ("read_name string, flag int, contig string, start_pos long, end_pos long, mapq int, cigar string, sequence string, "
           "qual string, mate_contig string, mate_start long, template_length long, read_group string")
_FIXED = struct.Struct("<iiiBBHHHiiii")
_PAIRS = [BASES[b >> 4] + BASES[b & 15] for b in range(256)]
_CODES = {base: i for i, base in enumerate(BASES)}
#: Holds an end that start and CIGAR don't give, or -1 for none.
END_TAG = b"XE"
_TAG_SIZES = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


def _block_size(data: bytes, at: int) -> int:
    """Compressed size of the block whose header is at ``at``; 0 if there is none."""
    if data[at:at + 4] != b"\x1f\x8b\x08\x04" or data[at + 12:at + 16] != b"BC\x02\x00":
        return 0
    return int.from_bytes(data[at + 16:at + 18], "little") + 1


class _Blocks:
    """The uncompressed bytes of a file from its first block at or after ``start``. Those of
    blocks that begin before ``end`` are owned; more are read only to complete a record."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.size, self.end = file, file.size(), end
        self.at = self._first(start) if start else 0
        self.data, self.owned = bytearray(), 0

    def _first(self, start: int) -> int:
        """Where a block begins that others follow, as its header's bytes may occur by chance."""
        held = self.file.read_at(min(4 << 16, self.size - start), start)
        at = held.find(b"\x1f\x8b\x08\x04")
        while at >= 0:
            after, blocks = at, 0
            while blocks < 3 and (size := _block_size(held, after)):
                after, blocks = after + size, blocks + 1
            if blocks == 3 or blocks and start + after == self.size:
                return start + at
            at = held.find(b"\x1f\x8b\x08\x04", at + 1)
        return self.size

    def more(self) -> bool:
        """Add the next block's bytes to ``data``; false at the end of the file."""
        if self.at >= self.size:
            return False
        size = _block_size(self.file.read_at(min(18, self.size - self.at), self.at), 0)
        if not size:
            raise ValueError(f"no block at byte {self.at}")
        self.data += zlib.decompress(self.file.read_at(size, self.at), 31)
        if self.at < self.end:
            self.owned = len(self.data)
        self.at += size
        return True

    def owns(self, at: int) -> bool:
        while at >= self.owned and self.at < self.end and self.more():
            pass
        return at < self.owned

    def drop(self, n: int) -> None:
        del self.data[:n]
        self.owned -= n

    def has(self, n: int) -> bool:
        while len(self.data) < n and self.more():
            pass
        return len(self.data) >= n


def _header(blocks: _Blocks) -> tuple[list[str], int]:
    """Names of the contigs, and where the records begin."""
    if not blocks.has(8) or blocks.data[:4] != b"BAM\1":
        raise ValueError("not a BAM file")

    def number(at: int) -> int:
        blocks.has(at + 4)
        return int.from_bytes(blocks.data[at:at + 4], "little")
    at, names = 8 + number(4), []
    n, at = number(at), at + 4
    for _ in range(n):
        size = number(at)
        blocks.has(at + size + 8)
        names.append(blocks.data[at + 4:at + 3 + size].decode())
        at += size + 8
    return names, at


def _is_record(blocks: _Blocks, at: int, contigs: int, chain: int = CHAIN) -> bool:
    """Whether records in a row may start at ``at``; the end of the file will do as well."""
    while chain and blocks.has(at + 1):
        if not blocks.has(at + 36):
            return False
        size, contig, pos, name, _, _, cigar, _, bases, mate, mate_pos, _ = _FIXED.unpack_from(blocks.data, at)
        if not (-1 <= contig < contigs and -1 <= mate < contigs and pos >= -1 and mate_pos >= -1 and name and bases >= 0
                and 32 + name + 4 * cigar + (bases + 1) // 2 + bases <= size < 1 << 28):
            return False
        blocks.has(at + 36 + name)
        text = blocks.data[at + 36:at + 36 + name]
        if text[-1] or not all(33 <= c <= 126 for c in text[:-1]):
            return False
        at, chain = at + 4 + size, chain - 1
    return True


def _tags(data: bytes, at: int, end: int) -> dict[bytes, str | int]:
    """A record's texts and 32-bit integers by tag; other values are skipped."""
    found = {}
    while at < end:
        tag, kind = data[at:at + 2], chr(data[at + 2])
        at += 3
        if kind in "ZH":
            stop = data.index(0, at)
            found[tag] = data[at:stop].decode()
            at = stop + 1
        elif kind == "B":
            at += 5 + _TAG_SIZES[chr(data[at])] * int.from_bytes(data[at + 1:at + 5], "little")
        else:
            if kind == "i":
                found[tag] = int.from_bytes(data[at:at + 4], "little", signed=True)
            at += _TAG_SIZES[kind]
    return found


def _end(start: int | None, elements: list[tuple[int, str]]) -> int | None:
    """Where an alignment ends; null without a start or CIGAR."""
    return start + sum(n for n, op in elements if op in "MDN=X") if elements and start is not None else None


def _decoded(data: bytes, contigs: list[str]) -> tuple:
    """A record, its size included, as a row of ``COLUMNS``."""
    _, contig, pos, name, mapq, _, n, flag, bases, mate, mate_pos, size = _FIXED.unpack_from(data)
    at = 36 + name
    elements = [(x >> 4, OPERATIONS[x & 15]) for x in struct.unpack_from(f"<{n}I", data, at)]
    packed = at + 4 * n
    quals = packed + (bases + 1) // 2
    start = pos if pos >= 0 else None
    qual, tags = data[quals:quals + bases], _tags(data, quals + bases, len(data))
    end = tags.get(END_TAG, _end(start, elements))
    return (data[36:at - 1].decode(), flag, contigs[contig] if contig >= 0 else None, start, None if end == -1 else end, mapq,
            "".join(f"{k}{op}" for k, op in elements) or None, "".join(map(_PAIRS.__getitem__, data[packed:quals]))[:bases] or None,
            None if not bases or qual[0] == 255 else bytes(q + 33 for q in qual).decode(),
            contigs[mate] if mate >= 0 else None, mate_pos if mate_pos >= 0 else None, size, tags.get(b"RG"))


def records(path: str, start: int, end: int) -> Iterator[tuple]:
    """Rows of the records that start in the blocks of bytes ``start`` to ``end``."""
    system, name = _opened(path)
    with system.open_input_file(name) as file:
        blocks = _Blocks(file, 0, end)
        contigs, at = _header(blocks)
        if start:
            blocks, at = _Blocks(file, start, end), 0
            while blocks.owns(at) and not _is_record(blocks, at, len(contigs)):
                at += 1
        while blocks.owns(at):
            blocks.has(at + 4)
            size = 4 + int.from_bytes(blocks.data[at:at + 4], "little")
            if not blocks.has(at + size):
                raise ValueError(f"{path} ends within a record")
            yield _decoded(bytes(blocks.data[at:at + size]), contigs)
            at += size
            if at > 1 << 20:
                blocks.drop(at)
                at = 0


def read_bam(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of a BAM file, or of the .bam files in a folder, as ``COLUMNS``.

    Each task reads about ``range_bytes`` of a file; the rows are the same for any
    size. Positions are 0-based, and what a file marks as missing is null.
    """
    ship_package(spark)
    system, name = _opened(path)
    info = system.get_file_info(name)
    files = [info] if info.is_file else [f for f in system.get_file_info(fs.FileSelector(name)) if f.path.endswith(".bam")]
    prefix = path[:len(path) - len(name)] if path.endswith(name) else ""
    ranges = [(prefix + f.path, at, min(at + range_bytes, f.size)) for f in files for at in range(0, f.size, range_bytes)]
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]]) for c in COLUMNS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = []
                for record in records(row["path"], row["start"], row["end"]):
                    held.append(record)
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    table = spark.createDataFrame(ranges, "path string, start long, end long")
    return table.repartitionByRange(max(1, len(ranges)), "path", "start").mapInArrow(read, COLUMNS)


def encoded(row: dict, contigs: dict[str, int]) -> bytes:
    """A row of ``COLUMNS`` as a record. An end that doesn't follow from start and CIGAR gets a tag."""
    name = row["read_name"].encode() + b"\0"
    cigar = [(int(n), op) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", row["cigar"] or "")]
    bases = row["sequence"] or ""
    codes = [_CODES.get(b, 15) for b in bases.upper()] + [0]
    packed = bytes(a << 4 | b for a, b in zip(codes[:len(bases):2], codes[1::2]))
    qual = bytes(ord(q) - 33 for q in row["qual"]) if row["qual"] is not None else b"\xff" * len(bases)
    group = b"RGZ" + row["read_group"].encode() + b"\0" if row["read_group"] is not None else b""
    if row["end_pos"] != _end(row["start_pos"], cigar):
        group += END_TAG + b"i" + struct.pack("<i", -1 if row["end_pos"] is None else row["end_pos"])

    def place(column: str) -> int:
        return -1 if row[column] is None else row[column]
    body = (name + b"".join((n << 4 | OPERATIONS.index(op)).to_bytes(4, "little") for n, op in cigar) + packed + qual + group)
    return _FIXED.pack(32 + len(body), contigs.get(row["contig"], -1), place("start_pos"), len(name), row["mapq"], 0, len(cigar), row["flag"],
                       len(bases), contigs.get(row["mate_contig"], -1), place("mate_start"), row["template_length"]) + body


def compressed(data: bytes) -> bytes:
    """``data`` as one block."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + (len(body) + 25).to_bytes(2, "little") + body
            + struct.pack("<II", zlib.crc32(data), len(data)))


def write_bam(reads: DataFrame, contigs: DataFrame, path: str, header: str = "", file_bytes: int = 64 << 20) -> None:
    """Write ``reads`` to BAM files of about ``file_bytes`` in the new folder ``path``.

    ``contigs`` (contig, contig_length) are few and go into every file's header, after
    the SAM header lines ``header``. Each task writes its rows in their order, and a
    file gets its final name once it is whole.
    """
    ship_package(reads.sparkSession)
    system, name = _opened(path)
    if system.get_file_info(name).type != fs.FileType.NotFound:
        raise FileExistsError(f"output path already exists: {path}")
    system.create_dir(name)
    known = [(r.contig, r.contig_length) for r in contigs.orderBy("contig").collect()]
    places = {contig: i for i, (contig, _) in enumerate(known)}
    text = "".join(f"@SQ\tSN:{c}\tLN:{n}\n" for c, n in known).encode() + header.encode()
    start = b"BAM\1" + struct.pack("<i", len(text)) + text + struct.pack("<i", len(known)) + b"".join(
        struct.pack("<i", len(c.encode()) + 1) + c.encode() + b"\0" + struct.pack("<i", n) for c, n in known)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _opened(path)
        task, rows, n = TaskContext.get(), (row for batch in batches for row in batch.to_pylist()), 0
        row = next(rows, None)
        while row is not None:
            final = f"{folder}/part-{task.partitionId():05}-{n:05}.bam"
            with system.open_output_stream(f"{final}.{task.taskAttemptId()}") as file:
                held, size = bytearray(start), 0
                while row is not None and size < file_bytes:
                    held += encoded(row, places)
                    row = next(rows, None)
                    while len(held) >= BLOCK:
                        size += file.write(compressed(bytes(held[:BLOCK])))
                        del held[:BLOCK]
                file.write((compressed(bytes(held)) if held else b"") + END)
            system.move(f"{final}.{task.taskAttemptId()}", final)
            n += 1
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["files"])

    names = [c.split()[0] for c in COLUMNS.split(", ")]
    reads.select(*names).mapInArrow(write, "files long").agg(F.sum("files")).collect()
