"""BAM files as the `alignments` table: whole files in several tasks, or one region by the files' indexes.

    read_bam(spark, "/data/run7/*.bam")
    read_bam(spark, "/data/run7/*.bam", region=("chr1", 1, 100_000))

An index (`.csi`, beside each file) files every record under the smallest bin that holds it, with the virtual
offsets of its records. A large file is divided between tasks at offsets that its index names, since records begin
there; without an index one task reads it. A region is read from the bins that can hold a part of it, so all else
stays untouched. Files are reached by pyarrow's file systems (local and shared folders, HDFS, object stores).

Records written by `sinks.bam` keep their ids. Others get the ids that `read_sam` would give: equal records of one
file count as one, the sample comes from the read group or else from the file's name.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from fnmatch import fnmatch
from functools import lru_cache
from hashlib import blake2b
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.contigs import raw_contig_names
from .bgzf import read_blocks
from .tables import ALIGNMENTS_SCHEMA

#: Compressed bytes that one task reads, about.
SPLIT_BYTES = 64 << 20
BATCH_RECORDS = 10_000
OPERATIONS = "MIDNSHP=X"
#: Operations that move along the reference.
MOVING = "MDN=X"
FIXED = struct.Struct("<iiiBBHHHiiii")
NO_MAPQ = 255
#: Local tags: the record's id and sample in the table it came from. A file's id is in a comment of its header.
READ_ID, SAMPLE, READ_GROUP, LONG_CIGAR = b"ri", b"sm", b"RG", b"CG"
FILE_ID = "file_id="
#: Bins of the index: positions in the smallest one, and how often eight bins are joined to a larger one.
SMALLEST_BIN, LEVELS = 14, 6
_SIZES = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}


def bin_of(start: int, end: int, levels: int = LEVELS) -> int:
    """The smallest bin that holds the positions from start (0-based) to end (exclusive)."""
    for level in range(levels, 0, -1):
        shift = SMALLEST_BIN + 3 * (levels - level)
        if start >> shift == (end - 1) >> shift:
            return ((1 << 3 * level) - 1) // 7 + (start >> shift)
    return 0


def bins_over(start: int, end: int, levels: int = LEVELS) -> list[range]:
    """All bins that share a position with the interval, level by level."""
    return [range(((1 << 3 * level) - 1) // 7 + (start >> shift), ((1 << 3 * level) - 1) // 7 + ((end - 1) >> shift) + 1)
            for level in range(levels + 1) for shift in [SMALLEST_BIN + 3 * (levels - level)]]


@lru_cache(10_000)
def _cigar(packed: bytes) -> tuple[str | None, int]:
    """The CIGAR string and the number of positions it spans, one at least."""
    operations = [(x >> 4, OPERATIONS[x & 15]) for (x,) in struct.iter_unpack("<I", packed)]
    return "".join(f"{n}{o}" for n, o in operations) or None, max(1, sum(n for n, o in operations if o in MOVING))


def _tags(data: bytes, at: int, end: int) -> dict[bytes, bytes]:
    """Values of text tags and raw numbers of arrays; other tags are passed over."""
    found = {}
    while at < end:
        kind = chr(data[at + 2])
        if kind in "ZH":
            stop = data.index(b"\0", at + 3, end)
            found[data[at : at + 2]] = data[at + 3 : stop]
            at = stop + 1
        elif kind == "B":
            stop = at + 8 + _SIZES[chr(data[at + 3])] * struct.unpack_from("<I", data, at + 4)[0]
            found[data[at : at + 2]] = data[at + 8 : stop]
            at = stop
        else:
            at += 3 + _SIZES[kind]
    return found


@dataclass
class Header:
    """What a file says of itself, and the virtual offset of its first record."""

    path: str
    contigs: list[str] = field(default_factory=list)
    samples: dict[str, str] = field(default_factory=dict)
    file_id: int = 0
    first: int = 0

    @classmethod
    def read(cls, file: BinaryIO, path: str) -> Header:
        header, data, ends = cls(path), b"", []

        def need(n: int) -> None:
            nonlocal data
            while len(data) < n:
                at, more = next(source, (None, None))
                if more is None:
                    raise ValueError(f"{path} ends within its header")
                ends.append((len(data), at))
                data += more

        source = read_blocks(file)
        need(8)
        if data[:4] != b"BAM\1":
            raise ValueError(f"{path} is no BAM file")
        at = 8 + struct.unpack_from("<i", data, 4)[0]
        need(at + 4)
        text, count = data[8:at].decode("utf-8", "replace"), struct.unpack_from("<i", data, at)[0]
        at += 4
        for _ in range(count):
            need(at + 4)
            length = struct.unpack_from("<i", data, at)[0]
            need(at + 8 + length)
            header.contigs.append(data[at + 4 : at + 3 + length].decode())
            at += 8 + length
        groups = (dict(f.split(":", 1) for f in line.split("\t")[1:] if ":" in f)
                  for line in text.split("\n") if line.startswith("@RG"))
        header.samples = {g["ID"]: g["SM"] for g in groups if "ID" in g and "SM" in g}
        own = re.search(rf"^@CO\t{FILE_ID}(-?\d+)$", text, re.M)
        header.file_id = int(own[1]) if own else _hash(path.encode())
        # If the header fills its last block, the first record is at the start of the next one.
        begin, block = ends[-1]
        header.first = block << 16 | (at - begin) if at < len(data) else _following(source, file)
        return header


def _following(source: Iterator[tuple[int, bytes]], file: BinaryIO) -> int:
    at, _ = next(source, (None, None))
    return (file.tell() if at is None else at) << 16


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _records(file: BinaryIO, header: Header, first: int, last: int | None) -> Iterator[tuple]:
    """Rows of all records that begin from `first` on and before `last`, each with the positions that it spans."""
    stem = re.sub(r"\.bam$", "", header.path.rpartition("/")[2])
    rest = b""
    for _, data in read_blocks(file, first, last):
        data, at = rest + data, 0
        while len(data) - at >= 4:
            size = struct.unpack_from("<i", data, at)[0]
            end = at + 4 + size
            if end > len(data):
                break
            _, ref, pos, name, mapq, _, operations, flags, bases, *_ = FIXED.unpack_from(data, at)
            start = at + FIXED.size
            cigar_at = start + name
            tags_at = cigar_at + 4 * operations + (bases + 1) // 2 + bases
            tags = _tags(data, tags_at, end)
            cigar, span = _cigar(tags.get(LONG_CIGAR) or data[cigar_at : cigar_at + 4 * operations])
            group = tags[READ_GROUP].decode() if READ_GROUP in tags else None
            sample = tags[SAMPLE].decode() if SAMPLE in tags else header.samples.get(group, stem)
            read_id = int(tags[READ_ID]) if READ_ID in tags else _hash(header.path.encode() + data[at:end])
            yield (read_id, header.file_id, sample, data[start : cigar_at - 1].decode(), flags,
                   header.contigs[ref] if ref >= 0 else None, pos + 1 if pos >= 0 else None,
                   None if mapq == NO_MAPQ else mapq, cigar, group), span
            at = end
        rest = data[at:]
    if rest:
        raise ValueError(f"{header.path} ends within a record")


#: For each contig, its bins with the virtual offsets at which stretches of their records begin and end.
Index = list[dict[int, list[tuple[int, int]]]]


def read_index(file: BinaryIO) -> tuple[Index, int]:
    """The bins of an index and its number of levels."""
    data = b"".join(data for _, data in read_blocks(file))
    magic, smallest, levels, extra = struct.unpack_from("<4s3i", data)
    if magic != b"CSI\1" or smallest != SMALLEST_BIN:
        raise ValueError("not an index of alignments")
    (contigs,), at, index = struct.unpack_from("<i", data, 16 + extra), 20 + extra, []
    for _ in range(contigs):
        (count,), at, bins = struct.unpack_from("<i", data, at), at + 4, {}
        for _ in range(count):
            number, _, chunks = struct.unpack_from("<IQi", data, at)
            at += 16
            bins[number] = [struct.unpack_from("<QQ", data, at + 16 * k) for k in range(chunks)]
            at += 16 * chunks
        index.append(bins)
    return index, levels


def stretches(index: Index, levels: int, contig: int, start: int, end: int) -> list[tuple[int, int]]:
    """Virtual offsets of everything that may share a position with the interval (0-based, end exclusive)."""
    bins, found = index[contig], []
    for numbers in bins_over(start, min(end, 1 << (SMALLEST_BIN + 3 * levels)), levels):
        held = numbers if len(numbers) < len(bins) else [b for b in bins if b in numbers]
        found += [chunk for b in held for chunk in bins.get(b, ())]
    merged: list[tuple[int, int]] = []
    for first, last in sorted(found):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def files_of(path: str) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    """The BAM files that a path or a pattern in its last part names."""
    system, inner = fs.FileSystem.from_uri(path.replace("*", "%2A").replace("?", "%3F") if "://" in path else path)
    inner = inner.replace("%2A", "*").replace("%3F", "?")
    folder, _, pattern = inner.rpartition("/")
    info = system.get_file_info(inner)
    if info.type == fs.FileType.File:
        return system, [info]
    if info.type == fs.FileType.Directory:
        folder, pattern = inner, "*.bam"
    listed = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    found = sorted((i for i in listed if i.is_file and fnmatch(i.base_name, pattern)), key=lambda i: i.path)
    if not found:
        raise FileNotFoundError(path)
    return system, found


@dataclass
class BamSplit(InputPartition):
    """A part of a file between two virtual offsets; None is the file's first record, or its end."""

    path: str
    changed: object
    first: int | None = None
    last: int | None = None


class BamReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._region = None
        if "contig" in options:
            self._region = (options["contig"], int(options["start"]), int(options["end"]))
        self._split = int(options.get("split_bytes", SPLIT_BYTES))

    def partitions(self) -> list[BamSplit]:
        system, files = files_of(self._path)
        splits = []
        for info in files:
            cuts: list[int | None] = [None]
            if not self._region and info.size > self._split and system.get_file_info(f"{info.path}.csi").is_file:
                with system.open_input_file(f"{info.path}.csi") as file:
                    index, _ = read_index(file)
                for first in sorted({chunk[0] for bins in index for chunks in bins.values() for chunk in chunks}):
                    if (first >> 16) - ((cuts[-1] or 0) >> 16) >= self._split:
                        cuts.append(first)
            splits += [BamSplit(info.path, info.mtime, a, b) for a, b in zip(cuts, [*cuts[1:], None], strict=True)]
        return splits

    def _rows(self, file: BinaryIO, system: fs.FileSystem, part: BamSplit) -> Iterator[tuple]:
        header = Header.read(file, part.path)
        if not self._region:
            yield from (row for row, _ in _records(file, header, header.first if part.first is None else part.first, part.last))
            return
        contig, start, end = self._region
        with system.open_input_file(f"{part.path}.csi") as index_file:
            index, levels = read_index(index_file)
        for name in set(raw_contig_names(contig)) & set(header.contigs):
            ref = header.contigs.index(name)
            for first, last in stretches(index, levels, ref, max(0, start - 1), end) if end >= max(1, start) else ():
                for row, span in _records(file, header, first, last):
                    if row[5] == name and row[6] is not None and row[6] <= end and row[6] + span > start:
                        yield row

    def read(self, partition: BamSplit) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self._path.replace("*", "%2A").replace("?", "%3F")
                                           if "://" in self._path else self._path)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(),
                 pa.string(), pa.string(), pa.timestamp("us", "UTC")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows, strict=True), [partition.changed] * len(rows)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ALIGNMENTS_SCHEMA.fieldNames())

        rows: list[tuple] = []
        with system.open_input_file(partition.path) as file:
            for row in self._rows(file, system, partition):
                rows.append(row)
                if len(rows) == BATCH_RECORDS:
                    yield batch(rows)
                    rows = []
        if rows:
            yield batch(rows)


class BamSource(DataSource):
    """Spark's format `bam`."""

    @classmethod
    def name(cls) -> str:
        return "bam"

    def schema(self):
        return ALIGNMENTS_SCHEMA

    def reader(self, schema) -> BamReader:
        return BamReader(self.options)


def read_bam(spark: SparkSession, path: str, region: tuple[str, int, int] | None = None,
             split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all files that `path` names: a file, a folder, or a pattern for the names in a folder.

    `region` is a contig, in its form with `chr`, and the first and last position (from 1). It gives all records
    that share a position with it, whatever their flags, and needs the files' indexes. A record spans one position
    at least; those without a position are in no region.
    """
    spark.dataSource.register(BamSource)
    reader = spark.read.format("bam").option("split_bytes", split_bytes)
    if region:
        reader = reader.option("contig", region[0]).option("start", region[1]).option("end", region[2])
    return reader.load(path)
