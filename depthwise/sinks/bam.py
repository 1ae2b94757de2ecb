"""Write alignments as BAM files, one for each file_id, sorted by contig and position, each with its index.

Records are sorted and packed into compressed blocks by many tasks. What is left for the one task that writes a
file is to put its blocks one after the other and to note where they lie, so large files are written at the speed
of the disk.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cigar import is_valid_cigar
from ..sources.bam import (FILE_ID, FIXED, LEVELS, LONG_CIGAR, MOVING, NO_MAPQ, OPERATIONS, READ_GROUP, READ_ID, SAMPLE,
                           SMALLEST_BIN, bin_of)
from ..sources.bgzf import BLOCK_BYTES, END, blocks

LONGEST_OPERATION = (1 << 28) - 1
_COLUMNS = ("read_id", "sample_id", "read_name", "flags", "pos", "mapq", "cigar", "read_group")
_ENTRIES = "array<struct<ref:int,bin:int,first:int,last:int>>"


def fits_bam() -> Column:
    """Whether the format can hold a record of the `alignments` table."""
    lengths = F.regexp_extract_all("cigar", F.lit("[0-9]+"), F.lit(0))
    cigar = F.col("cigar").isNull() | (F.col("cigar") == "*") | is_valid_cigar() & ~F.endswith("cigar", F.lit("\n")) & F.forall(
        lengths, lambda n: F.coalesce(n.try_cast("long") <= LONGEST_OPERATION, F.lit(False)))
    name = F.col("read_name").rlike("^[!-?A-~]{1,254}\\z")
    contig = F.col("contig").isNull() | ~F.col("contig").isin("", "*")
    return F.coalesce(name & F.col("flags").between(0, 65535) & (F.col("mapq").isNull() | F.col("mapq").between(0, 254))
                      & (F.col("pos").isNull() | (F.col("pos") >= 0)) & contig & cigar
                      & F.col("file_id").isNotNull() & F.col("read_id").isNotNull() & F.col("sample_id").isNotNull(),
                      F.lit(False))


@lru_cache(10_000)
def _packed_cigar(cigar: str | None) -> tuple[bytes, int]:
    """Operations as the format has them, and the number of positions they span, one at least."""
    packed, span, length = bytearray(), 0, 0
    for c in "" if cigar in (None, "*") else cigar:
        if c.isdigit():
            length = 10 * length + int(c)
            continue
        packed += struct.pack("<I", length << 4 | OPERATIONS.index(c))
        span, length = span + (length if c in MOVING else 0), 0
    return bytes(packed), max(1, span)


def _record(ref: int | None, row: dict) -> tuple[bytes, int]:
    """A record's bytes and its bin in the index."""
    pos = (row["pos"] or 0) - 1
    operations, span = _packed_cigar(row["cigar"])
    tags = b"".join(tag + b"Z" + value.encode() + b"\0" for tag, value in (
        (READ_GROUP, row["read_group"]), (SAMPLE, row["sample_id"]), (READ_ID, str(row["read_id"]))) if value is not None)
    if len(operations) > 4 * 65535:
        # The format's way to hold more operations than fit its counter.
        tags += LONG_CIGAR + b"BI" + struct.pack("<I", len(operations) // 4) + operations
        operations = _packed_cigar("0S")[0] + struct.pack("<I", min(span, LONGEST_OPERATION) << 4 | OPERATIONS.index("N"))
    name = row["read_name"].encode() + b"\0"
    start, end = max(0, pos), min(max(0, pos) + span, 1 << (SMALLEST_BIN + 3 * LEVELS))
    size = FIXED.size - 4 + len(name) + len(operations) + len(tags)
    fixed = FIXED.pack(size, -1 if ref is None else ref, pos, len(name), NO_MAPQ if row["mapq"] is None else row["mapq"],
                       bin_of(start, end, 5) & 0xFFFF, len(operations) // 4, row["flags"], 0, -1, -1, 0)
    return fixed + name + operations + tags, bin_of(start, end)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted records as compressed blocks, each with the bins of its records and where they begin and end."""
    place = TaskContext.get().partitionId() << 32
    current, data, entries = None, bytearray(), []

    def packed() -> pa.RecordBatch:
        nonlocal data, entries, place
        rows = [pa.array([current], pa.int64()), pa.array([place], pa.int64()), pa.array([blocks(bytes(data))], pa.binary()),
                pa.array([[dict(zip(("ref", "bin", "first", "last"), e, strict=True)) for e in entries]],
                         pa.list_(pa.struct([(n, pa.int32()) for n in ("ref", "bin", "first", "last")])))]
        data, entries, place = bytearray(), [], place + 1
        return pa.RecordBatch.from_arrays(rows, ["file_id", "place", "data", "entries"])

    for batch in batches:
        for row in batch.to_pylist():
            record, number = _record(row["ref"], row)
            # A record never begins in one block and ends in another, unless it is longer than a block.
            if data and (row["file_id"] != current or len(data) + len(record) > BLOCK_BYTES):
                yield packed()
            current, first = row["file_id"], len(data)
            data += record
            if row["ref"] is not None:
                if entries and entries[-1][:2] == [row["ref"], number] and entries[-1][3] == first:
                    entries[-1][3] = len(data)
                else:
                    entries.append([row["ref"], number, first, len(data)])
    if data:
        yield packed()


def _header(file_id: int, contigs: list[str]) -> bytes:
    longest = (1 << 31) - 1
    text = "@HD\tVN:1.6\tSO:coordinate\n" + "".join(f"@SQ\tSN:{c}\tLN:{longest}\n" for c in contigs) + f"@CO\t{FILE_ID}{file_id}\n"
    names = b"".join(struct.pack("<i", len(c.encode()) + 1) + c.encode() + b"\0" + struct.pack("<i", longest) for c in contigs)
    return b"BAM\1" + struct.pack("<i", len(text.encode())) + text.encode() + struct.pack("<i", len(contigs)) + names


def _index(bins: list[dict[int, list[list[int]]]]) -> bytes:
    out = [b"CSI\1", struct.pack("<4i", SMALLEST_BIN, LEVELS, 0, len(bins))]
    for own in bins:
        out.append(struct.pack("<i", len(own)))
        for number, chunks in sorted(own.items()):
            out.append(struct.pack("<IQi", number, 0, len(chunks)) + b"".join(struct.pack("<QQ", *c) for c in chunks))
    return blocks(b"".join(out)) + END


class _File:
    """A file in the making. It gets its name when it's whole, so that a lost task leaves no half file under it."""

    def __init__(self, system: fs.FileSystem, folder: str, file_id: int, contigs: list[str]):
        self._system, self._name = system, f"{folder}/{file_id}.bam"
        self._unfinished = f"{folder}/_{file_id}-{uuid.uuid4().hex}"
        self._out = system.open_output_stream(self._unfinished)
        self._bins: list[dict[int, list[list[int]]]] = [{} for _ in contigs]
        self._at = 0
        self.append(blocks(_header(file_id, contigs)), [])

    def append(self, data: bytes, entries: list[dict]) -> None:
        begin, self._at = self._at << 16, self._at + len(data)
        self._out.write(data)
        for k, e in enumerate(entries):
            # What ends with the data ends where the next block begins.
            last = begin | entries[k + 1]["first"] if k + 1 < len(entries) else self._at << 16
            chunks = self._bins[e["ref"]].setdefault(e["bin"], [])
            if chunks and chunks[-1][1] == begin | e["first"]:
                chunks[-1][1] = last
            else:
                chunks.append([begin | e["first"], last])

    def close(self) -> None:
        self._out.write(END)
        self._out.close()
        with self._system.open_output_stream(f"{self._unfinished}.csi") as out:
            out.write(_index(self._bins))
        self._system.move(f"{self._unfinished}.csi", f"{self._name}.csi")
        self._system.move(self._unfinished, self._name)


def _append(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the files whose blocks come in order, each after a row with its contigs."""
    system, folder = fs.FileSystem.from_uri(path)
    file, ids = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["contigs"] is not None:
                if file:
                    file.close()
                file = _File(system, folder, row["file_id"], row["contigs"])
                ids.append(row["file_id"])
            else:
                file.append(row["data"], row["entries"])
    if file:
        file.close()
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64())], ["file_id"])


def write_bam(spark: SparkSession, alignments: DataFrame, path: str) -> int:
    """Write `<file_id>.bam` and its index for each file of `alignments` into the new folder `path`.

    Every record is written as often as it is stored, with its id and sample in local tags. A position of 0 and a
    CIGAR of `*` are the format's signs for missing values. Records that the format can't hold go to the Parquet
    table `<path>/quarantine`. Returns the number of files.
    """
    fits = fits_bam()
    alignments.where(~fits).write.parquet(f"{path}/quarantine")
    rows = alignments.where(fits).select("file_id", "contig", *_COLUMNS)
    contigs = rows.groupBy("file_id").agg(F.sort_array(F.collect_set("contig")).alias("contigs"))
    ref = F.array_position("contigs", F.col("contig")).cast("int") - 1
    order = ["file_id", F.asc_nulls_last("ref"), F.asc_nulls_first("pos"), "read_id"]
    packed = rows.join(contigs, "file_id").select("file_id", ref.alias("ref"), *_COLUMNS) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(_pack, f"file_id long, place long, data binary, entries {_ENTRIES}")
    first = contigs.select("file_id", F.lit(-1).cast("long").alias("place"), "contigs")
    return first.unionByName(packed, allowMissingColumns=True).repartition("file_id").sortWithinPartitions("file_id", "place") \
        .mapInArrow(partial(_append, path), "file_id long").count()
