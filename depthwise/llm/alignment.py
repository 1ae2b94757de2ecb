"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

One tokenizer is byte-level (A), the other has sentence pieces with byte fallback (B). Both write a text with a
space before it. Byte positions at which tokens of both end cut the text into groups, and every A token of a group
is linked with every B token of it. Groups are found by dividing: a common end near the middle of a stretch of
tokens is looked up by bisection, both sides are divided in the same way, and a stretch without a common end inside
is a group. All stretches of many texts are divided at once, as arrays.

How many documents hold a pair of ids linked is counted over the whole corpus. Tasks count in parts of a few
megabytes of text first, so that a common pair travels once a part and not once a document, and each part gets the
counts of its own pairs back.

Null and empty texts, and texts that the tokens don't reproduce byte by byte, have no tokens and no groups.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_batches, work_dir
from .byte_pairs import _byte_of, default_vocabulary, read_vocabulary
from .columns import PART_BYTES, from_texts
from .pieces import PieceEncoder
from .token_files import library_pieces
from .words import slices, text_buffers

#: A group with more links than this is counted by its distinct ids.
LARGE_GROUP = 1 << 16
SPACE = 0x20
#: Stands for a piece that its tokens don't reproduce.
LOST = -1

Encode = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class TokenBytes:
    """The bytes that each id of a tokenizer stands for."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens])
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._first = np.cumsum(self.length) - self.length

    def joined(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        before = np.cumsum(length) - length
        return self._bytes[np.arange(length.sum()) + np.repeat(self._first[ids] - before, length)].tobytes()


def _reproducing(encode: Encode, tokens: TokenBytes) -> Encode:
    """Like `encode`, but a piece whose bytes aren't those of its tokens has the id `LOST`."""

    def checked(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = encode(data, starts, ends)
        raw, joined = data.tobytes(), tokens.joined(ids)
        stops = np.append(0, np.cumsum(tokens.length[ids]))[np.append(0, np.cumsum(counts))]
        lost = np.array([joined[a:b] != raw[c:d] for a, b, c, d in zip(
            stops[:-1].tolist(), stops[1:].tolist(), starts.tolist(), ends.tolist(), strict=True)], dtype=bool)
        if lost.any():
            kept = ~np.repeat(lost, counts)
            counts = np.where(lost, 0, counts)
            ids = np.insert(ids[kept], np.cumsum(counts)[lost], LOST)
            counts = counts + lost
        return ids, counts

    return checked


def byte_level(source: str) -> tuple[PieceEncoder, TokenBytes]:
    """A byte-level vocabulary from its JSON file; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    vocab, byte_of = Tokenizer.from_str(source).get_vocab(), _byte_of()
    names = [""] * (1 + max(vocab.values()))
    for name, i in vocab.items():
        names[i] = name
    tokens = TokenBytes([bytes(byte_of.get(c, 0) for c in name) for name in names])
    return PieceEncoder(_reproducing(library_pieces(source, special_ids=False), tokens), {}), tokens


def _space_starts(data: np.ndarray, borders: np.ndarray, whole: np.ndarray | None = None) -> np.ndarray:
    """Where texts begin, and spaces after something else."""
    new = data == SPACE
    new[1:] &= data[:-1] != SPACE
    new[borders[borders < len(data)]] = True
    return np.flatnonzero(new)


def sentence_pieces(model: bytes) -> tuple[PieceEncoder, TokenBytes]:
    """A model of sentence pieces with byte fallback. No piece may have a space after another character."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces cross the beginnings of words")
    alone = [pieces.piece_to_id("▁")]

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The library puts back the space that each piece begins with, unless nothing follows.
        raw = data.tobytes()
        ids = pieces.encode([raw[a + 1 : b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                            num_threads=1)
        ids = [found or alone for found in ids]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts

    tokens = TokenBytes([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)])
    return PieceEncoder(_reproducing(encode, tokens), {}, split=_space_starts), tokens


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Places in `a_ends` of the values that `b_ends` has too. Both ascend and have the same last value.

    Each round looks up one end of every open stretch, beginning with the middle one and going outwards, and
    divides the stretch there if it is shared.
    """
    shared = np.zeros(len(a_ends), dtype=bool)
    first, last, step = np.zeros(1, np.int64), np.array([len(a_ends) - 1]), np.zeros(1, np.int64)
    shared[last[last >= 0]] = True
    while len(first):
        # A stretch has tokens first to last, of which all but the last may end at a cut.
        open_ = step < last - first
        first, last, step = first[open_], last[open_], step[open_]
        at = (first + last - 1) // 2 + np.where(step % 2, step + 1, -step) // 2
        found = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
        shared[at[found]] = True
        # Both sides of a cut take the stretch's place, so stretches stay in order and lookups close together.
        of = np.repeat(np.arange(len(at)), 1 + found)
        right = np.append(False, of[1:] == of[:-1])[: len(of)]
        left = np.append(right[1:], False)[: len(of)]
        first, last = np.where(right, at[of] + 1, first[of]), np.where(left, at[of], last[of])
        step = np.where(left | right, 0, step[of] + 1)
    return np.flatnonzero(shared)


@dataclass(frozen=True)
class Alignment:
    """Tokens of several texts and their groups. Offsets count from the first text."""

    a: np.ndarray
    b: np.ndarray
    a_offsets: np.ndarray  #: of each text's A tokens
    b_offsets: np.ndarray
    offsets: np.ndarray  #: of each text's groups
    a_ends: np.ndarray  #: number of A tokens up to the end of each group
    b_ends: np.ndarray


class Aligner:
    """Tokens and groups of texts, from the sources of both vocabularies."""

    def __init__(self, byte_source: str, piece_model: bytes):
        self._a, self.a_bytes = byte_level(byte_source)
        self._b, self.b_bytes = sentence_pieces(piece_model)

    def __call__(self, texts: pa.Array) -> Alignment:
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.binary_join_element_wise(space, texts.cast(pa.large_string()), nothing)
        reproduced = np.diff(text_buffers(texts)[1]) > len(" ")
        sides = [(*self._a(texts), self.a_bytes), (*self._b(texts), self.b_bytes)]
        for ids, offsets, _ in sides:
            reproduced[np.searchsorted(offsets, np.flatnonzero(ids == LOST), side="right") - 1] = False
        found = []
        for ids, offsets, tokens in sides:
            if not reproduced.all():
                count = np.diff(offsets)
                ids, offsets = ids[np.repeat(reproduced, count)], np.append(0, np.cumsum(count * reproduced))
            found += [ids, offsets, np.cumsum(tokens.length[ids])]
        a, a_offsets, a_stops, b, b_offsets, b_stops = found
        a_ends = shared_ends(a_stops, b_stops)
        b_ends = np.searchsorted(b_stops, a_stops[a_ends]) + 1
        a_ends = a_ends + 1
        return Alignment(a, b, a_offsets, b_offsets, np.searchsorted(a_ends, a_offsets, side="right"), a_ends, b_ends)


_aligners: dict[int, Aligner] = {}


def _aligner(byte_source: Broadcast, piece_model: Broadcast) -> Aligner:
    """Built once in each Python worker."""
    key = hash((byte_source.value, piece_model.value))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_source.value, piece_model.value)
    return _aligners[key]


def _sources(spark: SparkSession, vocabulary: str | None, pieces: str | None) -> tuple[Broadcast, Broadcast]:
    """Both vocabularies for all tasks; they have a megabyte or two, whatever the corpus."""
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return read_vocabulary(spark, vocabulary or default_vocabulary()), spark.sparkContext.broadcast(file.read())


def _groups(sources: tuple[Broadcast, Broadcast]):
    align = _aligner(*sources)

    def groups(texts: pa.Array) -> tuple[pa.Array]:
        found = align(texts)
        sides = [pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
                 for ids, ends in ((found.a, found.a_ends), (found.b, found.b_ends))]
        return (pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"])),)

    return groups


def aligned_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
                   pieces: str | None = None) -> DataFrame:
    """Columns `row` (the columns of `docs`) and `found.groups`: in order, the ids of both sides in each group."""
    return from_texts(docs, None, "groups array<struct<a:array<int>,b:array<int>>>",
                      partial(_groups, _sources(spark, vocabulary, pieces)))


def _links(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids (A in the upper half) and number of links, for each text's distinct pairs."""
    a_first, b_first = np.append(0, found.a_ends)[:-1], np.append(0, found.b_ends)[:-1]
    a_size, b_size = found.a_ends - a_first, found.b_ends - b_first
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    a_ids, b_ids = 1 + int(found.a.max(initial=0)), 1 + int(found.b.max(initial=0))

    def keys(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (text * a_ids + a) * b_ids + b

    links = a_size * b_size
    few = np.flatnonzero(links <= LARGE_GROUP)
    group, count = np.repeat(few, links[few]), links[few]
    inside = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)
    a, b = np.divmod(inside, b_size[group])
    key, times = np.unique(keys(text[group], found.a[a_first[group] + a], found.b[b_first[group] + b]), return_counts=True)
    for g in np.flatnonzero(links > LARGE_GROUP):
        a, a_times = np.unique(found.a[a_first[g] : found.a_ends[g]], return_counts=True)
        b, b_times = np.unique(found.b[b_first[g] : found.b_ends[g]], return_counts=True)
        key = np.append(key, keys(text[g], a[:, None], b))
        key, place = np.unique(key, return_inverse=True)
        times = np.bincount(place, np.append(times, a_times[:, None] * b_times)).astype(np.int64)
    key, b = np.divmod(key, b_ids)
    text, a = np.divmod(key, a_ids)
    return text, a << 32 | b, times


@cache
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below `size`, the first in the lowest byte, and how many they are."""
    digits = np.array([str(i).encode() for i in range(size)], "S8")
    return digits.view("<u8"), np.char.str_len(digits).astype(np.uint8)


def _written(found: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3 with decimal ids; '' without tokens."""
    # Each side's tokens stand behind those of the other side's groups before them.
    a_at = np.arange(len(found.a)) + np.repeat(np.append(0, found.b_ends)[:-1], np.diff(found.a_ends, prepend=0))
    b_at = np.arange(len(found.b)) + np.repeat(found.a_ends, np.diff(found.b_ends, prepend=0))
    ids, after = np.empty(len(a_at) + len(b_at), np.int64), np.full(len(a_at) + len(b_at), ord(","), np.uint64)
    ids[a_at], ids[b_at] = found.a, found.b
    after[a_at[found.a_ends - 1]], after[b_at[found.b_ends - 1]] = ord("|"), ord(";")
    digits, length = _decimals(1 << int(ids.max(initial=1)).bit_length())
    length = length[ids]
    out = (digits[ids] | after << (np.uint64(8) * length)).view(np.uint8).reshape(-1, 8)
    out = out[np.arange(8, dtype=np.uint8) <= length[:, None]]
    ends = np.append(0, np.cumsum(length + np.int64(1)))[found.a_offsets + found.b_offsets].tolist()
    return [hashlib.sha256(out[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:], strict=True)]


FIGURES = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def _part(align: Aligner, number: int, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row for a part of the texts: figures of its documents, its pairs, and which document has which."""
    links, counts, digests = [], [], []
    # Tokens and groups take a hundred times the memory of their texts, so few are held at a time.
    for first, last in slices(text_buffers(texts)[1]):
        found = align(texts.slice(first, last - first))
        text, pair, times = _links(found)
        links.append((text + first, pair, times.astype(np.uint32)))
        made = np.append(0, np.cumsum(np.diff(found.a_ends, prepend=0) * np.diff(found.b_ends, prepend=0)))
        counts.append([np.diff(x) for x in (found.a_offsets, found.b_offsets, found.offsets, made[found.offsets])])
        digests += _written(found)
        del found
    text, pair, times = map(np.concatenate, zip(*links, strict=True))
    pairs, place = np.unique(pair, return_inverse=True)
    begins = np.searchsorted(text, np.arange(len(texts) + 1))
    docs = pa.StructArray.from_arrays([doc_ids, *(pa.array(np.concatenate(c)) for c in zip(*counts, strict=True)),
                                       pa.array(digests, pa.string())], list(FIGURES))
    wide = np.uint16 if len(pairs) <= 1 << 16 else np.uint32
    row = {"part": pa.array([number]), "docs": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), docs),
           "begins": pa.array([begins.astype(np.uint32).tobytes()]),
           "places": pa.array([place.astype(wide).tobytes()]), "times": pa.array([times.tobytes()]),
           "pairs": pa.array([pairs], pa.list_(pa.int64())),
           "holders": pa.array([np.bincount(place, minlength=len(pairs))], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def _parts(sources: tuple[Broadcast, Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of the texts, numbered over all tasks."""
    align, part = _aligner(*sources), TaskContext.get().partitionId() << 32
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for a, b in slices(text_buffers(batch.column("text"))[1], PART_BYTES):
            yield _part(align, part, batch.column("doc_id").slice(a, b - a), batch.column("text").slice(a, b - a))
            part += 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of all documents of each part, with the corpus-wide counts of their links."""
    for batch in batches:
        for k in range(batch.num_rows):
            docs, known = batch.column("docs").slice(k, 1).flatten(), batch.column("known").slice(k, 1).flatten()
            counts, best = np.zeros((2, len(known)), np.int64)
            place = known.field("place").to_numpy()
            counts[place], best[place] = known.field("n").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            begins, places, times = (batch.column(c)[k].as_buffer() for c in ("begins", "places", "times"))
            times = np.frombuffer(times, np.uint32).astype(np.int64)
            places = np.frombuffer(places, np.uint16 if len(places) == 2 * len(times) else np.uint32)
            begins = np.frombuffer(begins, np.uint32)
            sums = [np.diff(np.append(0, np.cumsum(times * values[places]))[begins]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*docs.flatten(), *map(pa.array, sums)], [*FIGURES, "n_best", "count_sum"])


def token_links(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """For each document the numbers of its tokens, groups and links, and how common its links are.

    The count of a link is the number of documents that have its two ids linked. `count_sum` adds the counts of a
    document's links; `n_best` is the number of links whose A id is linked with no other id in more documents.
    `groups_sha256` is a digest of the ids in their groups. `docs` has doc_id and text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    bound_batches(spark)
    path = work_dir(spark, "aligned")
    docs.select("doc_id", "text").mapInArrow(
        partial(_parts, _sources(spark, vocabulary, pieces)),
        f"part long, docs array<struct<doc_id:{kind},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,"
        "groups_sha256:string>>, begins binary, places binary, times binary, pairs array<bigint>, holders array<bigint>",
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    held = parts.select("part", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")) \
        .select("part", "place", F.col("held.pairs").alias("pair"), "held.holders")
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy(F.col("a").alias("of")).agg(F.max("n").alias("most"))
    counts = counts.join(most, F.col("a") == F.col("of")).select(F.col("pair").alias("known"), "n", (F.col("n") == F.col("most")).alias("best"))
    known = held.join(counts, F.col("pair") == F.col("known")).groupBy("part") \
        .agg(F.collect_list(F.struct("place", "n", "best")).alias("known"))
    # Parts without any token have no pairs.
    none = F.array().cast("array<struct<place:int,n:bigint,best:boolean>>")
    return parts.drop("pairs", "holders").join(known, "part", "left").withColumn("known", F.coalesce("known", none)) \
        .mapInArrow(_counted, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                              "n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all `documents`."""
    return token_links(spark, spark.read.parquet(f"{folder}/documents.parquet"))
