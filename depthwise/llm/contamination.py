"""Find documents that contain passages of benchmark items.

A passage is a window of 13 consecutive words of an item (the whole item if it is shorter). A document holds
a window only if it holds every word of it, so looking for the window's rarest word is enough to find all
candidates: the benchmark's words are ordered by the number of documents that have them, and each window is
filed under its rarest one. Where a document has that word, the word's place in the window says where the
window would have to begin; it must fit between the document's first and last word, and then all words are
compared.

Words are runs of ASCII letters (A-Z read as a-z), digits and non-ASCII characters. Items are a stated
query set and are searched in blocks of bounded size, one pass over the documents for each block; documents
are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .columns import from_texts
from .words import ALPHANUMERIC, equal_runs, hashed_words, slices, text_buffers

WINDOW = 13
#: UTF-8 bytes of benchmark text that are searched, and so broadcast, at a time.
BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class Windows:
    """All windows of some items, filed by their rarest word.

    `rare` has the sorted hashes of the rarest words; the windows of rare[i] are first[i] to first[i + 1].
    For each window: place of the rare word in it, length, item, and its words' hashes.
    """

    rare: np.ndarray
    first: np.ndarray
    place: np.ndarray
    length: np.ndarray
    item: np.ndarray
    words: np.ndarray
    items: list[str]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), starts[1], ..."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _item_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(*text_buffers(pa.array(texts, pa.string())), ALPHANUMERIC)


def file_windows(items: list[tuple[str, str]], frequency: dict[int, int], window: int = WINDOW) -> Windows:
    """Windows of the items (id, text); `frequency` has the number of documents of each word hash."""
    hashes, first = _item_words([text for _, text in items])
    sizes = np.diff(first)
    length = np.minimum(sizes, window)
    count = np.where(sizes > 0, sizes - length + 1, 0)
    start, item = _ranges(first[:-1], count), np.repeat(np.arange(len(items)), count)
    length = np.repeat(length, count)
    inside = np.arange(window)[None, :] < length[:, None]
    words = np.where(inside, np.append(hashes, np.zeros(window, np.uint64))[start[:, None] + np.arange(window)],
                     np.uint64(0))
    rarity = np.fromiter((frequency.get(int(h), 0) for h in hashes), np.float64, len(hashes))
    rarity = np.where(inside, np.append(rarity, np.zeros(window))[start[:, None] + np.arange(window)], np.inf)
    place = rarity.argmin(axis=1) if len(start) else np.zeros(0, np.int64)
    key = words[np.arange(len(start)), place]
    order = np.argsort(key, kind="stable")
    rare, begins = np.unique(key[order], return_index=True)
    return Windows(rare, np.append(begins, len(order)), place[order], length[order], item[order], words[order],
                   [name for name, _ in items])


def _members(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are in the sorted array `wanted`, and their places in it."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 16, dtype=bool)
    likely[wanted >> np.uint64(48)] = True
    at = np.flatnonzero(likely[hashes >> np.uint64(48)])
    place = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
    same = wanted[place] == hashes[at]
    return at[same], place[same]


def find_windows(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in documents whose words are `hashes`: first word, and number of the window."""
    at, rare = _members(hashes, windows.rare)
    counts = windows.first[rare + 1] - windows.first[rare]
    # A common word can be the rarest of many windows; the pairs are tried in parts of bounded size.
    found = []
    for low, high in zip(*equal_runs(np.cumsum(counts) >> 20), strict=True):
        window = _ranges(windows.first[rare[low:high]], counts[low:high])
        position = np.repeat(at[low:high], counts[low:high])
        start = position - windows.place[window]
        document = np.searchsorted(first, position, side="right") - 1
        fits = (start >= first[document]) & (start + windows.length[window] <= first[document + 1])
        start, window = start[fits], window[fits]
        for k in range(windows.words.shape[1]):
            if not len(start):
                break
            same = (k >= windows.length[window]) | \
                (hashes[np.minimum(start + k, len(hashes) - 1)] == windows.words[window, k])
            start, window = start[same], window[same]
        found.append((start, window))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found])


def word_frequencies(docs: DataFrame, hashes: np.ndarray) -> dict[int, int]:
    """In how many of all documents each of the given words occurs; at most one row a word reaches the driver."""
    wanted = docs.sparkSession.sparkContext.broadcast(np.unique(hashes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted.value), dtype=np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for a, b in slices(offsets):
                words, first = hashed_words(data, offsets[a : b + 1], ALPHANUMERIC)
                at, place = _members(words, wanted.value)
                document = np.searchsorted(first, at, side="right") - 1
                pairs = np.unique(document * np.int64(len(totals)) + place)
                totals += np.bincount(pairs % len(totals), minlength=len(totals)) if len(pairs) else 0
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    return {int(wanted.value[word]): n for word, n in counts.collect()}


def mark_contaminated(docs: DataFrame, items: DataFrame, keep: list[str] | None = None,
                      window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns `row` (a struct of the columns `keep` of `docs`, all if None) and `found`.

    found: n_words, n_hit (words inside any window that occurs), n_items, items_sha256 (of the ids of the
    items with such windows, sorted as strings and joined by commas) and contaminated (a twentieth of the
    words or more are hit). A null or empty text has no words and is clean. Items without words match
    nothing; items with one id count as one, and a null id reads as the empty string.
    """
    size = F.octet_length(F.coalesce("text", F.lit("")))
    blocks = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // block_bytes))
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    columns = list(docs.columns if keep is None else keep)
    state = "n_words long, spans binary, items array<string>"
    marked = None
    for block in range(blocks):
        rows = [tuple(r) for r in named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        frequency = word_frequencies(docs, _item_words([text for _, text in rows])[0])
        index = docs.sparkSession.sparkContext.broadcast(file_windows(rows, frequency, window))
        search = partial(_searcher, index)
        if marked is None:
            carried = columns if blocks == 1 else [*dict.fromkeys([*columns, "text"])]
            marked = from_texts(docs, carried, state, search)
        else:
            marked = from_texts(marked.select("row", "found", "row.text"), ["row", "found"], state, search)
            both = F.struct("found.n_words", F.concat("row.found.spans", "found.spans").alias("spans"),
                            F.array_union("row.found.items", "found.items").alias("items"))
            marked = marked.select("row.row", both.alias("found"))
    return _judged(marked.select(F.struct(*[F.col(f"row.`{c}`") for c in columns]).alias("row"), "found"))


def _searcher(index: Broadcast):
    windows = index.value

    def search(texts: pa.Array):
        data, offsets = text_buffers(texts)
        n_words, spans, items = [], [b""] * len(texts), [[]] * len(texts)
        for a, b in slices(offsets):
            hashes, first = hashed_words(data, offsets[a : b + 1], ALPHANUMERIC)
            n_words.append(np.diff(first))
            start, window = find_windows(hashes, first, windows)
            document = np.searchsorted(first, start, side="right") - 1
            for d in np.unique(document):
                mine = document == d
                begin, length = start[mine] - first[d], windows.length[window[mine]]
                spans[a + d] = np.unique(np.stack([begin, begin + length], 1), axis=0).astype("<i4").tobytes()
                items[a + d] = sorted({windows.items[i] for i in windows.item[window[mine]]})
        counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
        return pa.array(counts, pa.int64()), pa.array(spans, pa.binary()), pa.array(items, pa.list_(pa.string()))

    return search


def _covered(spans: bytes) -> int:
    """Words inside any of the spans."""
    pairs = np.frombuffer(spans, "<i4").reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reached = np.maximum.accumulate(np.append(0, pairs[:, 1]))[:-1]
    return int(np.maximum(pairs[:, 1] - np.maximum(pairs[:, 0], reached), 0).sum())


def _judged(marked: DataFrame) -> DataFrame:
    schema = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found").to_pylist()
            out = []
            for f in found:
                hit = _covered(f["spans"]) if f["spans"] else 0
                out.append({"n_words": f["n_words"], "n_hit": hit, "n_items": len(f["items"]),
                            "items_sha256": hashlib.sha256(",".join(sorted(f["items"])).encode()).hexdigest(),
                            "contaminated": hit > 0 and 20 * hit >= f["n_words"]})
            kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                              ("items_sha256", pa.string()), ("contaminated", pa.bool_())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, kind)], ["row", "found"])

    return marked.mapInArrow(judge, StructType().add("row", marked.schema["row"].dataType)
                             .add("found", StructType.fromDDL(schema)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that are not contaminated, with all their columns."""
    return mark_contaminated(docs, items).where("not found.contaminated").select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the `documents` is text of the `benchmark`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return mark_contaminated(docs, items, ["doc_id"]).select("row.doc_id", "found.*")
