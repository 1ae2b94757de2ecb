"""Group documents whose word sequences largely agree: an exact self-join of shingle sets by Jaccard similarity.

A document's set holds its distinct runs of five words. Two documents are linked when at least four fifths of
the union of their sets is common to both; a group is what links connect. The join finds every link that
matters for a group, and compares few pairs:

1. Documents with equal sets count as one from the start.
2. Each shingle is counted by the task that owns its hash. A shingle of only one set can't be common to two,
   so only sets with four fifths of their shingles in other sets as well can have links. Few remain.
3. Small sets list all their subsets of the size that a partner must share. Sets that list the same subset
   are linked: no pair has to be compared.
4. Large sets are looked up by inverted lists. With shingles in ascending order of frequency, linked sets have
   one of their first few in common, which gives connected clusters of candidates. Within a cluster, the lists
   of all shingles of one set give its overlap with all others at once; sets that have been reached leave the
   lists.

Where small ends and large begins is chosen by cost: the number of subsets against the length of the lists.

Shingles of a hundredth of a task's documents or more (passages that many documents share) are known from the
first pass. They come last in the order, and aren't sent to one owner. Shingles travel as packed arrays, as
there are about as many as words in the corpus. A cluster of any size is compared in tiles of bounded size.

Words are what stands between white space, A-Z read as a-z; a text with fewer than five words is one shingle.
Null texts and texts without words have empty sets and no links. Shingles and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .columns import PART_BYTES
from .components import connected_components
from .words import SPACED, equal_runs, hashed_words, mix, runs_of_words, slices, text_buffers

SHINGLE = 5
#: Shingles that one owner counts, about; and the most that are compared in one tile.
OWNED = 3_000_000
TILE = 6_000_000
#: Entries of inverted lists that are read at a time.
LISTED = 500_000
#: Frequent shingles that every task knows.
MOST_FREQUENT = 200_000
#: Tables of two numbers a row are broadcast up to this length.
BROADCAST_ROWS = 1_000_000
#: Sets of more shingles than this never list subsets.
SMALLEST_LARGE = 16


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For parts of the texts: number of the first, distinct shingles of all texts, and n + 1 offsets of them."""
    data, offsets = text_buffers(texts)
    for a, b in slices(offsets):
        hashes, first = hashed_words(data, offsets[a : b + 1], SPACED)
        runs, sizes = runs_of_words(hashes, SHINGLE), np.diff(first)
        count = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
        text = np.repeat(np.arange(b - a), count)
        before = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(first[:-1] - before, count)
        found = np.append(runs, np.zeros(SHINGLE, np.uint64))[np.minimum(at, len(runs))]
        for short in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
            found[before[short]] = runs_of_words(hashes[first[short] : first[short + 1]], int(sizes[short]))[0]
        order = np.argsort(found)
        order = order[np.argsort(text[order], kind="stable")]
        found, text = found[order], text[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        yield a, found[new], np.searchsorted(text[new], np.arange(b - a + 1))


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set that doesn't depend on order."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each document, and shingles that are frequent in this task, without a document."""
    names = ["doc_id", "size", "set_id", "n"]
    for batch in batches:
        pa.default_memory_pool().release_unused()
        documents, most = len(batch), max(20, len(batch) // 100)
        kept: list[np.ndarray] = []
        for a, shingles, first in shingle_sets(batch.column("text")):
            ids = _set_ids(shingles, first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(a, len(ids)), pa.array(np.diff(first), pa.int64()),
                 pa.array(ids.view(np.int64)), pa.nulls(len(ids), pa.int64())], names)
            kept.append(shingles)
        if documents >= most and kept:
            every = np.concatenate(kept)
            kept.clear()
            every.sort()
            # A shingle with `most` copies has one at every `most`-th place or next to it.
            likely = np.unique(every[:: most])
            count = np.searchsorted(every, likely, side="right") - np.searchsorted(every, likely)
            likely, count = likely[count >= most], count[count >= most]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(likely), pa.int64()), pa.nulls(len(likely), pa.int64()),
                 pa.array(likely.view(np.int64)), pa.array(count, pa.int64())], names)


def _spread(frequent: Broadcast, owners: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct set's shingles, packed by owner. Frequent ones go to the owner of the set."""
    seen: set[int] = set()
    common = frequent.value
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for _, shingles, first in shingle_sets(batch.column("text")):
            ids, sizes = _set_ids(shingles, first), np.diff(first)
            fresh = np.zeros(len(ids), dtype=bool)
            for k, i in enumerate(ids.tolist()):
                if sizes[k] and i not in seen:
                    seen.add(i)
                    fresh[k] = True
            of = np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
            mine = fresh[of]
            shingles, of = shingles[mine], of[mine]
            usual = ~_is_in(shingles, common)
            owner = np.where(usual, (shingles & np.uint64(0xFFFFFFFF)) % np.uint64(owners), ids[of] % np.uint64(owners))
            order = np.argsort((owner * np.uint64(2) + usual).astype(np.int32 if owners < 1 << 30 else np.int64),
                               kind="stable")
            shingles, of, owner, usual = shingles[order], of[order], owner[order].astype(np.int64), usual[order]
            rows = []
            for a, b in zip(*equal_runs(owner * 2 + usual), strict=True):
                # A stable order has left each set's shingles together.
                used, counts = np.unique(of[a:b], return_counts=True)
                top = shingles[a:b] >> np.uint64(16)
                packed = shingles[a:b].tobytes() if not usual[a] else \
                    (top >> np.uint64(16)).astype(np.uint32).tobytes() + top.astype(np.uint16).tobytes()
                rows.append((int(owner[a]), bool(usual[a]), packed, ids[used].tobytes(),
                             sizes[used].astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True) if rows else [[]] * 6,
                (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                ["owner", "usual", "shingles", "sets", "sizes", "counts"])


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


_LOW = np.uint64((1 << 56) - 1)


def _numbered(tables: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sets of several lists, their sizes, and for each entry of the lists the number of its set."""
    sets, first, number = np.unique(np.concatenate(tables), return_index=True, return_inverse=True)
    return sets, np.concatenate(sizes)[first], number.astype(np.int32)


def _shared(owners: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one owner's shingles those of several sets, packed by the task that gathers the set.

    A shingle's new number begins with its frequency, so that numbers ascend from rare to frequent.
    """
    columns = ("usual", "shingles", "sets", "sizes", "counts")
    owned, numbers, tables, sizes, of, known = [], [], [], [], [], 0
    for batch in batches:
        for usual, packed, own, size, counts in zip(*(batch.column(c) for c in columns), strict=True):
            raw, counts = packed.as_buffer(), np.frombuffer(counts.as_buffer(), np.uint32)
            tables.append(np.frombuffer(own.as_buffer(), np.uint64))
            sizes.append(np.frombuffer(size.as_buffer(), np.uint32))
            place = np.repeat(np.arange(known, known + len(counts), dtype=np.int32), counts)
            known += len(counts)
            if usual.as_py():
                owned.append((np.frombuffer(raw, np.uint32, len(place)),
                              np.frombuffer(raw, np.uint16, len(place), 4 * len(place)), place))
            else:
                numbers.append(np.uint64(255 << 56) | mix(np.frombuffer(raw, np.uint64)) & _LOW)
                of.append(place)
    if not known:
        return
    sets, sizes, number_of = _numbered(tables, sizes)
    # Sets of one gatherer become neighbours.
    gatherer = (sets % np.uint64(owners)).astype(np.int64)
    order = np.argsort(gatherer, kind="stable")
    moved = np.empty(len(order), np.int32)
    moved[order] = np.arange(len(order), dtype=np.int32)
    sets, sizes, gatherer, number_of = sets[order], sizes[order], gatherer[order], moved[number_of]
    of = [number_of[place] for place in of]
    # Equal shingles have the same first two bits, so a quarter of them is compared at a time.
    for quarter in range(4 if owned else 0):
        mine = [high >> np.uint32(30) == quarter for high, _, _ in owned]
        shingles = np.concatenate([high[m].astype(np.uint64) << np.uint64(16) | low[m]
                                   for m, (high, low, _) in zip(mine, owned, strict=True)])
        own = np.concatenate([number_of[place[m]] for m, (_, _, place) in zip(mine, owned, strict=True)])
        if not len(own):
            continue
        order = np.argsort(shingles)
        shingles, own = shingles[order], own[order]
        begin, end = equal_runs(shingles)
        count = end - begin
        several = np.repeat(np.minimum.reduceat(own, begin) != np.maximum.reduceat(own, begin), count)
        frequency = np.repeat(np.minimum(count, 254), count)[several].astype(np.uint64)
        numbers.append(frequency << np.uint64(56) | mix(shingles[several]) & _LOW)
        of.append(own[several])
    del owned
    if not numbers:
        return
    numbers, own = np.concatenate(numbers), np.concatenate(of)
    numbers = numbers[np.argsort(own)]
    count = np.bincount(own, minlength=len(sets))
    ends = np.append(0, np.cumsum(count))
    for a, b in zip(*equal_runs(gatherer), strict=True):
        some = np.flatnonzero(count[a:b]) + a
        if len(some):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(gatherer[a])], pa.int32()), pa.array([numbers[ends[a] : ends[b]].tobytes()], pa.binary()),
                 pa.array([sets[some].tobytes()], pa.binary()),
                 pa.array([sizes[some].astype(np.uint32).tobytes()], pa.binary()),
                 pa.array([count[some].astype(np.uint32).tobytes()], pa.binary())],
                ["owner", "shingles", "sets", "sizes", "counts"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that can have a link, with their size and their shared shingles from rare to frequent."""
    columns = ("shingles", "sets", "sizes", "counts")
    numbers, tables, sizes, of, known = [], [], [], [], 0
    for batch in batches:
        for packed, own, size, counts in zip(*(batch.column(c) for c in columns), strict=True):
            counts = np.frombuffer(counts.as_buffer(), np.uint32)
            numbers.append(np.frombuffer(packed.as_buffer(), np.uint64))
            tables.append(np.frombuffer(own.as_buffer(), np.uint64))
            sizes.append(np.frombuffer(size.as_buffer(), np.uint32))
            of.append(np.repeat(np.arange(known, known + len(counts), dtype=np.int32), counts))
            known += len(counts)
    if not known:
        return
    sets, sizes, number_of = _numbered(tables, sizes)
    own = number_of[np.concatenate(of)]
    del of
    order = np.argsort(own)
    numbers = np.concatenate(numbers)[order]
    del order
    count = np.bincount(own, minlength=len(sets))
    ends, sizes = np.cumsum(count), sizes.astype(np.int64)
    likely = np.flatnonzero(5 * count >= 4 * sizes)
    for a, b in slices(np.append(0, np.cumsum(8 * count[likely])), PART_BYTES):
        rows = []
        for k in likely[a:b]:
            shared = np.unique(numbers[ends[k] - count[k] : ends[k]])
            if 5 * len(shared) >= 4 * sizes[k]:
                rows.append((int(sets[k].view(np.int64)), int(sizes[k]), shared.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.binary())], ["set_id", "size", "shingles"])


def _partner_overlaps(size: int) -> list[tuple[int, int]]:
    """Sizes that a partner may have, and how many shingles the two must share."""
    return [(other, -(-4 * (size + other) // 9)) for other in range(-(-4 * size // 5), 5 * size // 4 + 1)]


def subsets_listed(size: int, shared: int | None = None) -> int:
    return sum(comb(size if shared is None else shared, overlap) for _, overlap in _partner_overlaps(size))


def _keys(boundary: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What sets are found by: subsets of the size to share with a partner, or the first few shingles.

    `side` is 0 for shingles. A subset proves a link to sets that list it for this set's size: 1 if the partner
    is as large, 2 if it's larger and 3 if it's smaller.
    """
    for batch in batches:
        keys, sets, sides = [], [], []
        for set_id, size, raw in zip(*(batch.column(c) for c in ("set_id", "size", "shingles")), strict=True):
            size, shingles = size.as_py(), np.frombuffer(raw.as_buffer(), np.uint64)
            if size <= boundary:
                for other, overlap in _partner_overlaps(size):
                    if overlap > len(shingles) or other > boundary:
                        continue
                    chosen = np.array(list(combinations(range(len(shingles)), overlap)))
                    pair = np.uint64(min(size, other) << 32 | max(size, other))
                    found = mix(mix(shingles)[chosen].sum(axis=1, dtype=np.uint64) + pair)
                    keys.append(found)
                    sides.append(np.full(len(found), 1 if size == other else 2 if size < other else 3))
                    sets.append(np.full(len(found), set_id.as_py()))
            if 5 * size >= 4 * (boundary + 1):
                found = shingles[: len(shingles) - -(-4 * size // 5) + 1]
                keys.append(found)
                sides.append(np.zeros(len(found), np.int64))
                sets.append(np.full(len(found), set_id.as_py()))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.concatenate(sides), pa.int32()), pa.array(np.concatenate(sets))],
                                             ["key", "side", "set_id"])


def links_within(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect, found by scanning inverted lists."""
    of = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every)
    listed, every = of[order], every[order]
    begin, end = equal_runs(every)
    shingle = np.empty(len(every), np.int32)
    shingle[order] = np.repeat(np.arange(len(begin), dtype=np.int32), end - begin)
    begin = np.append(begin, len(every))
    del every, order, of
    ends = np.cumsum([len(s) for s in sets])
    reached, alive, links = np.zeros(len(sets), dtype=bool), len(sets), []
    for seed in np.argsort(sizes, kind="stable"):
        if reached[seed]:
            continue
        reached[seed] = True
        waiting = [seed]
        while waiting:
            own = waiting.pop()
            mine = shingle[ends[own] - len(sets[own]) : ends[own]]
            common = np.zeros(len(sets), np.int64)
            # The lists can be as long as the whole tile together, so they are read in parts.
            lengths = np.append(0, np.cumsum(begin[mine + 1] - begin[mine]))
            for a, b in slices(lengths, LISTED):
                start, count = begin[mine[a:b]], np.diff(lengths[a : b + 1])
                at = np.arange(lengths[b] - lengths[a]) + np.repeat(start - lengths[a:b] + lengths[a], count)
                common += np.bincount(listed[at], minlength=len(sets))
            near = np.flatnonzero((common > 0) & ~reached)
            near = near[9 * common[near] >= 4 * (sizes[near] + sizes[own])]
            reached[near] = True
            waiting += near.tolist()
            links += [(int(ids[own]), int(ids[k])) for k in near]
            left = int((~reached).sum())
            if left < alive // 2:
                keep = ~reached[listed]
                begin = np.append(0, np.cumsum(keep))[begin]
                listed, alive = listed[keep], left
            if not left:
                return links
    return links


def _tile_links(tile: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
    links = links_within(tile.column("set_id").to_numpy(), tile.column("size").to_numpy(), sets)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _stars(rows: DataFrame, key: str) -> DataFrame:
    """Pairs (a, b) of each set with the first set of the same key."""
    first = F.min("set_id").over(Window.partitionBy(key))
    return rows.select("set_id", first.alias("a")).where("set_id != a").select("a", F.col("set_id").alias("b")).distinct()


def _boundary(candidates: DataFrame) -> int:
    """Largest size for which listing subsets costs less than scanning inverted lists."""
    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, subsets, scans = [], [], []
            for size, raw in zip(batch.column("size"), batch.column("shingles"), strict=True):
                shingles = np.frombuffer(raw.as_buffer(), np.uint64)
                sizes.append(size.as_py())
                subsets.append(subsets_listed(size.as_py(), len(shingles)))
                scans.append(int((shingles >> np.uint64(56)).sum()) + len(shingles))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (sizes, subsets, scans)],
                                             ["size", "subsets", "scans"])

    small = candidates.where(F.col("size") <= SMALLEST_LARGE)
    rows = small.mapInArrow(costs, "size long, subsets long, scans long").groupBy("size") \
        .agg(F.sum("subsets"), F.sum("scans")).collect()
    saved, best, boundary = 0, 0, 0
    for size, subsets, scans in sorted(rows):
        saved += scans - subsets
        if saved > best:
            best, boundary = saved, size
    return boundary


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def linked_sets(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """Links (a, b) between sets (set_id, size, shingles) that connect each group of similar sets."""
    keys = _stored(spark, candidates.mapInArrow(partial(_keys, _boundary(candidates)),
                                                "key long, side int, set_id long"), "set-keys")
    same = Window.partitionBy("key")
    smaller, larger = (F.min(F.when(F.col("side") != k, F.col("set_id"))).over(same) for k in (3, 2))
    proven = (keys.where("side > 0").select("set_id", F.when(F.col("side") == 2, larger).otherwise(smaller).alias("a"))
              .where("set_id != a").select("a", F.col("set_id").alias("b")).distinct())
    clusters = connected_components(spark, _stars(keys.where("side = 0"), "key"))
    clusters = _stored(spark, clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "clusters")
    # The sets' shingles then needn't move before they go to their tiles.
    placed = candidates.join(F.broadcast(clusters) if clusters.count() <= BROADCAST_ROWS else clusters, "set_id")
    large = (placed.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * TILE)).cast("int")
                                           .alias("blocks")))
    # A cluster beyond one tile is cut into blocks, and each two blocks meet in a tile.
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    tiles = placed.join(large, "cluster").withColumn("meet", F.explode(meets))
    compared = (tiles.select("cluster", "meet", "set_id", "size", "shingles").groupBy("cluster", "meet")
                .applyInArrow(_tile_links, "a long, b long"))
    return proven.union(compared)


def find_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id of its group."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = _stored(spark, texts.mapInArrow(_members, "doc_id long, size long, set_id long, n long"), "shingle-sets")
    members = found.where("n is null").select("doc_id", "size", "set_id")
    frequent = found.where("n is not null").groupBy("set_id").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "set_id").limit(MOST_FREQUENT).collect()
    frequent = spark.sparkContext.broadcast(np.sort(np.array([r.set_id for r in frequent], np.int64).view(np.uint64)))
    owners = (members.agg(F.sum("size")).first()[0] or 0) // OWNED + 1
    spread = (texts.select("text").mapInArrow(
        partial(_spread, frequent, owners),
        "owner int, usual boolean, shingles binary, sets binary, sizes binary, counts binary")
        .repartitionById(owners, F.col("owner")))
    shared = spread.mapInArrow(partial(_shared, owners), "owner int, shingles binary, sets binary, sizes binary, counts binary")
    candidates = _stored(spark, shared.repartitionById(owners, F.col("owner")).mapInArrow(
        _candidates, "set_id long, size long, shingles binary"), "similar-sets")
    groups = connected_components(spark, linked_sets(spark, candidates)).withColumnRenamed("node", "set_id")
    grouped = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    least = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "group", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of each group, with all their columns.

    Rows without an id stay.
    """
    copies = find_near_copies(spark, docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    copies = _stored(spark, copies.distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    # Whole rows then needn't be shuffled.
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies
    return rows.join(copies, F.col("_id") == F.col("_copy"), "left_anti").select("_row.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all `documents`."""
    return find_near_copies(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
