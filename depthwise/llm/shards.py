"""Pack documents into a fixed number of shards of nearly equal size, keeping equal texts together.

Best-fit decreasing: items sorted by size go, largest first, into the shard with the tightest remaining
room that still holds them; the room left is kept in a balanced search tree. The capacity is the smallest
with which everything fits, so the shards come out nearly equal.

The packing itself handles a bounded number of items, however large the input: a group of equal texts that
is larger than a bundle is an item of its own, and all smaller groups are gathered into bundles by the hash
of their text. Only a group that is larger than a whole shard is divided, since no packing could hold it and
keep the shards equal: it fills whole shards, and what is left of it stays together. Every other group stays in
one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that a shard needs for a document besides its text.
OVERHEAD = 16
BUNDLES_PER_SHARD = 128


class Rooms:
    """Remaining room of the open shards: a search tree balanced by random priorities."""

    def __init__(self) -> None:
        self._root = None
        self._seed = 1

    def add(self, room: int, shard: int) -> None:
        self._seed = self._seed * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        low, high = self._split(self._root, (room, shard))
        self._root = self._join(self._join(low, [(room, shard), self._seed >> 32, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest room of at least `size`, with its shard."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._join(low, rest)
        return first[0]

    def _split(self, node, key):
        """Nodes below `key`, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] >= high[1]:
            return [low[0], low[1], low[2], self._join(low[3], high)]
        return [high[0], high[1], self._join(low, high[2]), high[3]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Shard of each item. No shard exceeds `capacity`; a larger item is an error."""
    rooms, shards, out = Rooms(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"an item of {sizes[i]} bytes exceeds the capacity of {capacity}")
        found = rooms.take_tightest(sizes[i])
        if found is None:
            found, shards = (capacity, shards), shards + 1
        out[i] = found[1]
        rooms.add(found[0] - sizes[i], found[1])
    return out


def pack_into(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each item with the smallest capacity found that needs no more than `shards`.

    What the capacity has too much adds up in the last shard, so the more shards, the closer it is looked for.
    """
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    packed, step = best_fit_decreasing(sizes, low), max(1, low // 1000)
    if max(packed) < shards:
        return packed
    high = low
    while max(packed) >= shards:
        low, high = high, high + step
        packed = best_fit_decreasing(sizes, high)
    while high - low > max(1, low // (200 * shards)):
        middle = (low + high) // 2
        closer = best_fit_decreasing(sizes, middle)
        if max(closer) < shards:
            packed, high = closer, middle
        else:
            low = middle
    return packed


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 40) -> DataFrame:
    """For each document: doc_id, size, text_crc32, shard, slot.

    Size is the UTF-8 length of the text (null: 0) plus 16. Slots number the rows of a shard from 0 without
    gaps. An empty table gives no rows; repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = shards * BUNDLES_PER_SHARD
    bundle = total // bundles + 1
    # Each of these groups has more than a `bundles`-th of all bytes, so there are fewer of them than bundles.
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") >= bundle).collect()
    first, own = bundles, []
    for group, size in groups:
        parts = -(-size // bundle)
        own.append((group, first, parts))
        first += parts
    own_items = F.broadcast(spark.createDataFrame(own, "group long, first int, parts int"))
    items = rows.join(own_items, "group", "left").select(
        "doc_id", "size", "text_crc32",
        F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("parts")),
                   F.pmod(F.col("group"), F.lit(bundles))).cast("int").alias("item"))
    counted = sorted(items.groupBy("item").agg(F.sum("size"), F.count(F.lit(1))).collect())
    sizes = {item: size for item, size, _ in counted}
    unit_of = {item: item for item in sizes}
    units = {item: size for item, size in sizes.items() if item < bundles}
    for _, begin, parts in own:
        unit = None
        for item in range(begin, begin + parts):
            if item in sizes:
                if unit is None or units[unit] + sizes[item] > total // shards:
                    unit = item
                unit_of[item] = unit
                units[unit] = units.get(unit, 0) + sizes[item]
    packed = dict(zip(units, pack_into(list(units.values()), shards), strict=True))
    filled: dict[int, int] = {}
    placed = []
    for item, _, count in counted:
        shard = packed[unit_of[item]]
        placed.append((item, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + count
    places = F.broadcast(spark.createDataFrame(placed, "item int, shard int, first_slot long"))
    within = Window.partitionBy("item").orderBy("doc_id", "text_crc32")
    return (items.withColumn("_row", F.row_number().over(within) - 1).join(places, "item")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("_row")).alias("slot")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` in 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
