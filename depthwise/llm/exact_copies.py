"""Exact copies of texts, found through an extendible hash index kept as files in the shared folder.

The index has one entry for each distinct text: its 64-bit key, its SHA-256, the id of the document that
stays and the number of copies. Entries lie in bucket files by the leading bits of the key. A directory
says which bucket holds which leading bits: it starts with one bucket, and a bucket with more entries than
`capacity` is split in two, which doubles the directory when the bucket was as deep as the directory. Each
bucket file is written by one task that owns its range of keys; entries with equal keys stand next to each
other there (the chain). Texts count as equal only if their bytes are: the grouping that makes the entries
compares whole texts, not keys.

Null texts count as empty. Of equal texts the row with the largest `doc_id` stays; a null id loses to any
other. An empty table gives an empty index and an empty report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: The directory never tells apart more leading bits than this, so that it stays small on the driver.
MAX_DEPTH = 20
CAPACITY = 16_384


@dataclass(frozen=True)
class Directory:
    """Buckets as (leading bits, depth); each key belongs to exactly one of them."""

    depth: int
    buckets: list[tuple[int, int]]

    def rows(self) -> list[tuple[int, int]]:
        """For each value of the first `depth` bits, the number of its bucket."""
        out = []
        for number, (prefix, depth) in enumerate(self.buckets):
            spread = self.depth - depth
            out += [(slot, number) for slot in range(prefix << spread, (prefix + 1) << spread)]
        return out


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> Directory:
    """Split overfull buckets until each holds `capacity` entries or is `max_depth` bits deep.

    `counts` has the entries for each value of the first `max_depth` bits.
    """
    done, depth = [], 0
    open_buckets = [(0, 0, sorted(counts.items()))]
    while open_buckets:
        prefix, bits, entries = open_buckets.pop()
        if sum(n for _, n in entries) <= capacity or bits == max_depth:
            done.append((prefix, bits))
            depth = max(depth, bits)
            continue
        low = [e for e in entries if not e[0] >> (max_depth - bits - 1) & 1]
        high = [e for e in entries if e[0] >> (max_depth - bits - 1) & 1]
        open_buckets += [(prefix << 1, bits + 1, low), (prefix << 1 | 1, bits + 1, high)]
    return Directory(depth, sorted(done, key=lambda b: b[0] << (max_depth - b[1])))


def _leading_bits(key: str, bits: int):
    return F.shiftrightunsigned(F.col(key), 64 - bits).cast("int") if bits else F.lit(0)


def _keyed(docs: DataFrame, *more) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id"), text.alias("text"), F.xxhash64(text).alias("key"), *more)


def build_index(spark: SparkSession, docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Write the index of `docs` (columns doc_id, text) to the new folder `path` and return its entries.

    Entries: bucket, key, text_sha256, keep_id, group_size. Copies are added up within each task before
    texts are shuffled, so a text that a third of all rows share arrives once from each task.
    """
    entries = (_keyed(docs).groupBy("key", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries.write.parquet(os.path.join(path, "entries"))
    entries = spark.read.parquet(os.path.join(path, "entries"))
    counts = {r[0]: r[1] for r in entries.groupBy(_leading_bits("key", MAX_DEPTH)).count().collect()} \
        if entries.count() > capacity else {}
    directory = split_buckets(counts, capacity)
    slots = spark.createDataFrame(directory.rows(), "slot int, bucket int")
    (entries.withColumn("slot", _leading_bits("key", directory.depth))
     .join(F.broadcast(slots), "slot").drop("slot")
     .repartitionById(len(directory.buckets), F.col("bucket")).sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(os.path.join(path, "buckets")))
    return spark.read.schema("key long, text_sha256 string, keep_id long, group_size long, bucket int") \
        .parquet(os.path.join(path, "buckets"))


def find_copies(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """For each document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows repeated with the same id and text are copies of each other and get equal report rows.
    """
    index = build_index(spark, docs, work_dir(spark, "text-index"), capacity)
    rows = _keyed(docs).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    return (rows.join(index.drop("bucket"), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of `docs`, whatever their columns, with one row for each distinct text."""
    index = build_index(spark, docs, work_dir(spark, "text-index"), capacity)
    kept = index.select(F.col("keep_id").alias("_keep_id"), F.col("key").alias("_keep_key"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"))
    return (rows.join(kept, F.col("_id").eqNullSafe(F.col("_keep_id")) & (F.col("_key") == F.col("_keep_key")))
            .dropDuplicates(["_key", "_id"]).select("_row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of `documents` are copies of each other, and which one of each group stays."""
    return find_copies(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
