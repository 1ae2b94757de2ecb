"""Group near copies by their MinHash signatures: an inverted join of coordinates, confirmed on whole sets.

A document's set holds its distinct runs of five words, its signature the least value of the set under each of 32
hash functions. Two sets agree in about as large a share of coordinates as their similarity, so linked sets (85 of
100 of their union in common) agree in at least `MATCHES` of 32, but for six in ten million.

1. Documents with equal sets count as one.
2. Every set is posted under each of its coordinate-value pairs. Pairs of a single set can't collide. A partner must
   share `MATCHES` pairs, so one of the rarest few: only this prefix is posted for the join, and sets with too few
   shared pairs have none.
3. Sets that meet under a pair form clusters. Large clusters are divided into parts of bounded size, each with the
   cluster's first set. Within a part, coordinates are compared, and pairs of sets with enough matches are confirmed
   on the whole sets, the best match first. Sets that are connected already are skipped.
4. Sets of a large cluster that aren't in its main group are then compared with all of the cluster, part by part.

So a large group of near copies takes work in proportion to its size, and no pair goes unseen that could connect
two groups. Words are what stands between white space, A-Z read as a-z; a text with fewer than five words is one
run. Null texts and texts without words have empty sets and no links. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .columns import from_texts
from .components import connected_components
from .words import SPACED, equal_runs, hashed_words, mix, runs_of_words, text_buffers

RUN = 5
COORDINATES = 32
MATCHES = 16
#: Shingles of the sets that are compared at once.
PART_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct hashes of the runs of words of each text, ascending."""
    words, first = hashed_words(*text_buffers(texts), SPACED)
    runs, sets = runs_of_words(words, RUN), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        short = 0 < b - a < RUN
        sets.append(runs_of_words(words[a:b], b - a) if short else np.unique(runs[a : max(a, b - RUN + 1)]))
    return sets


def signatures_of(sets: list[np.ndarray]) -> np.ndarray:
    """For each of the sets, none of which is empty, the least value under each hash function."""
    least = np.empty((len(sets), COORDINATES), np.uint32)
    if sets:
        shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        for k, seed in enumerate(_SEEDS):
            least[:, k] = np.minimum.reduceat(shingles * seed >> np.uint64(32), starts)
    return least


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signed():
    def signed(texts: pa.Array):
        sets = shingle_sets(texts)
        full = [s for s in sets if len(s)]
        values = signatures_of(full).view(np.int32).ravel()
        ends = COORDINATES * np.cumsum([0, *(len(s) > 0 for s in sets)])
        return (pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)))

    return signed


def _whole():
    def whole(texts: pa.Array):
        sets = shingle_sets(texts)
        return pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())

    return whole


def links_within(sets: list[np.ndarray], percent: int, wanted: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect all sets which links connect.

    With `wanted`, only pairs with one of these sets (True) are compared.
    """
    signatures = signatures_of(sets)
    size = np.array([len(s) for s in sets])
    group, found = np.arange(len(sets)), []
    for i in range(len(sets)) if wanted is None else np.flatnonzero(wanted):
        others = np.flatnonzero(group != group[i])
        if wanted is None:
            others = others[others > i]
        # Sizes alone rule out many.
        small, large = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        others = others[100 * small >= percent * large]
        matches = (signatures[others] == signatures[i]).sum(axis=1)
        others = others[matches >= MATCHES][np.argsort(-matches[matches >= MATCHES], kind="stable")]
        several = 1
        while len(others):
            some, others = others[:several], others[several:]
            several *= 2
            joined = np.concatenate([sets[j] for j in some])
            place = np.minimum(np.searchsorted(sets[i], joined), size[i] - 1)
            common = np.add.reduceat((sets[i][place] == joined).astype(np.int64), np.cumsum(size[some]) - size[some])
            for j in some[100 * common >= percent * (size[some] + size[i] - common)]:
                if group[j] != group[i]:
                    found.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
            others = others[group[others] != group[i]]
    return found


def _linked(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each part; the rows of a part follow each other."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["set_id"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        wanted = rows["loose"].to_numpy()
        pairs = links_within(sets, percent, None if wanted.all() else wanted)
        return pa.RecordBatch.from_arrays([pa.array(ids[[p[k] for p in pairs]].astype(np.int64)) for k in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        for a, b in zip(*equal_runs(part), strict=True):
            if held and held[0].column("part")[0].as_py() != part[a]:
                yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield links(pa.Table.from_batches(held))


def _links(parts: DataFrame, percent: int) -> DataFrame:
    """Links within the parts of `parts` (part, loose, set_id, shingles)."""
    return parts.repartition("part").sortWithinPartitions("part") \
        .mapInArrow(lambda batches: _linked(percent, batches), "a long, b long")


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def clusters(spark: SparkSession, signatures: DataFrame) -> DataFrame:
    """Sets that meet, directly or through others, under one of their rarest shared coordinates: node, component."""
    posted = signatures.select("set_id", F.posexplode("signature").alias("k", "value")) \
        .select("set_id", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(shared, "pair").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    prefix = shared.where(F.size("pairs") >= MATCHES) \
        .select("set_id", F.explode(F.expr(f"slice(pairs, 1, size(pairs) - {MATCHES - 1})")).alias("at")) \
        .select("set_id", "at.pair")
    prefix = _stored(spark, prefix, "postings")
    first = prefix.groupBy("pair").agg(F.min("set_id").alias("a"))
    return connected_components(spark, prefix.join(first, "pair").select("a", F.col("set_id").alias("b")))


def group_near_copies(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """For each document the size of its set and the smallest doc_id that links lead to.

    Columns doc_id, n_shingles, component_id and kept, which is true for that document itself.
    """
    docs = docs.select("doc_id", "text")
    signed = _stored(spark, from_texts(docs, ["doc_id"], "n long, set_id long, signature array<int>", _signed)
                     .select("row.doc_id", "found.*"), "signatures")
    distinct = signed.where("n > 0").groupBy("set_id", "n", "signature").agg(F.min("doc_id").alias("doc_id"))
    near = clusters(spark, distinct.select("set_id", "signature")).withColumnRenamed("node", "set_id")

    # Whole sets of the documents in clusters, one for each distinct set.
    members = distinct.select("set_id", "doc_id", "n").join(near, "set_id")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts"), F.min("set_id").alias("first"))
    members = members.join(sizes, "component")
    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi")
    whole = from_texts(texts, [], "set_id long, shingles binary", _whole).select("found.*").dropDuplicates(["set_id"])
    whole = _stored(spark, members.select("component", "parts", "first", "set_id").join(whole, "set_id"), "sets")

    part = F.pmod(F.xxhash64("set_id"), "parts")
    # The first set of a cluster goes to all of its parts.
    in_parts = F.explode(F.when(F.col("set_id") == F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                         .otherwise(F.array(part)))
    links = _links(whole.select("component", "set_id", "shingles", in_parts.alias("k"))
                   .select(F.xxhash64("component", "k").alias("part"), F.lit(True).alias("loose"), "set_id", "shingles"), percent)
    links = _stored(spark, links, "links")
    large = whole.where("parts > 1")
    if not large.isEmpty():
        links = links.union(_stored(spark, _links(_across(spark, large, links), percent), "links"))

    found = connected_components(spark, links).withColumnRenamed("node", "set_id")
    of_set = signed.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least")).join(found, "set_id", "left")
    of_set = of_set.withColumn("component", F.coalesce("component", "set_id"))
    least = of_set.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = of_set.join(least, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _across(spark: SparkSession, large: DataFrame, links: DataFrame) -> DataFrame:
    """Parts in which the sets outside a large cluster's main group meet all of the cluster."""
    found = connected_components(spark, links).select(F.col("node").alias("set_id"), F.col("component").alias("own"))
    large = large.join(found, "set_id", "left").withColumn("own", F.coalesce("own", "set_id"))
    groups = large.groupBy("component", "own").agg(F.count("*").alias("sets"), F.sum(F.length("shingles")).alias("bytes"))
    main = groups.groupBy("component").agg(F.max(F.struct("sets", "own")).alias("main"), F.sum("bytes").alias("bytes"))
    main = groups.join(main.select("component", "main", F.col("bytes").alias("all")), "component") \
        .where("own != main.own").groupBy("component", "main.own", "all").agg(F.sum("bytes").alias("bytes")) \
        .select("component", F.col("own").alias("main"), F.ceil(F.col("bytes") / (8 * PART_SHINGLES)).alias("rows"))
    large = large.join(main, "component")
    loose = F.col("own") != F.col("main")
    row, column = F.pmod(F.xxhash64("set_id", F.lit("row")), "rows"), F.pmod(F.xxhash64("set_id"), "parts")
    # Loose sets of a row of parts go to all its columns, and every set of a column to all its rows.
    to_columns = large.where(loose).withColumn("i", row).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    to_rows = large.withColumn("j", column).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))) \
        .where(~loose | (row != F.col("i")))
    return to_columns.withColumn("loose", F.lit(True)).unionByName(to_rows.withColumn("loose", F.lit(False))) \
        .select(F.xxhash64("component", "i", "j").alias("part"), "loose", "set_id", "shingles")


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among all `documents`."""
    return group_near_copies(spark, spark.read.parquet(f"{folder}/documents.parquet"))
