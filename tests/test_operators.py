"""Operators on small hand-made rows, and against brute-force versions on random rows."""

import random

import pytest
from pyspark.sql import functions as F

from depthwise.functions.attributes import extract_attribute
from depthwise.functions.cigar import aligned_stretches
from depthwise.functions.contigs import normalize_contig
from depthwise.operators.coverage import coverage_bases, coverage_windows, high_blocks, low_blocks
from depthwise.operators.overlap import overlap_join
from depthwise.operators.reads import distinct_reads, interval_events, usable_reads
from depthwise.operators.regions import common_regions, recurrent_regions
from depthwise.operators.scan import depth_blocks, merge_adjacent, merge_overlapping
from depthwise.operators.summaries import entirely_covered
from depthwise.sinks.files import sorted_regions
from depthwise.sources.annotation import baits
from depthwise.sources.tables import Tables

from .helpers import RowTables, read

IV = "contigName string, start int, end int"


def intervals(spark, rows, schema=IV):
    return spark.createDataFrame(rows, schema)


def bounds(df):
    return sorted((r.start, r.end) for r in df.collect())


# ------------------------------------------------------------ merging

def test_adjacent_intervals_merge(spark):
    df = intervals(spark, [("chr1", 1, 10), ("chr1", 11, 20), ("chr1", 22, 30)])
    assert bounds(merge_adjacent(df, ["contigName"])) == [(1, 20), (22, 30)]


def test_overlap_alone_does_not_merge(spark):
    df = intervals(spark, [("chr1", 1, 10), ("chr1", 5, 20), ("chr1", 21, 25)])
    assert bounds(merge_adjacent(df, ["contigName"])) == [(1, 10), (5, 25)]


def test_repeated_rows_stay_separate(spark):
    df = intervals(spark, [("chr1", 1, 10), ("chr1", 1, 10), ("chr1", 11, 20), ("chr1", 0, 0)])
    assert bounds(merge_adjacent(df, ["contigName"])) == [(0, 10), (1, 20)]


def test_contigs_merge_separately(spark):
    df = intervals(spark, [("chr1", 1, 10), ("chr2", 11, 20)])
    assert sorted((r.contigName, r.start, r.end) for r in merge_adjacent(df, ["contigName"]).collect()) == \
        [("chr1", 1, 10), ("chr2", 11, 20)]


def sequential_merge(rows):
    """The merge written as a plain loop over sorted rows."""
    out = {}
    for key in sorted({r[0] for r in rows}):
        cur = None
        for s, e in sorted((r[1], r[2]) for r in rows if r[0] == key):
            if cur is not None and cur[1] + 1 == s:
                cur = (cur[0], e)
            else:
                if cur is not None:
                    out.setdefault(key, []).append(cur)
                cur = (s, e)
        out.setdefault(key, []).append(cur)
    return sorted((k, s, e) for k, v in out.items() for s, e in v)


def random_intervals(seed, n=300, span=2000, max_len=60, contigs=("chr1", "chr2")):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        s = rnd.randint(-5, span)
        rows.append((rnd.choice(contigs), s, s + rnd.randint(0, max_len)))
    # touching chains and exact repeats
    for _ in range(n // 5):
        c, s, e = rnd.choice(rows)
        rows.append((c, e + 1, e + 1 + rnd.randint(0, max_len)))
        rows.append((c, s, e))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [7, 64, 1 << 16])
def test_merge_adjacent_equals_sequential_fold(spark, seed, width):
    rows = random_intervals(seed)
    df = intervals(spark, rows).repartition(5)
    got = sorted(tuple(r) for r in merge_adjacent(df, ["contigName"], bin_width=width).collect())
    assert got == sequential_merge(rows)


def test_merge_adjacent_is_idempotent_on_its_output(spark):
    rows = random_intervals(9)
    once = merge_adjacent(intervals(spark, rows), ["contigName"], bin_width=32)
    twice = merge_adjacent(once, ["contigName"], bin_width=32)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("width", [5, 1 << 16])
def test_merge_overlapping_equals_position_union(spark, width):
    rows = random_intervals(4)
    got = sorted(tuple(r) for r in merge_overlapping(intervals(spark, rows), ["contigName"],
                                                       bin_width=width).collect())
    want = []
    for key in ("chr1", "chr2"):
        covered = sorted({p for c, s, e in rows if c == key for p in range(s, e + 1)})
        run = None
        for p in covered:
            if run and run[1] + 1 == p:
                run = (run[0], p)
            else:
                if run:
                    want.append((key, *run))
                run = (p, p)
        if run:
            want.append((key, *run))
    assert got == sorted(want)


# ------------------------------------------------------------ depth

def brute_depth(rows):
    depth = {}
    for c, s, e in rows:
        for p in range(s, e + 1):
            depth[(c, p)] = depth.get((c, p), 0) + 1
    return depth


@pytest.mark.parametrize("width", [3, 50, 1 << 16])
def test_depth_blocks_equal_per_position_counts(spark, width):
    rows = random_intervals(11, n=200)
    ev = interval_events(intervals(spark, rows), ["contigName"])
    blocks = depth_blocks(ev, ["contigName"], bin_width=width).collect()
    depth = brute_depth(rows)
    seen = {}
    for b in blocks:
        for p in range(b.start, b.end + 1):
            assert depth.get((b.contigName, p), 0) == b.coverage
            seen[(b.contigName, p)] = True
    # every covered position is inside some block
    assert set(depth) <= set(seen)


def test_blocks_do_not_depend_on_partitioning(spark):
    rows = random_intervals(12)
    results = []
    for n in (1, 7, 50):
        ev = interval_events(intervals(spark, rows).repartition(n), ["contigName"])
        results.append(sorted(depth_blocks(ev, ["contigName"], bin_width=16).collect()))
    assert results[0] == results[1] == results[2]


def test_reads_and_depth_changes_use_all_partitions(spark):
    """Partitions that are small as compressed bytes are not joined: what a task holds would grow with them."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reads = spark.range(100).selectExpr("id % 50 as read_id", "'a' as sample_id")
    assert distinct_reads(reads, "sample_id").rdd.getNumPartitions() == partitions
    assert distinct_reads(reads, "sample_id").count() == 50
    ev = interval_events(intervals(spark, random_intervals(8)), ["contigName"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        assert depth_blocks(ev, ["contigName"], bin_width=16).rdd.getNumPartitions() == partitions
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bases_of_a_run_longer_than_an_array(spark):
    """A gap between reads may be longer than one array can be."""
    run = spark.createDataFrame([("a", "chr1", 1, 2**31 - 2, 0)], "sample_id string, " + IV + ", coverage long")
    assert coverage_bases(run).limit(3).count() == 3
    runs = spark.createDataFrame([("a", "chr1", 5, 17, 0), ("a", "chr1", 18, 18, 2)],
                                 "sample_id string, " + IV + ", coverage long")
    assert sorted((r.pos, r.coverage) for r in coverage_bases(runs, piece=4).collect()) == \
        [(p, 0) for p in range(5, 18)] + [(18, 2)]


def test_strict_thresholds(spark):
    b = spark.createDataFrame([("s", "chr1", 1, 5, 10), ("s", "chr1", 6, 9, 9), ("s", "chr1", 10, 12, 11)],
                              "sample_id string, contigName string, start int, end int, coverage long")
    assert [r.coverage for r in low_blocks(b, 10).collect()] == [9]
    assert [r.coverage for r in high_blocks(b, 10).collect()] == [11]


def test_windows_weigh_positions(spark):
    b = spark.createDataFrame([("s", "chr1", 498, 501, 2), ("s", "chr1", 502, 503, 4)],
                              "sample_id string, contigName string, start int, end int, coverage long")
    got = sorted((r.start, r.end, r.mean) for r in coverage_windows(b, 500).collect())
    assert got == [(0, 499, 2.0), (500, 999, (2 * 2 + 2 * 4) / 4)]


# ------------------------------------------------------------ overlap join

def brute_pairs(left, right, min_overlap=1, gap=0):
    out = []
    for lc, ls, le in left:
        for rc, rs, re_ in right:
            if lc != rc or not (ls <= re_ + gap and rs - gap <= le):
                continue
            if gap == 0 and min(le, re_) - max(ls, rs) + 1 < min_overlap:
                continue
            out.append((lc, ls, le, rs, re_))
    return sorted(out)


@pytest.mark.parametrize("width", [4, 100, 1 << 14])
@pytest.mark.parametrize("min_overlap,gap", [(1, 0), (10, 0), (1, 25)])
def test_overlap_join_equals_all_pairs(spark, width, min_overlap, gap):
    left = random_intervals(21, n=120, max_len=200)
    right = random_intervals(22, n=120, max_len=40)
    lf = intervals(spark, left)
    rf = intervals(spark, right)
    got = overlap_join(lf, rf, min_overlap=min_overlap, max_gap=gap, intersection=False,
                       left_bounds=("ls", "le"), right_bounds=("rs", "re"), bin_width=width)
    rows = sorted((r.contigName, r.ls, r.le, r.rs, r.re) for r in got.collect())
    assert rows == brute_pairs(left, right, min_overlap, gap)


def test_touching_ends_overlap_with_length_zero(spark):
    a = intervals(spark, [("chr1", 1, 10)])
    b = intervals(spark, [("chr1", 10, 20), ("chr1", 11, 20), ("chr2", 1, 20)])
    got = overlap_join(a, b).collect()
    assert [(r.start, r.end) for r in got] == [(10, 10)]


# ------------------------------------------------------------ region sets

def test_common_regions_do_not_depend_on_sample_order(spark):
    rows = [("a", "chr1", 1, 10), ("a", "chr1", 20, 30), ("b", "chr1", 5, 25), ("c", "chr1", 1, 40)]
    schema = "sample_id string, contigName string, start int, end int"
    one = common_regions(spark.createDataFrame(rows, schema), 3).collect()
    two = common_regions(spark.createDataFrame(list(reversed(rows)), schema), 3).collect()
    assert sorted((r.start, r.end) for r in one) == sorted((r.start, r.end) for r in two) == [(5, 10), (20, 25)]
    rec = recurrent_regions(spark.createDataFrame(rows, schema), 2).collect()
    assert sorted((r.start, r.end, r.n_samples) for r in rec) == \
        [(1, 4, 2), (5, 10, 3), (11, 19, 2), (20, 25, 3), (26, 30, 2)]


# ------------------------------------------------------------ column functions

def test_contig_prefix_rule(spark):
    df = spark.createDataFrame([("1",), ("chr1",), ("Chr1",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_contig("c")).collect()] == ["chr1", "chr1", "chrChr1", None]


def test_attribute_extraction(spark):
    df = spark.createDataFrame([
        ('gene_id "E1"; parent_gene_id "E9";',),
        ('gene_id "G1"; transcript_id "T1";',),
        ('gene_id "G2";\ntag "x"; legacy_gene_id "L2";',),
    ], "a string")
    got = [tuple(r) for r in df.select(extract_attribute("a", "gene_id"), extract_attribute("a", "exon_id")).collect()]
    assert got == [("E9", ""), ("G1", ""), ("L2", "")]


@pytest.mark.parametrize("pos,cigar,expected", [
    (1, "5M3D5M", [(1, 5), (9, 13)]),
    (100, "5S10M", [(100, 109)]),
    (10, "3M2I4M", [(10, 16)]),
    (10, "3M100N2M1S", [(10, 12), (113, 114)]),
    (10, "2=1X2M", [(10, 14)]),
    (10, "4M0D4M", [(10, 17)]),
    (10, "10S", []),
    (5, "7H3M5P2M", [(5, 9)]),
    (5, "0M", []),
    (5, "3H10=2S", [(5, 14)]),
    (5, "4S6X", [(5, 10)]),
    (5, "3M", [(5, 7)]),
])
def test_cigar_walk(spark, pos, cigar, expected):
    df = spark.createDataFrame([(pos, cigar)], "pos int, cigar string")
    got = df.select(aligned_stretches("pos", "cigar").alias("b")).first().b
    assert [(x.start, x.end) for x in got] == expected


def test_attribute_extraction_exact_key(spark):
    df = spark.createDataFrame([
        ('gene_id "G1"; legacy_gene_id "L1";',),
        ('transcript_id "T1";  gene_id "G2";',),
        ('legacy_gene_id "L3";',),
    ], "a string")
    got = [r[0] for r in df.select(extract_attribute("a", "gene_id", exact_key=True)).collect()]
    assert got == ["G1", "G2", ""]


# ------------------------------------------------------------ options

def test_closed_lengths_count_touching_pieces_whole(spark):
    frags = spark.createDataFrame(
        [("E1", "chr1", "+", 1, 5, 1, 10), ("E1", "chr1", "+", 6, 10, 1, 10),
         ("E2", "chr1", "+", 20, 30, 20, 30)],
        "exonId string, contigName string, strand string, start int, end int, exonStart int, exonEnd int")
    keys = ["exonId", "contigName", "strand"]
    half_open = entirely_covered(frags, keys)
    closed = entirely_covered(frags, keys, closed=True)
    assert [r.exonId for r in half_open.collect()] == ["E2"]
    assert sorted((r.exonId, r.intervalLength, r.coverageLength) for r in closed.collect()) == \
        [("E1", 10, 10), ("E2", 11, 11)]


def test_bed_bounds_as_given_or_zero_based(spark):
    targets = spark.createDataFrame(
        [(1, "track", None, None), (2, "7", 0, 10), (3, "chr7", 0, 10)],
        "target_id long, contig string, start int, end int")
    assert [tuple(r) for r in baits(targets).collect()] == [("chr7", 0, 10)]
    assert [tuple(r) for r in baits(targets, zero_based=True).collect()] == [("chr7", 1, 10)]


def test_region_file_merges_overlaps_only_when_asked(spark):
    df = intervals(spark, [("chr1", 1, 10), ("chr1", 5, 20), ("chr1", 21, 30), ("chr1", 40, 50)])
    assert bounds(sorted_regions(df)) == [(1, 10), (5, 30), (40, 50)]
    assert bounds(sorted_regions(df, merge_overlaps=True)) == [(1, 30), (40, 50)]


@pytest.mark.parametrize("side,limit,expect_broadcast", [
    ("right", 1 << 20, True), ("left", 1 << 20, True), ("right", 10, False), (None, 1 << 20, False)])
def test_broadcast_side_only_within_measured_size(spark, side, limit, expect_broadcast):
    left = random_intervals(31, n=80, max_len=300)
    right = random_intervals(32, n=80, max_len=30)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = overlap_join(intervals(spark, left), intervals(spark, right), intersection=False,
                           left_bounds=("ls", "le"), right_bounds=("rs", "re"), bin_width=64,
                           broadcast=side, max_broadcast_bytes=limit)
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.contigName, r.ls, r.le, r.rs, r.re) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("BroadcastHashJoin" in plan) == expect_broadcast
    assert rows == brute_pairs(left, right, 1, 0)


def test_long_and_unaligned_cigars(spark):
    from depthwise.functions.cigar import aligned_stretches, is_valid_cigar

    rows = spark.createDataFrame([(1, "1M1I" * 20_000), (2, "10S"), (3, "5M3"), (4, "")], "pos int, cigar string")
    got = {r.pos: r.ok for r in rows.select("pos", is_valid_cigar().alias("ok")).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}
    assert rows.where("pos = 2").select(aligned_stretches().alias("s")).first().s == []


def test_stretches_equal_a_plain_walk_over_operations(spark):
    """Random operations, lengths of zero included; 700 operations make more stretches than one block holds."""
    import random
    import re

    def walk(pos, cigar):
        covered = []
        for length, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
            if op in "M=X" and int(length):
                if covered and covered[-1][1] + 1 == pos:
                    covered[-1][1] += int(length)
                else:
                    covered.append([pos, pos + int(length) - 1])
            pos += int(length) if op in "M=XDN" else 0
        return covered

    pick = random.Random(1)
    rows = [(n, "".join(f"{pick.choice([0, 1, 10, 105])}{pick.choice('MIDNSHP=XMD')}" for _ in range(operations)))
            for n, operations in enumerate([1, 2, 5, 40, 700] * 20)]
    rows.append((100, "10M1D" * 20_000))
    df = spark.createDataFrame(rows, "pos int, cigar string")
    for r in df.select("pos", "cigar", aligned_stretches().alias("s")).collect():
        assert [[x.start, x.end] for x in r.s] == walk(r.pos, r.cigar)


# ------------------------------------------------------------ partitions

def test_tasks_get_no_more_reads_when_the_table_grows(spark, tmp_path, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    monkeypatch.setattr("depthwise.session.ROWS_PER_TASK", 50)
    try:
        for n in (100, 2_000):
            folder = str(tmp_path / str(n))
            RowTables(spark, alignments=[read(i, "s1", 1 + i, "10M") for i in range(n)]).alignments \
                .write.parquet(f"{folder}/alignments.parquet")
            reads = usable_reads(Tables(spark, folder).alignments)
            sizes = [r["count"] for r in reads.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == n and max(sizes) < 100
            assert int(spark.conf.get(setting)) == max(int(before), n // 50)
    finally:
        spark.conf.set(setting, before)
