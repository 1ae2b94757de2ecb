"""Depth queries: blocks, bases, windows, padding, ranges, thresholds, histograms.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame; the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contigs import positions
from ..operators import coverage as cov
from ..operators import smoothing
from ..operators.reads import aligned_blocks as _aligned_blocks
from ..operators.reads import depth_events as _depth_events
from ..operators.reads import usable_reads
from ..operators.summaries import every_sample, sample_list
from . import statements as R
from .common import HIGH_THRESHOLD, LOW_THRESHOLD, blocks, high_merged, low_merged, tables

WINDOW_LENGTH = 500
INTERVAL = ("chr1", 1, 100000)
MIN_MAPQ = 20


def aligned_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Reference stretches covered by each usable read."""
    return _aligned_blocks(usable_reads(tables(spark, folder).alignments))


ALIGNED_BLOCKS_SQL = R.with_ctes([R.USABLE, R.ALIGNED],
                                 'SELECT read_id, sample_id, contigName, block, "start", "end" FROM aligned')


def depth_events(spark: SparkSession, folder: str) -> DataFrame:
    """Net depth change per sample, contig and position."""
    return _depth_events(aligned_blocks(spark, folder))


DEPTH_EVENTS_SQL = R.with_ctes([R.USABLE, R.ALIGNED, R.EVENTS],
                               "SELECT sample_id, contigName, CAST(pos AS INTEGER) AS pos, delta FROM events")


def coverage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, runs of positions with the same read depth."""
    return blocks(tables(spark, folder))


COVERAGE_BLOCKS_SQL = R.with_ctes(R.COVERAGE,
                                  'SELECT sample_id, contigName, CAST("start" AS INTEGER) AS "start", "end", coverage FROM blocks')


def coverage_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Depth at every position of each sample's covered ranges."""
    return cov.coverage_bases(blocks(tables(spark, folder)))


COVERAGE_BASES_SQL = R.with_ctes(R.COVERAGE, """
SELECT sample_id, contigName, CAST(unnest(range("start", "end" + 1)) AS INTEGER) AS pos, coverage FROM blocks""")


def coverage_windows(spark: SparkSession, folder: str, length: int = WINDOW_LENGTH) -> DataFrame:
    """Mean depth per sample in fixed-length windows."""
    return cov.coverage_windows(blocks(tables(spark, folder)), length)


COVERAGE_WINDOWS_SQL = R.with_ctes(R.COVERAGE + [f"""pieces AS (
  SELECT sample_id, contigName, w, coverage,
         least("end", w * {WINDOW_LENGTH} + {WINDOW_LENGTH} - 1) - greatest("start", w * {WINDOW_LENGTH}) + 1 AS ov
  FROM (SELECT *, unnest(range(CAST(floor("start" / {WINDOW_LENGTH}) AS BIGINT),
                               CAST(floor("end" / {WINDOW_LENGTH}) AS BIGINT) + 1)) AS w FROM blocks))"""], f"""
SELECT sample_id, contigName, CAST(w * {WINDOW_LENGTH} AS INTEGER) AS "start",
       CAST(w * {WINDOW_LENGTH} + {WINDOW_LENGTH} - 1 AS INTEGER) AS "end",
       CAST(sum(coverage * ov) AS DOUBLE) / CAST(sum(ov) AS DOUBLE) AS mean
FROM pieces GROUP BY sample_id, contigName, w""")


def coverage_all_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Depth blocks padded with zero-depth blocks to the ends of each covered contig."""
    t = tables(spark, folder)
    return cov.pad_to_contig(blocks(t), t.contigs)


COVERAGE_ALL_POSITIONS_SQL = R.with_ctes(R.COVERAGE + ["""ranges AS (
  SELECT b.sample_id, b.contigName, min(b."start") AS f, max(b."end") AS l, any_value(c.length) AS len
  FROM blocks b JOIN contigs c ON c.contig_name = b.contigName GROUP BY b.sample_id, b.contigName)"""], """
SELECT sample_id, contigName, "start", "end", coverage FROM blocks
UNION ALL SELECT sample_id, contigName, 1, CAST(f - 1 AS INTEGER), CAST(0 AS BIGINT) FROM ranges WHERE f > 1
UNION ALL SELECT sample_id, contigName, CAST(l + 1 AS INTEGER), CAST(len AS INTEGER), CAST(0 AS BIGINT)
FROM ranges WHERE l < len""")


def contig_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and contig: first and last covered position and the number of reads."""
    return cov.contig_ranges(aligned_blocks(spark, folder))


CONTIG_RANGES_SQL = R.with_ctes([R.USABLE, R.ALIGNED], """
SELECT sample_id, contigName, min("start") AS "first", max("end") AS "last",
       count(DISTINCT read_id) AS n_reads
FROM aligned GROUP BY sample_id, contigName""")


def interval_coverage(spark: SparkSession, folder: str, contig: str = INTERVAL[0],
                      start: int = INTERVAL[1], end: int = INTERVAL[2]) -> DataFrame:
    """Depth blocks of every sample cut to one genomic interval."""
    return cov.interval_blocks(tables(spark, folder).alignments, contig, start, end)


INTERVAL_COVERAGE_SQL = R.with_ctes(R.COVERAGE, f"""
SELECT sample_id, contigName, CAST(greatest("start", {INTERVAL[1]}) AS INTEGER) AS "start",
       CAST(least("end", {INTERVAL[2]}) AS INTEGER) AS "end", coverage
FROM blocks WHERE contigName = '{INTERVAL[0]}' AND "start" <= {INTERVAL[2]} AND "end" >= {INTERVAL[1]}""")


def low_coverage_blocks(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Depth blocks strictly below the threshold."""
    return cov.low_blocks(blocks(tables(spark, folder)), threshold)


LOW_COVERAGE_BLOCKS_SQL = R.with_ctes(R.COVERAGE, f"SELECT * FROM blocks WHERE coverage < {LOW_THRESHOLD}")


def high_coverage_blocks(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Depth blocks strictly above the threshold."""
    return cov.high_blocks(blocks(tables(spark, folder)), threshold)


HIGH_COVERAGE_BLOCKS_SQL = R.with_ctes(R.COVERAGE, f"SELECT * FROM blocks WHERE coverage > {HIGH_THRESHOLD}")


def low_coverage_merged(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Per sample, low-depth blocks joined into regions where they touch."""
    return low_merged(tables(spark, folder), threshold)


LOW_COVERAGE_MERGED_SQL = R.with_ctes(R.COVERAGE + [R.low_merged(LOW_THRESHOLD)], "SELECT * FROM low_merged")


def high_coverage_merged(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Per sample, high-depth blocks joined into regions where they touch."""
    return high_merged(tables(spark, folder), threshold)


HIGH_COVERAGE_MERGED_SQL = R.with_ctes(R.COVERAGE + [R.high_merged(HIGH_THRESHOLD)], "SELECT * FROM high_merged")


def sample_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the number of covered-range positions at each depth."""
    return (blocks(tables(spark, folder))
            .groupBy("sample_id", F.col("coverage").alias("depth"))
            .agg(F.sum(positions()).alias("n_positions")))


SAMPLE_DEPTH_HISTOGRAM_SQL = R.with_ctes(R.COVERAGE, """
SELECT sample_id, coverage AS depth, CAST(sum("end" - "start" + 1) AS BIGINT) AS n_positions
FROM blocks GROUP BY sample_id, coverage""")


def contig_depth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and contig: covered span, aligned bases, mean and largest depth."""
    b = blocks(tables(spark, folder))
    return (b.groupBy("sample_id", "contigName")
            .agg((F.max("end").cast("long") - F.min("start") + 1).alias("span"),
                 F.sum(positions() * F.col("coverage")).alias("aligned_bases"),
                 F.max("coverage").alias("max_depth"))
            .select("sample_id", "contigName", "span", "aligned_bases",
                    (F.col("aligned_bases") / F.col("span")).alias("mean_depth"), "max_depth"))


CONTIG_DEPTH_SUMMARY_SQL = R.with_ctes(R.COVERAGE, """
SELECT sample_id, contigName, span, aligned_bases, CAST(aligned_bases AS DOUBLE) / span AS mean_depth, max_depth
FROM (SELECT sample_id, contigName, CAST(max("end") - min("start") + 1 AS BIGINT) AS span,
             CAST(sum(coverage * ("end" - "start" + 1)) AS BIGINT) AS aligned_bases,
             max(coverage) AS max_depth
      FROM blocks GROUP BY sample_id, contigName)""")


def contig_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and listed contig, the share of its positions with depth at least 1."""
    t = tables(spark, folder)
    lengths = t.contigs.select("contig_name", "length")
    clipped = (blocks(t).where(F.col("coverage") >= 1)
               .join(lengths, F.col("contigName") == F.col("contig_name"))
               .select("sample_id", "contig_name",
                       (F.least(F.col("end").cast("long"), F.col("length"))
                        - F.greatest(F.col("start").cast("long"), F.lit(1)) + 1).alias("n")))
    covered = (clipped.where(F.col("n") > 0).groupBy("sample_id", "contig_name")
               .agg(F.sum("n").alias("covered_positions")))
    grid = every_sample(sample_list(t.alignments), lengths)
    return (grid.join(covered, ["sample_id", "contig_name"], "left")
            .select("sample_id", "contig_name",
                    F.coalesce("covered_positions", F.lit(0).cast("long")).alias("covered_positions"),
                    (F.coalesce("covered_positions", F.lit(0).cast("long")) / F.col("length")).alias("breadth")))


CONTIG_BREADTH_SQL = R.with_ctes(R.COVERAGE + ["""clipped AS (
  SELECT b.sample_id, c.contig_name, least(b."end", c.length) - greatest(b."start", 1) + 1 AS n
  FROM blocks b JOIN contigs c ON c.contig_name = b.contigName WHERE b.coverage >= 1)"""], """
SELECT s.sample_id, c.contig_name, CAST(coalesce(x.n, 0) AS BIGINT) AS covered_positions,
       CAST(coalesce(x.n, 0) AS DOUBLE) / c.length AS breadth
FROM (SELECT DISTINCT sample_id FROM alignments) s CROSS JOIN contigs c
LEFT JOIN (SELECT sample_id, contig_name, sum(n) AS n FROM clipped WHERE n > 0 GROUP BY ALL) x
  ON x.sample_id = s.sample_id AND x.contig_name = c.contig_name""")


def callable_regions(spark: SparkSession, folder: str, min_depth: int = LOW_THRESHOLD,
                     min_mapq: int = MIN_MAPQ) -> DataFrame:
    """Per sample, all contigs tiled by what variants can be called from: nothing, too few or poor reads, or enough."""
    t = tables(spark, folder)
    return cov.callable_regions(t.alignments, t.contigs, min_depth, min_mapq)


CALLABLE_REGIONS_SQL = R.with_ctes([R.USABLE.replace(
    "any_value(cigar) AS cigar", "any_value(cigar) AS cigar, any_value(mapq) AS mapq"), R.ALIGNED, f"""stretches AS (
  SELECT a.*, CASE WHEN u.mapq >= {MIN_MAPQ} THEN 1 ELSE 0 END AS good
  FROM aligned a JOIN usable u ON u.read_id = a.read_id),
changes AS (
  SELECT sample_id, contigName, pos, sum(d) AS d, sum(g) AS g FROM (
    SELECT sample_id, contigName, "start" AS pos, 1 AS d, good AS g FROM stretches
    UNION ALL SELECT sample_id, contigName, "end" + 1, -1, -good FROM stretches
    UNION ALL SELECT s.sample_id, c.contig_name, unnest([1, c.length + 1]), 0, 0
              FROM (SELECT DISTINCT sample_id FROM alignments) s CROSS JOIN contigs c)
  GROUP BY ALL),
runs AS (
  SELECT sample_id, contigName, pos AS s, lead(pos) OVER w - 1 AS e, sum(d) OVER w AS depth, sum(g) OVER w AS good
  FROM changes WINDOW w AS (PARTITION BY sample_id, contigName ORDER BY pos)),
states AS (
  SELECT r.*, CASE WHEN depth = 0 THEN 'no_coverage' WHEN depth < {LOW_THRESHOLD} THEN 'low_coverage'
                   WHEN good < {LOW_THRESHOLD} THEN 'poor_mapping' ELSE 'callable' END AS state
  FROM runs r JOIN contigs c ON c.contig_name = r.contigName WHERE r.e <= c.length),
breaks AS (
  SELECT *, CASE WHEN lag(state) OVER (PARTITION BY sample_id, contigName ORDER BY s) = state THEN 0 ELSE 1 END AS b
  FROM states),
islands AS (SELECT *, sum(b) OVER (PARTITION BY sample_id, contigName ORDER BY s) AS i FROM breaks)"""], """
SELECT sample_id, contigName, CAST(min(s) AS INTEGER) AS "start", CAST(max(e) AS INTEGER) AS "end", state
FROM islands GROUP BY sample_id, contigName, i, state""")


#: Window lengths of the zoom levels of depth, each a multiple of the one before.
ZOOM_LENGTHS = (500, 2000, 8000, 32000, 128000, 512000, 2048000)

DEPTH_ZOOM_LEVELS_SQL = R.with_ctes(R.COVERAGE + ["""pieces AS (
  SELECT sample_id, contigName, l, w, coverage, least("end", w * l + l - 1) - greatest("start", w * l) + 1 AS n
  FROM (SELECT *, unnest(range(CAST(floor("start" / l) AS BIGINT), CAST(floor("end" / l) AS BIGINT) + 1)) AS w
        FROM blocks, (SELECT CAST(unnest({lengths}) AS BIGINT) AS l)))""".format(lengths=list(ZOOM_LENGTHS))], """
SELECT sample_id, CAST(l AS INTEGER) AS window_length, contigName, CAST(w * l AS INTEGER) AS "start",
       CAST(w * l + l - 1 AS INTEGER) AS "end", CAST(sum(n) AS BIGINT) AS n_positions,
       CAST(sum(coverage * n) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS mean,
       CAST(min(coverage) AS BIGINT) AS min_depth, CAST(max(coverage) AS BIGINT) AS max_depth
FROM pieces GROUP BY sample_id, l, contigName, w""")

#: What a change between low and normal costs, in positions whose label disagrees with their depth.
CHANGE_PRICE = 50


def smoothed_low_regions(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                         price: int = CHANGE_PRICE) -> DataFrame:
    """Per sample, regions of low depth without short interruptions and without short dips."""
    return smoothing.smoothed_low_regions(blocks(tables(spark, folder)), threshold, price)
