"""Region-set queries: common, recurrent and pairwise low or high regions and their overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contigs import positions
from ..operators.coverage import low_blocks
from ..operators.overlap import overlap_join
from ..operators.regions import common_regions, pairwise_common, recurrent_regions
from ..operators.scan import merge_adjacent, merge_overlapping
from ..operators.summaries import regions_in_genes
from ..sources import annotation as A
from . import statements as R
from .annotation import LOW_SCORE, LOW_SCORE_TILES_CTE, low_score_regions, low_score_tiles
from .common import (HIGH_THRESHOLD, LOW_THRESHOLD, blocks, common_high, common_low, low_merged,
                     sample_count, tables)

MIN_OVERLAP = 10
MAX_GAP = 50


def common_low_regions(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Regions with depth below the threshold in every sample at once."""
    return common_low(tables(spark, folder), threshold)


COMMON_LOW_REGIONS_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD), "SELECT * FROM common_low")


def common_high_regions(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Regions with depth above the threshold in every sample at once."""
    return common_high(tables(spark, folder), threshold)


COMMON_HIGH_REGIONS_SQL = R.with_ctes(R.common_high(HIGH_THRESHOLD), "SELECT * FROM common_high")


def low_coverage_regions(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Each sample's low regions, plus the regions low in every sample when there are two or more.

    ``region_set`` is the sample id, or ``intersection`` for the common set.
    The per-sample regions are computed once and feed both parts.
    """
    t = tables(spark, folder)
    per_sample = low_merged(t, threshold)
    n = sample_count(t.alignments)
    common = (common_regions(per_sample, n).where(n >= 2)
              .select(F.lit("intersection").alias("region_set"), "contigName", "start", "end"))
    own = per_sample.select(F.col("sample_id").alias("region_set"), "contigName", "start", "end")
    return own.unionByName(common)


LOW_COVERAGE_REGIONS_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD), """
SELECT sample_id AS region_set, contigName, "start", "end" FROM low_merged
UNION ALL
SELECT 'intersection', contigName, "start", "end" FROM common_low
WHERE (SELECT count(DISTINCT sample_id) FROM alignments) >= 2""")


def recurrent_low_regions(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                          min_samples: int = 2) -> DataFrame:
    """Runs where depth is low in at least ``min_samples`` samples, with the count."""
    # Counted from the low blocks, as in common_low: equal to counting merged regions.
    return recurrent_regions(low_blocks(blocks(tables(spark, folder)), threshold), min_samples)


RECURRENT_LOW_REGIONS_SQL = R.with_ctes(R.COVERAGE + [R.low_merged(LOW_THRESHOLD), """rec_ev AS (
  SELECT contigName, pos, sum(d) AS delta
  FROM (SELECT contigName, "start" AS pos, 1 AS d FROM low_merged
        UNION ALL SELECT contigName, "end" + 1, -1 FROM low_merged)
  GROUP BY ALL HAVING sum(d) <> 0),
rec AS (
  SELECT contigName, pos AS "start", lead(pos) OVER (PARTITION BY contigName ORDER BY pos) - 1 AS "end",
         sum(delta) OVER (PARTITION BY contigName ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n
  FROM rec_ev)"""], """
SELECT contigName, CAST("start" AS INTEGER) AS "start", CAST("end" AS INTEGER) AS "end",
       CAST(n AS BIGINT) AS n_samples
FROM rec WHERE "end" IS NOT NULL AND n >= 2""")


def subject_pairs(alignments: DataFrame, samples: DataFrame) -> DataFrame:
    """Pairs ``sample_a < sample_b`` of samples in the alignments that share a subject."""
    present = alignments.select("sample_id").distinct().join(
        samples.select("sample_id", "subject_code"), "sample_id")
    a = present.select(F.col("sample_id").alias("sample_a"), "subject_code")
    b = present.select(F.col("sample_id").alias("sample_b"), "subject_code")
    return (a.join(b, "subject_code").where(F.col("sample_a") < F.col("sample_b"))
            .select("sample_a", "sample_b"))


def subject_pair_low_overlap(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """For each two samples of one subject, the regions low in both."""
    t = tables(spark, folder)
    # Low blocks instead of merged regions, as in common_low: the runs are the same.
    low = low_blocks(blocks(t), threshold).select("sample_id", "contigName", "start", "end")
    return pairwise_common(low, subject_pairs(t.alignments, t.samples))


SUBJECT_PAIR_LOW_OVERLAP_SQL = R.with_ctes(R.COVERAGE + [R.low_merged(LOW_THRESHOLD), """pairs AS (
  SELECT a.sample_id AS sample_a, b.sample_id AS sample_b
  FROM (SELECT DISTINCT sample_id FROM alignments) x JOIN samples a ON a.sample_id = x.sample_id
  JOIN samples b ON b.subject_code = a.subject_code AND a.sample_id < b.sample_id
  JOIN (SELECT DISTINCT sample_id FROM alignments) y ON y.sample_id = b.sample_id)"""], """
SELECT p.sample_a, p.sample_b, a.contigName,
       CAST(greatest(a."start", b."start") AS INTEGER) AS "start", CAST(least(a."end", b."end") AS INTEGER) AS "end"
FROM pairs p JOIN low_merged a ON a.sample_id = p.sample_a
JOIN low_merged b ON b.sample_id = p.sample_b AND b.contigName = a.contigName
 AND a."start" <= b."end" AND b."start" <= a."end\"""")


def low_regions_in_genes(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Pieces of the common low regions inside gene lines, with the gene."""
    t = tables(spark, folder)
    return regions_in_genes(A.gtf_genes(t.gtf_records), common_low(t, threshold))


LOW_REGIONS_IN_GENES_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.GENES], """
SELECT g.contigName, CAST(greatest(g."start", c."start") AS INTEGER) AS "start",
       CAST(least(g."end", c."end") AS INTEGER) AS "end", g.strand, g.geneId
FROM genes g JOIN common_low c ON c.contigName = g.contigName
 AND g."start" <= c."end" AND c."start" <= g."end\"""")


def bait_low_overlap_min(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                         min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """Baits and common low regions sharing at least ``min_overlap`` positions."""
    t = tables(spark, folder)
    return (overlap_join(A.baits(t.capture_targets), common_low(t, threshold), min_overlap=min_overlap,
                         left_bounds=("bait_start", "bait_end"))
            .select("contigName", "bait_start", "bait_end", "start", "end"))


BAIT_LOW_OVERLAP_MIN_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.BAITS], f"""
SELECT b.contigName, b."start" AS bait_start, b."end" AS bait_end,
       CAST(greatest(b."start", c."start") AS INTEGER) AS "start", CAST(least(b."end", c."end") AS INTEGER) AS "end"
FROM baits b JOIN common_low c ON c.contigName = b.contigName
WHERE least(b."end", c."end") - greatest(b."start", c."start") + 1 >= {MIN_OVERLAP}""")


def baits_near_low_regions(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                           max_gap: int = MAX_GAP) -> DataFrame:
    """Baits and common low regions that overlap or lie at most ``max_gap`` apart."""
    t = tables(spark, folder)
    return (overlap_join(A.baits(t.capture_targets), common_low(t, threshold), max_gap=max_gap,
                         intersection=False, left_bounds=("bait_start", "bait_end"),
                         right_bounds=("low_start", "low_end"))
            .select("contigName", "bait_start", "bait_end", "low_start", "low_end"))


BAITS_NEAR_LOW_REGIONS_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.BAITS], f"""
SELECT b.contigName, b."start" AS bait_start, b."end" AS bait_end, c."start" AS low_start, c."end" AS low_end
FROM baits b JOIN common_low c ON c.contigName = b.contigName
WHERE c."start" <= b."end" + {MAX_GAP} AND b."start" <= c."end" + {MAX_GAP}""")


def low_mappability_pieces(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                           score: float = LOW_SCORE) -> DataFrame:
    """Shared parts of common low regions and low-score regions (before merging)."""
    t = tables(spark, folder)
    return overlap_join(common_low(t, threshold), low_score_regions(spark, folder, score))


def low_mappability_overlap(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                            score: float = LOW_SCORE) -> DataFrame:
    """Regions low in every sample and of low mappability, merged where they touch."""
    return merge_adjacent(low_mappability_pieces(spark, folder, threshold, score), ["contigName"])


LOW_MAPPABILITY_OVERLAP_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [LOW_SCORE_TILES_CTE, """pieces AS (
  SELECT c.contigName, greatest(c."start", m."start") AS "start", least(c."end", m."end") AS "end"
  FROM common_low c JOIN low_score m ON m.contigName = c.contigName
   AND c."start" <= m."end" AND m."start" <= c."end")""", R.merged("mapp", "pieces", "contigName")],
    "SELECT * FROM mapp")


def low_regions_without_overlaps(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Maximal runs of positions that are low in at least one sample."""
    return merge_overlapping(low_blocks(blocks(tables(spark, folder)), threshold), ["contigName"])


LOW_REGIONS_WITHOUT_OVERLAPS_SQL = R.with_ctes(
    R.COVERAGE + [R.low_merged(LOW_THRESHOLD), R.united("low_any", "low_merged")], "SELECT * FROM low_any")


def low_region_report(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                      score: float = LOW_SCORE) -> DataFrame:
    """Each common low region with what explains it and what it hits.

    Counts the region's positions inside baits, hard-to-map tiles and exons,
    each position once, and lists the genes it touches.  All features meet the
    regions in one join.
    """
    t = tables(spark, folder)
    low = common_low(t, threshold).select("contigName", "start", "end")
    kinds = {"bait": A.baits(t.capture_targets), "low_score": low_score_tiles(t.score_track, score),
             "exon": A.gtf_exons(t.gtf_records)}
    features = None
    for kind, df in kinds.items():
        rows = df.select(F.lit(kind).alias("kind"), "contigName", "start", "end")
        features = rows if features is None else features.unionByName(rows)
    genes = A.gtf_genes(t.gtf_records).select(F.lit("gene").alias("kind"), "contigName", "start", "end", "geneId")
    features = (merge_overlapping(features, ["kind", "contigName"]).withColumn("geneId", F.lit(None).cast("string"))
                .unionByName(genes))
    bounds = ["contigName", "region_start", "region_end"]
    shared = (overlap_join(low, features, left_bounds=("region_start", "region_end"))
              .select(*bounds, "kind", "geneId", positions().alias("n")))
    # Each region once more, so that those without any feature stay.
    alone = low.select("contigName", F.col("start").alias("region_start"), F.col("end").alias("region_end"))
    return (shared.unionByName(alone, allowMissingColumns=True).groupBy(*bounds)
            .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0).cast("long"))
                   .alias(f"{kind}_positions") for kind in kinds],
                 F.array_sort(F.collect_set("geneId")).alias("gene_ids"))
            .withColumnsRenamed({"region_start": "start", "region_end": "end"}))


def _shared_positions(source: str) -> str:
    return f"""CAST(coalesce((SELECT sum(least(x."end", c."end") - greatest(x."start", c."start") + 1) FROM {source} x
  WHERE x.contigName = c.contigName AND x."start" <= c."end" AND c."start" <= x."end"), 0) AS BIGINT)"""


LOW_REGION_REPORT_SQL = R.with_ctes(
    R.common_low(LOW_THRESHOLD) + [R.BAITS, R.GENES, R.EXONS, LOW_SCORE_TILES_CTE, R.united("all_baits", "baits"),
                                   R.united("all_low_score", "low_tiles"), R.united("all_exons", "exons")], f"""
SELECT c.*, {_shared_positions('all_baits')} AS bait_positions,
       {_shared_positions('all_low_score')} AS low_score_positions,
       {_shared_positions('all_exons')} AS exon_positions,
       coalesce((SELECT list(DISTINCT g.geneId ORDER BY g.geneId) FROM genes g WHERE g.contigName = c.contigName
                 AND g."start" <= c."end" AND c."start" <= g."end"), []) AS gene_ids
FROM common_low c""")
