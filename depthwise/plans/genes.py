"""Gene-level queries over low-depth regions and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contigs import interval_length, positions
from ..operators import summaries as S
from ..operators.overlap import overlap_join
from ..operators.reads import aligned_blocks, stretch_counts, usable_reads
from ..sources import annotation as A
from . import statements as R
from .common import LOW_THRESHOLD, common_low, low_merged, tables

LOW_GENE_RATIO = 0.6


def gene_low_coverage(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Per gene: length, length low in every sample and the list of those regions."""
    t = tables(spark, folder)
    return S.gene_low_coverage(A.gtf_genes(t.gtf_records), common_low(t, threshold))


_FRAGMENTS = """fragments AS (
  SELECT g.contigName, greatest(g."start", c."start") AS "start", least(g."end", c."end") AS "end",
         g.strand, g.geneId
  FROM genes g JOIN common_low c ON c.contigName = g.contigName
   AND g."start" <= c."end" AND c."start" <= g."end"),
glen AS (SELECT contigName, strand, geneId, max("end" - "start") AS geneLength FROM genes GROUP BY ALL),
per_gene AS (
  SELECT contigName, strand, geneId, CAST(sum("end" - "start") AS BIGINT) AS lowLength
  FROM fragments GROUP BY ALL)"""

# The fragment list is compared through its size and its sorted text form.
GENE_LOW_COVERAGE_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.GENES, _FRAGMENTS], """
SELECT p.contigName, p.strand, p.geneId, CAST(l.geneLength AS INTEGER) AS geneLength, p.lowLength,
       (SELECT list({'contigName': f.contigName, 'start': CAST(f."start" AS INTEGER), 'end': CAST(f."end" AS INTEGER)}
                    ORDER BY f."start", f."end")
        FROM fragments f WHERE f.contigName = p.contigName AND f.strand = p.strand AND f.geneId = p.geneId) AS regions
FROM per_gene p JOIN glen l USING (contigName, strand, geneId)""")


def low_covered_genes(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD,
                      ratio: float = LOW_GENE_RATIO) -> DataFrame:
    """Low regions common to all samples inside genes whose low share reaches ``ratio``."""
    t = tables(spark, folder)
    return S.low_covered_gene_regions(A.gtf_genes(t.gtf_records), common_low(t, threshold), ratio)


LOW_COVERED_GENES_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.GENES, _FRAGMENTS], f"""
SELECT f.contigName, CAST(f."start" AS INTEGER) AS "start", CAST(f."end" AS INTEGER) AS "end", f.strand, f.geneId
FROM fragments f JOIN per_gene p USING (contigName, strand, geneId) JOIN glen l USING (contigName, strand, geneId)
WHERE p.lowLength >= l.geneLength * {LOW_GENE_RATIO}""")


def gene_coverage_summary(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Per gene with a low fragment, the share of its length low in every sample."""
    t = tables(spark, folder)
    return S.gene_summary(A.gtf_genes(t.gtf_records), common_low(t, threshold))


GENE_COVERAGE_SUMMARY_SQL = R.with_ctes(R.common_low(LOW_THRESHOLD) + [R.GENES, _FRAGMENTS], """
SELECT p.contigName AS chromosome, p.strand, p.geneId AS gene,
       CAST(p.lowLength AS DOUBLE) / NULLIF(l.geneLength, 0) AS gene_coverage
FROM per_gene p JOIN glen l USING (contigName, strand, geneId)""")


def gene_low_coverage_by_sample(spark: SparkSession, folder: str, threshold: int = LOW_THRESHOLD) -> DataFrame:
    """Per sample and gene, the low length and share, without requiring all samples."""
    t = tables(spark, folder)
    genes = A.gtf_genes(t.gtf_records)
    regions = low_merged(t, threshold).select("sample_id", "contigName", "start", "end")
    shared = overlap_join(genes.select("contigName", "start", "end", "strand", "geneId"), regions)
    per = shared.groupBy("sample_id", *S.GENE_KEYS).agg(F.sum(interval_length()).alias("low_length"))
    lengths = S.gene_lengths(genes).withColumnRenamed("geneLength", "gene_length")
    return (per.join(lengths, S.GENE_KEYS)
            .select("sample_id", *S.GENE_KEYS, "low_length", "gene_length",
                    F.try_divide(F.col("low_length").cast("double"), F.col("gene_length")).alias("low_share")))


GENE_LOW_COVERAGE_BY_SAMPLE_SQL = R.with_ctes(R.COVERAGE + [R.low_merged(LOW_THRESHOLD), R.GENES], """
SELECT x.sample_id, x.contigName, x.strand, x.geneId, x.low_length, CAST(l.gl AS INTEGER) AS gene_length,
       CAST(x.low_length AS DOUBLE) / NULLIF(l.gl, 0) AS low_share
FROM (SELECT r.sample_id, g.contigName, g.strand, g.geneId,
             CAST(sum(least(g."end", r."end") - greatest(g."start", r."start")) AS BIGINT) AS low_length
      FROM genes g JOIN low_merged r ON r.contigName = g.contigName
       AND g."start" <= r."end" AND r."start" <= g."end"
      GROUP BY ALL) x
JOIN (SELECT contigName, strand, geneId, max("end" - "start") AS gl FROM genes GROUP BY ALL) l
  USING (contigName, strand, geneId)""")


def gene_mean_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and gene line, mean depth over the gene (0 outside covered ranges)."""
    t = tables(spark, folder)
    genes = A.gtf_genes(t.gtf_records).select("line_id", "geneId", "contigName", "start", "end")
    stretches = stretch_counts(aligned_blocks(usable_reads(t.alignments)))
    stats = S.depth_over_intervals(stretches, genes, ["line_id"])
    grid = S.every_sample(S.sample_list(t.alignments), genes)
    return (grid.join(stats.select("sample_id", "line_id", "depth_sum"), ["sample_id", "line_id"], "left")
            .select("sample_id", "line_id", "geneId",
                    (F.coalesce("depth_sum", F.lit(0).cast("long")) / positions()).alias("mean_depth")))


GENE_MEAN_DEPTH_SQL = R.with_ctes(R.COVERAGE + [R.GENES], """
SELECT s.sample_id, g.line_id, g.geneId,
       CAST(coalesce(x.d, 0) AS DOUBLE) / (g."end" - g."start" + 1) AS mean_depth
FROM (SELECT DISTINCT sample_id FROM alignments) s CROSS JOIN genes g
LEFT JOIN (SELECT b.sample_id, g.line_id,
                  sum(b.coverage * (least(b."end", g."end") - greatest(b."start", g."start") + 1)) AS d
           FROM genes g JOIN blocks b ON b.contigName = g.contigName
            AND b."start" <= g."end" AND g."start" <= b."end" GROUP BY ALL) x
  ON x.sample_id = s.sample_id AND x.line_id = g.line_id""")
