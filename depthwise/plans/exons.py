"""Exon-level queries over high-depth regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contigs import positions
from ..operators import summaries as S
from ..operators.overlap import overlap_join
from ..sources import annotation as A
from . import statements as R
from .common import HIGH_THRESHOLD, common_high, high_merged, tables


def exon_fragments(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Pieces of exon lines with depth above the threshold in every sample."""
    t = tables(spark, folder)
    return S.exon_fragments(A.gtf_exons(t.gtf_records), common_high(t, threshold))


_EXON_FRAGMENTS = """exon_frag AS (
  SELECT e.contigName, CAST(greatest(e."start", c."start") AS INTEGER) AS "start",
         CAST(least(e."end", c."end") AS INTEGER) AS "end", e.strand, e.geneId, e.exonId, e.transcriptId,
         e."start" AS exonStart, e."end" AS exonEnd
  FROM exons e JOIN common_high c ON c.contigName = e.contigName
   AND e."start" <= c."end" AND c."start" <= e."end")"""


def exon_fragments_sql(threshold: int = HIGH_THRESHOLD) -> str:
    return R.with_ctes(R.common_high(threshold) + [R.EXONS, _EXON_FRAGMENTS], "SELECT * FROM exon_frag")


EXON_FRAGMENTS_SQL = exon_fragments_sql()


def entirely_covered_exons(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD,
                           per_transcript: bool = False) -> DataFrame:
    """Exons whose whole length has depth above the threshold in every sample.

    Fragments are made distinct per exon first, so an exon listed under
    several transcripts is judged once.  ``per_transcript`` instead sums
    every fragment row, so such an exon's fragments count once per transcript.
    """
    frags = exon_fragments(spark, folder, threshold)
    return (S.entirely_covered(frags, S.EXON_KEYS, distinct_fragments=not per_transcript)
            .select(*S.EXON_KEYS, "start", "end", "intervalLength", "coverageLength"))


def entirely_covered_exons_per_transcript(spark: SparkSession, folder: str,
                                          threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Entirely covered exons counting a shared exon's fragments once per transcript."""
    return entirely_covered_exons(spark, folder, threshold, per_transcript=True)


def entirely_covered_exons_sql(distinct: bool = True, threshold: int = HIGH_THRESHOLD) -> str:
    src = ('(SELECT DISTINCT exonId, contigName, strand, "start", "end" FROM exon_frag)'
           if distinct else "exon_frag")
    return R.with_ctes(R.common_high(threshold) + [R.EXONS, _EXON_FRAGMENTS], f"""
SELECT s.exonId, s.contigName, s.strand, s."start", s."end", s.intervalLength, c.coverageLength
FROM (SELECT exonId, contigName, strand, min(exonStart) AS "start", max(exonEnd) AS "end",
             CAST(max(exonEnd - exonStart) AS INTEGER) AS intervalLength
      FROM exon_frag GROUP BY ALL) s
JOIN (SELECT exonId, contigName, strand, CAST(sum("end" - "start") AS BIGINT) AS coverageLength
      FROM {src} GROUP BY ALL) c USING (exonId, contigName, strand)
WHERE s.intervalLength = c.coverageLength""")


ENTIRELY_COVERED_EXONS_SQL = entirely_covered_exons_sql(True)
ENTIRELY_COVERED_EXONS_PER_TRANSCRIPT_SQL = entirely_covered_exons_sql(False)


def exon_coverage_summary(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Per transcript and exon, the share of the exon with depth above the threshold everywhere."""
    t = tables(spark, folder)
    return S.exon_summary(A.gtf_exons(t.gtf_records), common_high(t, threshold))


def exon_coverage_summary_sql(threshold: int = HIGH_THRESHOLD) -> str:
    return R.with_ctes(R.common_high(threshold) + [R.EXONS, _EXON_FRAGMENTS], """
SELECT f.contigName AS chromosome, f.strand, l.geneId AS gene, f.exonId AS exon, f.transcriptId AS transcript,
       CAST(f.covered AS DOUBLE) / NULLIF(l.exonLength, 0) AS exon_coverage
FROM (SELECT transcriptId, exonId, contigName, strand, sum("end" - "start") AS covered
      FROM exon_frag GROUP BY ALL) f
JOIN (SELECT exonId, min(geneId) AS geneId, max("end" - "start") AS exonLength FROM exons GROUP BY exonId) l
  USING (exonId)""")


EXON_COVERAGE_SUMMARY_SQL = exon_coverage_summary_sql()


def exon_coverage_by_sample(spark: SparkSession, folder: str, threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Per sample and exon, the share of the exon with depth above the threshold."""
    t = tables(spark, folder)
    exons = (A.gtf_exons(t.gtf_records)
             .select("exonId", "contigName", "strand", "start", "end").distinct())
    high = high_merged(t, threshold).select("sample_id", "contigName", "start", "end")
    shared = overlap_join(exons, high, right_bounds=("_hs", "_he"), left_bounds=("_es", "_ee"))
    per = shared.groupBy("sample_id", *S.EXON_KEYS).agg(F.sum(positions()).alias("high_positions"))
    sizes = exons.groupBy(*S.EXON_KEYS).agg(F.max(positions()).cast("int").alias("exon_positions"))
    return (per.join(sizes, S.EXON_KEYS)
            .select("sample_id", *S.EXON_KEYS, "high_positions", "exon_positions",
                    (F.col("high_positions") / F.col("exon_positions")).alias("share")))


def exon_coverage_by_sample_sql(threshold: int = HIGH_THRESHOLD) -> str:
    return R.with_ctes(R.COVERAGE + [R.high_merged(threshold), R.EXONS, """dex AS (
  SELECT DISTINCT exonId, contigName, strand, "start", "end" FROM exons)"""], """
SELECT x.sample_id, x.exonId, x.contigName, x.strand, x.high_positions,
       CAST(z.n AS INTEGER) AS exon_positions, CAST(x.high_positions AS DOUBLE) / z.n AS share
FROM (SELECT h.sample_id, e.exonId, e.contigName, e.strand,
             CAST(sum(least(e."end", h."end") - greatest(e."start", h."start") + 1) AS BIGINT) AS high_positions
      FROM dex e JOIN high_merged h ON h.contigName = e.contigName
       AND e."start" <= h."end" AND h."start" <= e."end" GROUP BY ALL) x
JOIN (SELECT exonId, contigName, strand, max("end" - "start" + 1) AS n FROM dex GROUP BY ALL) z
  USING (exonId, contigName, strand)""")


EXON_COVERAGE_BY_SAMPLE_SQL = exon_coverage_by_sample_sql()
