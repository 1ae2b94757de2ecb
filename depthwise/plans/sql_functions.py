"""Depth as SQL table functions, and the export of one sample's depth.

``register_coverage`` makes depth callable from SQL::

    SELECT * FROM coverage('SMP-000001-N', 'blocks')
    SELECT * FROM coverage('SMP-000001-N', 'bases')
    SELECT * FROM coverage('SMP-000001-N', '500')      -- mean per 500-base window

The function is a temporary SQL table function over a lazy view of the
depth blocks, so Catalyst plans each call like any other query: the sample
filter travels down through the depth pipeline to the Parquet scan.  Any
other result kind raises an error.  ``register_interval`` adds
``grange(contig, start, end)``, a one-row interval relation for joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.coverage import coverage_blocks, interval_blocks
from ..sinks.files import write_table
from . import statements as R
from .common import tables
from .coverage import COVERAGE_WINDOWS_SQL, INTERVAL, WINDOW_LENGTH

COVERAGE_FUNCTION_BODY = """
SELECT sample_id, contigName, `start`, `end`, CAST(coverage AS DOUBLE) AS coverage
FROM {view} WHERE sample_id = sample AND lower(result) = 'blocks'
UNION ALL
SELECT sample_id, contigName, pos, pos, CAST(coverage AS DOUBLE)
FROM (SELECT sample_id, contigName, explode(sequence(`start`, `end`)) AS pos, coverage
      FROM {view} WHERE sample_id = sample AND lower(result) = 'bases')
UNION ALL
SELECT sample_id, contigName, CAST(w * len AS INT), CAST(w * len + len - 1 AS INT),
       sum(coverage * (least(`end`, w * len + len - 1) - greatest(`start`, w * len) + 1))
       / sum(least(`end`, w * len + len - 1) - greatest(`start`, w * len) + 1)
FROM (SELECT b.*, l.len, explode(sequence(floor(`start` / l.len), floor(`end` / l.len))) AS w
      FROM {view} b CROSS JOIN (SELECT try_cast(result AS INT) AS len) l
      WHERE b.sample_id = sample AND l.len > 0)
GROUP BY sample_id, contigName, w, len
UNION ALL
SELECT raise_error('unknown result kind: ' || coalesce(result, 'NULL')), NULL, NULL, NULL, NULL
WHERE NOT coalesce(lower(result) IN ('blocks', 'bases') OR try_cast(result AS INT) > 0, false)
"""


def register_coverage(spark: SparkSession, alignments: DataFrame, name: str = "coverage") -> str:
    """Register ``name(sample, result)`` over the depth of ``alignments``; returns the name.

    Returns ``sample_id, contigName, start, end, coverage`` (coverage as a
    double so that window means fit the same column; blocks and bases carry
    whole numbers).  For bases, ``start = end`` is the position.
    """
    view = f"{name}_depth_blocks"
    coverage_blocks(alignments).createOrReplaceTempView(view)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(sample STRING, result STRING)
RETURNS TABLE (sample_id STRING, contigName STRING, `start` INT, `end` INT, coverage DOUBLE)
RETURN {COVERAGE_FUNCTION_BODY.format(view=view)}""")
    return name


def register_interval(spark: SparkSession, name: str = "grange") -> str:
    """Register ``name(contig, start, end)``: a one-row relation holding that interval."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(contig STRING, s INT, e INT)
RETURNS TABLE (contigName STRING, `start` INT, `end` INT)
RETURN SELECT contig, s, e""")
    return name


def sample_coverage_export(spark: SparkSession, folder: str, sample: str | None = None,
                           result: str = "blocks") -> DataFrame:
    """Depth blocks of one sample through the SQL table function.

    With no sample given, the smallest sample id of the alignments is used;
    it is passed to the function as a scalar subquery, so nothing is
    collected to the driver.
    """
    t = tables(spark, folder)
    t.alignments.createOrReplaceTempView("coverage_export_alignments")
    fn = register_coverage(spark, t.alignments)
    # The sample and the result kind are passed as parameters, never pasted
    # into the statement text.
    if sample is None:
        out = spark.sql(f"SELECT * FROM {fn}((SELECT min(sample_id) FROM coverage_export_alignments), :result)",
                        args={"result": result})
    else:
        out = spark.sql(f"SELECT * FROM {fn}(:sample, :result)", args={"sample": sample, "result": result})
    if result.lower() in ("blocks", "bases"):
        out = out.withColumn("coverage", F.col("coverage").cast("long"))
    return out


def export_sample_coverage(spark: SparkSession, folder: str, path: str, sample: str | None = None,
                           result: str = "blocks", single_file: bool = False) -> str:
    """Write one sample's depth rows as CSV with headers: a folder written in parallel, or one file if asked."""
    return write_table(sample_coverage_export(spark, folder, sample, result), path, single_file)


SAMPLE_COVERAGE_EXPORT_SQL = R.with_ctes(R.COVERAGE, """
SELECT sample_id, contigName, "start", "end", coverage FROM blocks
WHERE sample_id = (SELECT min(sample_id) FROM alignments)""")


def coverage_function_windows(spark: SparkSession, folder: str, sample: str | None = None,
                              length: int = WINDOW_LENGTH) -> DataFrame:
    """Mean depth of one sample per fixed-length window, through the SQL table function."""
    return sample_coverage_export(spark, folder, sample, str(length))


COVERAGE_FUNCTION_WINDOWS_SQL = f"""
SELECT sample_id, contigName, "start", "end", mean AS coverage FROM ({COVERAGE_WINDOWS_SQL})
WHERE sample_id = (SELECT min(sample_id) FROM alignments)"""


def interval_function_depth(spark: SparkSession, folder: str, contig: str = INTERVAL[0], start: int = INTERVAL[1],
                            end: int = INTERVAL[2]) -> DataFrame:
    """Covered positions, mean and largest depth of every sample in one interval named in SQL.

    The interval comes from the one-row table function and is joined with the
    depth blocks; samples without reads there get zeros.  Depth is computed for
    that interval only, so its contig and end reach the file scan.
    """
    t = tables(spark, folder)
    fn = register_interval(spark)
    return spark.sql(f"""
SELECT s.sample_id, g.contigName, g.`start`, g.`end`,
       coalesce(sum(CASE WHEN b.coverage >= 1 THEN least(b.`end`, g.`end`) - greatest(b.`start`, g.`start`) + 1L END),
                0L) AS covered_positions,
       coalesce(sum(b.coverage * (least(b.`end`, g.`end`) - greatest(b.`start`, g.`start`) + 1L)), 0L)
         / (g.`end` - g.`start` + 1L) AS mean_depth,
       coalesce(max(b.coverage), 0L) AS max_depth
FROM (SELECT DISTINCT sample_id FROM {{alignments}}) s CROSS JOIN {fn}(:contig, :first, :last) g
LEFT JOIN {{depth}} b ON b.sample_id = s.sample_id AND b.contigName = g.contigName
  AND b.`start` <= g.`end` AND g.`start` <= b.`end`
GROUP BY s.sample_id, g.contigName, g.`start`, g.`end`""", args={"contig": contig, "first": start, "last": end},
                     alignments=t.alignments, depth=interval_blocks(t.alignments, contig, start, end))


INTERVAL_FUNCTION_DEPTH_SQL = R.with_ctes(R.COVERAGE + [f"""inside AS (
  SELECT sample_id, coverage, least("end", {INTERVAL[2]}) - greatest("start", {INTERVAL[1]}) + 1 AS n
  FROM blocks WHERE contigName = '{INTERVAL[0]}' AND "start" <= {INTERVAL[2]} AND "end" >= {INTERVAL[1]})"""], f"""
SELECT s.sample_id, '{INTERVAL[0]}' AS contigName, {INTERVAL[1]} AS "start", {INTERVAL[2]} AS "end",
       CAST(coalesce(sum(n) FILTER (WHERE coverage >= 1), 0) AS BIGINT) AS covered_positions,
       CAST(coalesce(sum(n * coverage), 0) AS DOUBLE) / {INTERVAL[2] - INTERVAL[1] + 1} AS mean_depth,
       CAST(coalesce(max(coverage), 0) AS BIGINT) AS max_depth
FROM (SELECT DISTINCT sample_id FROM alignments) s LEFT JOIN inside i ON i.sample_id = s.sample_id
GROUP BY s.sample_id""")
