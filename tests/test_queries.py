"""Every query against its plain-SQL statement, on the small, medium and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from depthwise.plans import  coverage

from .helpers import duck


HIGH = 20  # a high threshold the medium tables reach in every sample
# Whole exons lie inside one common high run only at a lower depth: at this
# threshold the medium tables hold exons entirely covered in every sample,
# and more of them when a shared exon counts once than once per transcript.
WHOLE_EXON_HIGH = 5


def test_coverage_bases_regroups_to_blocks(spark, data_dir):
    """Per-base rows: one per covered-range position, and they sum like the blocks."""
    folder = os.path.join(data_dir, "sf0.001")
    bases = coverage.coverage_bases(spark, folder)
    blocks = coverage.coverage_blocks(spark, folder)
    b = bases.agg(F.count("*"), F.sum("coverage"), F.sum(F.col("pos") * F.col("coverage"))).first()
    n = F.col("end") - F.col("start") + 1
    k = blocks.agg(F.sum(n), F.sum(n * F.col("coverage")),
                   F.sum(F.col("coverage") * (F.col("start") + F.col("end")) * n / 2)).first()
    assert (b[0], b[1], b[2]) == (k[0], k[1], int(k[2]))
    sql_count = duck(folder).execute(coverage.COVERAGE_BASES_SQL.replace(
        "SELECT sample_id, contigName, CAST(unnest", "SELECT count(*) FROM (SELECT sample_id, contigName, CAST(unnest")
        + ")").fetchone()[0]
    assert b[0] == sql_count


def test_coverage_laws(spark, data_dir):
    """Blocks tile each covered range, neighbours differ, ends have depth > 0."""
    folder = os.path.join(data_dir, "sf0.01")
    rows = sorted(coverage.coverage_blocks(spark, folder).collect())
    by_key = {}
    for r in rows:
        by_key.setdefault((r.sample_id, r.contigName), []).append(r)
    for blocks in by_key.values():
        blocks.sort(key=lambda r: r.start)
        assert blocks[0].coverage > 0 and blocks[-1].coverage > 0
        for a, b in zip(blocks, blocks[1:]):
            assert a.end + 1 == b.start
            assert a.coverage != b.coverage


def test_events_sum_to_zero(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ev = coverage.depth_events(spark, folder)
    assert ev.groupBy("sample_id", "contigName").agg(F.sum("delta").alias("s")).where("s != 0").count() == 0
