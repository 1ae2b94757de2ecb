"""Pipelines shared by the queries: depth blocks, low and high regions, common regions.

Every query takes the folder holding the tables and builds one lazy plan from
them; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.coverage import coverage_blocks, high_blocks, low_blocks, merged_regions
from ..operators.regions import common_regions
from ..sources.tables import Tables

LOW_THRESHOLD = 10
HIGH_THRESHOLD = 60


def tables(spark: SparkSession, folder) -> Tables:
    """The tables of a Parquet folder, or ``folder`` itself when it already is a set of tables."""
    return folder if isinstance(folder, Tables) else Tables(spark, folder)


def sample_count(alignments: DataFrame) -> Column:
    """Number of distinct samples in the alignments, as a scalar subquery."""
    return alignments.select(F.count_distinct("sample_id")).scalar()


def blocks(t: Tables) -> DataFrame:
    return coverage_blocks(t.alignments)


def low_merged(t: Tables, threshold=LOW_THRESHOLD, depth: DataFrame | None = None) -> DataFrame:
    return merged_regions(low_blocks(blocks(t) if depth is None else depth, threshold))


def high_merged(t: Tables, threshold=HIGH_THRESHOLD, depth: DataFrame | None = None) -> DataFrame:
    return merged_regions(high_blocks(blocks(t) if depth is None else depth, threshold))


def common_low(t: Tables, threshold=LOW_THRESHOLD) -> DataFrame:
    """Maximal runs of positions with depth below the threshold in every sample.

    The samples are counted per position straight from the low blocks: one
    sample's blocks are disjoint, and where two of them touch, the end of one
    and the start of the next cancel out in the position events.  The count,
    and so its runs, equals the one over the merged regions, without the
    merge's shuffles.
    """
    return common_regions(low_blocks(blocks(t), threshold), sample_count(t.alignments))


def common_high(t: Tables, threshold=HIGH_THRESHOLD) -> DataFrame:
    """Maximal runs of positions with depth above the threshold in every sample (see ``common_low``)."""
    return common_regions(high_blocks(blocks(t), threshold), sample_count(t.alignments))
