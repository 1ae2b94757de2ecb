"""Set operations on region sets of many samples.

Each sample's regions are disjoint (they come out of a merge), so the number
of samples whose regions contain a position is a depth over region events.
Intersections, "low in at least k samples" and pairwise overlaps are then
runs of that depth, computed with the same binned scan as read depth: one
aggregation and one bounded window, whatever the number of samples, instead
of a fold of pairwise joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .reads import interval_events
from .scan import SCAN_BIN_WIDTH, depth_blocks


def sample_depth(regions: DataFrame, keys=("contigName",),
                 bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Runs of equal "number of region sets containing the position".

    ``regions`` holds disjoint regions per set (for example per sample) with
    ``keys, start, end``; the set column itself is not needed.  Output:
    ``keys..., start, end, coverage``.
    """
    keys = list(keys)
    return depth_blocks(interval_events(regions, keys), keys, bin_width)


def common_regions(regions: DataFrame, n_sets, keys=("contigName",),
                   bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Maximal runs of positions inside a region of every one of ``n_sets`` sets.

    ``n_sets`` is an int or a scalar Column (for example the number of distinct
    samples as a scalar subquery).  The result does not depend on set order.
    """
    keys = list(keys)
    n = n_sets if isinstance(n_sets, Column) else F.lit(int(n_sets))
    return (sample_depth(regions, keys, bin_width)
            .where(F.col("coverage") == n)
            .select(*keys, "start", "end"))


def recurrent_regions(regions: DataFrame, min_sets: int, keys=("contigName",),
                      bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Maximal runs of equal set count, kept where at least ``min_sets`` sets contain them."""
    keys = list(keys)
    return (sample_depth(regions, keys, bin_width)
            .where(F.col("coverage") >= min_sets)
            .select(*keys, "start", "end", F.col("coverage").alias("n_samples")))


def pairwise_common(regions: DataFrame, pairs: DataFrame, set_col: str = "sample_id",
                    keys=("contigName",), bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """For each pair ``(sample_a, sample_b)``, maximal runs inside regions of both.

    Each sample's regions are routed to the pairs it belongs to (an equi-join
    on the sample), so the work grows with the regions times the pairs per
    sample, never with all samples squared.
    """
    keys = list(keys)
    a = regions.join(pairs.withColumnRenamed("sample_a", set_col), set_col) \
        .withColumnRenamed(set_col, "sample_a")
    b = regions.join(pairs.withColumnRenamed("sample_b", set_col), set_col) \
        .withColumnRenamed(set_col, "sample_b")
    cols = ["sample_a", "sample_b", *keys, "start", "end"]
    both = a.select(*cols).unionByName(b.select(*cols))
    pair_keys = ["sample_a", "sample_b", *keys]
    return (depth_blocks(interval_events(both, pair_keys), pair_keys, bin_width)
            .where(F.col("coverage") == 2)
            .select(*pair_keys, "start", "end"))
