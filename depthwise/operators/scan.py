"""Ordered scans along a contig that stay parallel under skew.

A running sum or a "previous row" along a whole contig is the natural way to
turn depth changes into depth, or to merge neighbouring intervals, but a
window partitioned by contig puts a whole contig (or a whole hot sample) into
one task.  Both scans here split positions into fixed-width bins:

1. per bin, a small summary (sum of changes, first position, last end, ...);
2. a window over the bins of each key, which is tiny (one row per bin);
3. the summaries joined back to the rows on ``(keys, bin)``;
4. a window inside each bin that finishes the job with the carried value.

A window partition therefore never holds more than one bin, however many
reads pile up on a contig, and the join's build side (one row per bin) is
measured at run time by adaptive execution before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread

# Width of a scan bin in positions.  Events are unique per position, so a
# bin holds at most this many rows per key after the event aggregation.
SCAN_BIN_WIDTH = 1 << 16

_ROW_BITS = 1 << 32


def _bin(col: str, width: int):
    # Never null (rows without a position are filtered before), so the join on
    # the bin adds no inferred null filter to one side only; both sides of the
    # join then share one plan below it and Spark reuses its shuffle output.
    return F.coalesce(F.floor(F.col(col) / F.lit(width)), F.lit(0).cast("long"))


def _not_null(df: DataFrame, cols) -> DataFrame:
    """Rows with all ``cols`` present.

    The joins below would infer these conditions anyway and push them into
    one side only; stating them before the plan branches keeps both sides of
    each self-join identical, so Spark computes the shared input once and
    reuses its shuffle output.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def depth_blocks(events: DataFrame, keys, bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Runs of equal depth from unique, non-zero depth changes.

    ``events`` has ``keys..., pos, delta`` with one row per key and position.
    Output ``keys..., start, end, coverage``: one row per maximal run of equal
    depth between the first and the last change of each key, runs of depth 0
    in between included.  Depth outside that range is 0 and gets no row.
    """
    keys = list(keys)
    # Dealt out once, for the summary of the bins and for the windows inside them.
    ev = spread(_not_null(events, [*keys, "pos"]).withColumn("_bin", _bin("pos", bin_width)), *keys, "_bin")
    per_bin = ev.groupBy(*keys, "_bin").agg(F.sum("delta").alias("_bin_delta"),
                                           F.min("pos").alias("_bin_first"))
    over_bins = Window.partitionBy(*keys).orderBy("_bin")
    carry = per_bin.select(
        *keys, "_bin",
        F.coalesce(F.sum("_bin_delta").over(
            over_bins.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")).alias("_offset"),
        F.lead("_bin_first").over(over_bins).alias("_next_first"),
    )
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("pos")
    out = ev.join(carry, on=[*keys, "_bin"]).select(
        *keys,
        F.col("pos").alias("start"),
        (F.coalesce(F.lead("pos").over(in_bin), F.col("_next_first")) - 1).alias("end"),
        (F.col("_offset") + F.sum("delta").over(
            in_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("coverage"),
    )
    return out.where(F.col("end").isNotNull())


def merge_adjacent(intervals: DataFrame, keys, bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Merge each interval into the previous one when ``previous end + 1 = start``.

    Rows are taken per key in ``(start, end)`` order; an interval joins the
    region of the row right before it when that row's ``end + 1`` equals its
    ``start``.  Overlap alone does not join, and repeated rows stay separate
    regions.  This equals a sequential fold over the sorted rows, but the
    order is only needed inside bins of ``start``: the first row of a bin
    looks at the last row of the previous non-empty bin through the bin
    summary, and region ids are carried across bins the same way.

    Output: ``keys..., start, end``, one row per region.
    """
    keys = list(keys)
    rows = (_not_null(intervals.select(*keys, "start", "end"), [*keys, "start", "end"])
            .withColumn("_bin", _bin("start", bin_width)))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("start", "end")
    rows = (rows
            .withColumn("_rn", F.row_number().over(in_bin))
            .withColumn("_prev_end", F.lag("end").over(in_bin)))
    rows = rows.withColumn("_rid", F.col("_bin") * F.lit(_ROW_BITS) + F.col("_rn"))
    local_break = (F.col("_rn") > 1) & (F.col("_prev_end") + 1 != F.col("start"))
    per_bin = rows.groupBy(*keys, "_bin").agg(
        F.max(F.struct("start", "end")).getField("end").alias("_last_end"),
        F.min("start").alias("_first_start"),
        F.max(F.when(local_break, F.col("_rid"))).alias("_local_break"),
    )
    over_bins = Window.partitionBy(*keys).orderBy("_bin")
    prev_last = F.lag("_last_end").over(over_bins)
    per_bin = per_bin.withColumn(
        "_first_break", prev_last.isNull() | (prev_last + 1 != F.col("_first_start")))
    per_bin = per_bin.withColumn(
        "_bin_break", F.greatest(F.col("_local_break"),
                                 F.when(F.col("_first_break"), F.col("_bin") * F.lit(_ROW_BITS) + 1)))
    carry = per_bin.select(
        *keys, "_bin", "_first_break",
        F.max("_bin_break").over(over_bins.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = rows.join(carry, on=[*keys, "_bin"])
    is_break = F.when(F.col("_rn") == 1, F.col("_first_break")).otherwise(
        F.col("_prev_end") + 1 != F.col("start"))
    # Order by the row number, not by (start, end): equal rows must keep the
    # order in which their break flags were computed.
    by_row = Window.partitionBy(*keys, "_bin").orderBy("_rn")
    joined = joined.withColumn("_region", F.greatest(
        F.col("_carry"),
        F.max(F.when(is_break, F.col("_rid"))).over(
            by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (joined.groupBy(*keys, "_region")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("_region"))


def merge_overlapping(intervals: DataFrame, keys, weight: str | None = None,
                      bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Union of intervals: maximal runs of positions covered by at least one row.

    Overlapping and touching (``end + 1 = start``) intervals form one region.
    Computed from coverage: depth changes, runs of equal depth, then runs with
    depth above 0 merged.  Output: ``keys..., start, end``.
    """
    from .reads import interval_events

    keys = list(keys)
    ev = interval_events(intervals.where(F.col("start") <= F.col("end")), keys, weight)
    covered = depth_blocks(ev, keys, bin_width).where(F.col("coverage") > 0)
    # The covered runs are disjoint, so touching ones are joined through their
    # cancelling border events: the runs of count 1 are the merged regions.
    return (depth_blocks(interval_events(covered, keys), keys, bin_width)
            .where(F.col("coverage") == 1)
            .select(*keys, "start", "end"))
