"""From alignment records to aligned stretches and depth-change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cigar import DEPTH_FLAG_MASK, aligned_stretches, is_usable
from ..functions.contigs import normalize_contig
from ..session import spread


def distinct_reads(alignments: DataFrame, *columns: str) -> DataFrame:
    """One row per read: repeated records are exact copies, so any copy serves.

    Copies of a read are equal in every column, so the distinct rows of the
    projected columns are exactly one row per ``read_id``.  This plans as a
    hash aggregate on grouping keys only (no sort), and it lets a filter on
    ``sample_id`` pass through to the Parquet scan.  The shuffle is hashed on
    the read and so spreads evenly whatever the sample or contig skew.  It
    comes first, as few reads are repeated: combining them before it would
    hold every read of a file split in memory and drop hardly any.
    """
    cols = ["read_id"] + [c for c in columns if c != "read_id"]
    return spread(alignments.select(*cols), "read_id").distinct()


def usable_reads(alignments: DataFrame, mask: int = DEPTH_FLAG_MASK, extra=()) -> DataFrame:
    """Records that count toward depth, once per ``read_id``.

    Drops records with a masked flag bit (default 1796: unmapped, secondary,
    QC fail, duplicate), without contig or position, with a position below 1
    or with a missing or ``*`` CIGAR.  Columns: ``read_id, sample_id,
    contigName, pos, cigar`` and those named in ``extra``.  The filter runs
    before the de-duplication shuffle and is pushed into the Parquet scan
    where it can be.
    """
    kept = alignments.where(is_usable(mask=mask))
    return (distinct_reads(kept, "sample_id", "contig", "pos", "cigar", *extra)
            .select("read_id", "sample_id", normalize_contig("contig").alias("contigName"),
                    "pos", "cigar", *extra))


def aligned_blocks(reads: DataFrame, extra=()) -> DataFrame:
    """One row per read and maximal stretch of reference positions it covers.

    Input: usable reads (``read_id, sample_id, contigName, pos, cigar``).
    Output: ``read_id, sample_id, contigName, block, start, end`` with closed,
    1-based bounds and ``block`` the 0-based order along the read, then the
    columns named in ``extra``.  Narrow: no shuffle, the CIGAR walk is a
    JVM-side array expression.
    """
    return (reads
            .select("read_id", "sample_id", "contigName", *extra,
                    F.posexplode(aligned_stretches("pos", "cigar")).alias("block", "s"))
            .select("read_id", "sample_id", "contigName", "block",
                    F.col("s.start").alias("start"), F.col("s.end").alias("end"), *extra))


def stretch_counts(blocks: DataFrame) -> DataFrame:
    """Distinct aligned stretches with the number of reads that have each, as ``coverage``.

    Sums of depth over positions need no depth blocks: every stretch adds its
    own positions.  Equal stretches are counted before they move, so a hot
    contig shrinks to its distinct stretches first.
    """
    return (blocks.groupBy("sample_id", "contigName", "start", "end")
            .agg(F.count(F.lit(1)).alias("coverage")))


def interval_events(intervals: DataFrame, keys, weight=None) -> DataFrame:
    """Net depth change per key and position from closed intervals.

    Each interval adds ``+weight`` at ``start`` and ``-weight`` at ``end + 1``.
    The aggregation combines map-side before the shuffle, so a hot region
    (thousands of reads starting at the same few positions) collapses to one
    row per position before it moves.  Positions whose changes cancel out are
    dropped.  Output: ``keys..., pos, delta`` (delta is a long).
    """
    keys = list(keys)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    ev = intervals.select(*keys, F.inline(F.array(
        F.struct(F.col("start").alias("pos"), w.alias("delta")),
        F.struct((F.col("end") + 1).alias("pos"), (-w).alias("delta")),
    )))
    return (ev.groupBy(*keys, "pos").agg(F.sum("delta").alias("delta"))
            .where(F.col("delta") != 0))


def depth_events(blocks: DataFrame) -> DataFrame:
    """Per sample, contig and position, the net change of read depth."""
    return interval_events(blocks, ["sample_id", "contigName"])
