"""Read depth: blocks, bases, windows, padding, ranges and threshold filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cigar import is_usable
from ..functions.contigs import normalize_contig, raw_contig_names
from ..session import spread
from .reads import aligned_blocks, depth_events, interval_events, usable_reads
from .scan import SCAN_BIN_WIDTH, depth_blocks
from .summaries import every_sample, sample_list

SAMPLE_KEYS = ("sample_id", "contigName")

# What a position is fit for, worst first.
CALL_STATES = ("no_coverage", "low_coverage", "poor_mapping", "callable")


def coverage_blocks_from_blocks(blocks: DataFrame, bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Depth blocks from aligned read stretches (``sample_id, contigName, start, end``)."""
    return depth_blocks(depth_events(blocks), SAMPLE_KEYS, bin_width)


def coverage_blocks(alignments: DataFrame, bin_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Per sample and contig, maximal runs of equal read depth.

    Depth at a position is the number of aligned stretches of usable reads
    (each ``read_id`` once) that contain it.  Rows tile each sample's covered
    range on a contig, from its first to its last covered position, runs of
    depth 0 in between included.  Columns: ``sample_id, contigName, start,
    end, coverage`` (coverage is a 64-bit count).
    """
    return coverage_blocks_from_blocks(aligned_blocks(usable_reads(alignments)), bin_width)


def coverage_bases(blocks: DataFrame, piece: int = SCAN_BIN_WIDTH) -> DataFrame:
    """One row per position of each covered range with its depth.

    Blocks are first cut into pieces of at most ``piece`` positions, which are
    dealt over all tasks, so that a long gap between reads is neither one
    array in memory nor the work of one task.
    """
    last = F.least(F.col("end").cast("long"), F.col("from") + piece - 1)
    pieces = blocks.select("sample_id", "contigName", "end", "coverage",
                           F.explode(F.sequence(F.col("start").cast("long"), F.col("end").cast("long"),
                                                F.lit(piece).cast("long"))).alias("from"))
    pos = F.explode(F.sequence(F.col("from").cast("int"), last.cast("int"))).alias("pos")
    return spread(pieces, "sample_id", "contigName", "from").select("sample_id", "contigName", pos, "coverage")


def coverage_windows(blocks: DataFrame, length: int) -> DataFrame:
    """Mean depth per fixed-length window ``[w*L, (w+1)*L - 1]``.

    Each block is split at window edges; the mean weighs every position of
    the covered range inside the window once (positions outside the covered
    range do not count).  The mean is one division of two integer sums.
    """
    if not isinstance(length, int) or length <= 0:
        raise ValueError(f"window length must be a positive integer, got {length!r}")
    L = F.lit(length)
    pieces = blocks.select(
        "sample_id", "contigName", "start", "end", "coverage",
        F.explode(F.sequence(F.floor(F.col("start") / L), F.floor(F.col("end") / L))).alias("w"))
    w_start = F.col("w") * L
    overlap = (F.least(F.col("end").cast("long"), w_start + L - 1)
               - F.greatest(F.col("start").cast("long"), w_start) + 1)
    return (pieces.groupBy("sample_id", "contigName", "w")
            .agg(F.sum(F.col("coverage") * overlap).alias("_depth"), F.sum(overlap).alias("_n"))
            .select("sample_id", "contigName",
                    (F.col("w") * L).cast("int").alias("start"),
                    (F.col("w") * L + L - 1).cast("int").alias("end"),
                    (F.col("_depth") / F.col("_n")).alias("mean")))


def window_figures(blocks: DataFrame, length: int) -> DataFrame:
    """Per window of ``length`` positions that shares some with a covered range: the number of these positions, and
    the sum, the least and the greatest of their depths (``n_positions, depth, min_depth, max_depth``)."""
    first, last = (F.floor(F.col(c) / length) for c in ("start", "end"))
    pieces = blocks.select(*SAMPLE_KEYS, "start", "end", "coverage", F.explode(F.sequence(first, last)).alias("w"))
    n = (F.least(F.col("end").cast("long"), (F.col("w") + 1) * length - 1)
         - F.greatest(F.col("start").cast("long"), F.col("w") * length) + 1)
    return (pieces.groupBy(*SAMPLE_KEYS, "w")
            .agg(F.sum(n).alias("n_positions"), F.sum(F.col("coverage") * n).alias("depth"),
                 F.min("coverage").alias("min_depth"), F.max("coverage").alias("max_depth")))


def wider_windows(figures: DataFrame, times: int) -> DataFrame:
    """The figures of windows that each join ``times`` of the given ones."""
    return (figures.groupBy(*SAMPLE_KEYS, F.floor(F.col("w") / times).alias("w"))
            .agg(F.sum("n_positions").alias("n_positions"), F.sum("depth").alias("depth"),
                 F.min("min_depth").alias("min_depth"), F.max("max_depth").alias("max_depth")))


def contig_ranges(aligned: DataFrame) -> DataFrame:
    """Per sample and contig: first and last covered position and the number of reads.

    Every read with a stretch has a stretch 0, so counting those counts the
    distinct reads without a distinct aggregate.
    """
    return (aligned.groupBy("sample_id", "contigName")
            .agg(F.min("start").alias("first"), F.max("end").alias("last"),
                 F.count(F.when(F.col("block") == 0, True)).alias("n_reads")))


def covered_ranges(blocks: DataFrame) -> DataFrame:
    """Per sample and contig, the first and last position of its depth blocks."""
    return (blocks.groupBy("sample_id", "contigName")
            .agg(F.min("start").alias("first"), F.max("end").alias("last")))


def pad_to_contig(blocks: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add zero-depth blocks from 1 to the first and from the last to the contig end.

    ``contigs`` has ``contig_name, length``.  Contigs absent from it get no
    padding; contigs a sample has no reads on get no rows.
    """
    lengths = contigs.select(F.col("contig_name").alias("contigName"), "length")
    ranges = covered_ranges(blocks).join(lengths, "contigName")
    head = ranges.where(F.col("first") > 1).select(
        "sample_id", "contigName", F.lit(1).alias("start"), (F.col("first") - 1).alias("end"))
    tail = ranges.where(F.col("last") < F.col("length")).select(
        "sample_id", "contigName", (F.col("last") + 1).alias("start"),
        F.col("length").cast("int").alias("end"))
    pads = head.unionByName(tail).withColumn("coverage", F.lit(0).cast("long"))
    return blocks.unionByName(pads)


def interval_blocks(alignments: DataFrame, contig: str, start: int, end: int) -> DataFrame:
    """The depth blocks of every sample on one contig, cut to ``[start, end]``.

    Equal to cutting ``coverage_blocks``, but only reads that begin by ``end``
    are de-duplicated and scanned; the filters on the raw contig names and the
    position reach the file scan.  Runs of depth 0 count as far as the
    sample's covered range goes, which one more pass over the contig's reads
    finds without a shuffle of reads.  In the scan the range counts 1 and each
    stretch 2, so a sum of ``2 * depth + 1`` tells depth 0 from no coverage.
    """
    here = alignments.where(F.col("contig").isin(raw_contig_names(contig)))
    # Repeated reads don't move a range's ends, so they may stay.
    placed = here.where(is_usable()).select("read_id", "sample_id", normalize_contig("contig").alias("contigName"),
                                            "pos", "cigar")
    ranges = (aligned_blocks(placed).groupBy(*SAMPLE_KEYS)
              .agg(F.greatest(F.min("start"), F.lit(start)).alias("start"),
                   F.least(F.max("end"), F.lit(end)).alias("end"))
              .where(F.col("start") <= F.col("end")))
    near = aligned_blocks(usable_reads(here.where(F.col("pos") <= end)))
    inside = (near.where((F.col("start") <= end) & (F.col("end") >= start))
              .select(*SAMPLE_KEYS, F.greatest("start", F.lit(start)).alias("start"),
                      F.least("end", F.lit(end)).alias("end")))
    both = ranges.withColumn("_w", F.lit(1)).unionByName(inside.withColumn("_w", F.lit(2)))
    return (depth_blocks(interval_events(both, SAMPLE_KEYS, "_w"), SAMPLE_KEYS)
            .where(F.col("coverage") > 0)
            .withColumn("coverage", F.shiftright("coverage", 1)))


def callable_regions(alignments: DataFrame, contigs: DataFrame, min_depth: int, min_mapq: int) -> DataFrame:
    """Every contig of every sample, tiled into maximal runs of one state of ``CALL_STATES``.

    A position has no coverage, depth below ``min_depth``, enough reads but
    fewer than ``min_depth`` with a mapping quality of ``min_mapq``, or is
    callable.  One scan sums both depths: a well mapped read also counts in
    the upper 32 bits.  A second one joins runs of equal state, whose changes
    cancel where they touch, and fills the contigs up.
    """
    stretches = aligned_blocks(usable_reads(alignments, extra=("mapq",)), extra=("mapq",))
    good = F.when(F.col("mapq") >= min_mapq, F.lit((1 << 32) + 1)).otherwise(F.lit(1))
    runs = depth_blocks(interval_events(stretches.withColumn("_w", good), SAMPLE_KEYS, "_w"), SAMPLE_KEYS)
    depth, well_mapped = F.col("coverage").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright("coverage", 32)
    state = (F.when(depth == 0, 0).when(depth < min_depth, 1).when(well_mapped < min_depth, 2).otherwise(3))
    whole = contigs.select(F.col("contig_name").alias("contigName"), F.col("length").cast("int").alias("length"))
    inside = (runs.withColumn("_w", state).where(F.col("_w") > 0).join(whole, "contigName")
              .where(F.col("start") <= F.col("length"))
              .select(*SAMPLE_KEYS, "start", F.least("end", "length").alias("end"), "_w"))
    grid = every_sample(sample_list(alignments), whole).select(
        *SAMPLE_KEYS, F.lit(1).alias("start"), F.col("length").alias("end"), F.lit(len(CALL_STATES)).alias("_w"))
    names = F.array(*[F.lit(s) for s in CALL_STATES])
    return (depth_blocks(interval_events(grid.unionByName(inside), SAMPLE_KEYS, "_w"), SAMPLE_KEYS)
            .where(F.col("coverage") >= len(CALL_STATES))
            .select(*SAMPLE_KEYS, "start", "end",
                    F.get(names, (F.col("coverage") - len(CALL_STATES)).cast("int")).alias("state")))


def low_blocks(blocks: DataFrame, threshold) -> DataFrame:
    """Blocks with depth strictly below the threshold (equal is not low)."""
    return blocks.where(F.col("coverage") < threshold)


def high_blocks(blocks: DataFrame, threshold) -> DataFrame:
    """Blocks with depth strictly above the threshold (equal is not high)."""
    return blocks.where(F.col("coverage") > threshold)


def merged_regions(blocks: DataFrame, keys=SAMPLE_KEYS) -> DataFrame:
    """Join blocks into regions where one ends right before the next starts.

    Depth blocks of one key never overlap, so joining touching ones gives the
    runs of positions that lie in some block: each block adds +1 at its start
    and -1 after its end, the two changes between touching blocks cancel out
    in the (map-side combined) event sum, and the runs of count 1 are the
    merged regions.  Only region borders survive the sum, so the ordered scan
    sorts a few rows per region instead of every block.  For intervals that
    may overlap use ``merge_adjacent``, which keeps overlapping ones apart.
    """
    keys = list(keys)
    return (depth_blocks(interval_events(blocks, keys), keys)
            .where(F.col("coverage") == 1)
            .select(*keys, "start", "end"))
