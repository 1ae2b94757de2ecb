"""Overlap (range) join of interval tables as a binned equi-join.

Spark plans a join on ``contigName`` plus inequalities as one hash key per
contig, which puts a whole chromosome into one task and compares all pairs in
it.  Here both sides are copied into the fixed-width position bins they touch,
joined on ``(keys, bin)`` and filtered by the overlap predicate.  A pair meets
in every bin both intervals touch, so it is kept only in its *home* bin, the
bin of the later start; this yields each overlapping pair exactly once
without a ``distinct`` (which would also drop genuine duplicate rows).

Adaptive execution sees the measured size of both sides: a small side is
broadcast, otherwise it is a sort-merge join whose skewed bins are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bin width for overlap joins.  Short intervals (reads, baits,
# exons) touch one or two bins; long ones (genes) are copied once per bin.
OVERLAP_BIN_WIDTH = 1 << 14

# Largest binned side that an explicitly requested broadcast may send to
# every executor (128 MiB).
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def binned_side_bytes(df: DataFrame, lo: str, hi: str, width: int) -> int:
    """Bytes of ``df`` once copied into every bin its intervals touch.

    Measured, not estimated: one aggregation counts the binned rows (an
    interval touching k bins becomes k rows), times the fixed row width of
    the columns (strings at Spark's default width).  It runs over the side
    that is meant to be small.
    """
    n = df.select(F.sum(F.floor(F.col(hi) / F.lit(width)) - F.floor(F.col(lo) / F.lit(width)) + 1)).first()[0]
    # Spark's default width of the row's columns, plus the bin and a row header.
    width_bytes = 8 + 8 + int(df._jdf.schema().defaultSize())
    return int(n or 0) * width_bytes


def _binned(df: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    w = F.lit(width)
    first = F.floor(F.least(F.col(lo), F.col(hi)) / w)
    last = F.floor(F.greatest(F.col(lo), F.col(hi)) / w)
    return df.withColumn("_bin", F.explode(F.sequence(first, last)))


def overlap_join(left: DataFrame, right: DataFrame, keys=("contigName",), *,
                 min_overlap: int = 1, max_gap: int = 0,
                 left_bounds: tuple[str, str] | None = None,
                 right_bounds: tuple[str, str] | None = None,
                 intersection: bool = True,
                 bin_width: int = OVERLAP_BIN_WIDTH,
                 broadcast: str | None = None,
                 max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Pairs of rows with equal keys whose closed intervals overlap.

    Both inputs have ``keys``, ``start`` and ``end``; their other columns
    must not clash and are all carried to the output.  Two rows pair up when
    ``left.start <= right.end + max_gap`` and ``right.start - max_gap <= left.end``;
    with ``max_gap = 0`` they must also share at least ``min_overlap`` positions.

    Output: keys, the other columns of both sides, and

    * ``start, end``: the shared part (later start, earlier end) when
      ``intersection`` is true,
    * each side's own bounds under the names in ``left_bounds`` /
      ``right_bounds`` when given.

    ``broadcast="left"`` or ``"right"`` asks for that side to be broadcast.
    The side's binned size is measured first (``binned_side_bytes``) and the
    hint is given only when it is at most ``max_broadcast_bytes``; otherwise
    the join is left to adaptive execution, as it is by default.
    """
    keys = list(keys)
    gap = int(max_gap)
    if gap < 0:
        raise ValueError("max_gap must be >= 0")
    if broadcast not in (None, "left", "right"):
        raise ValueError("broadcast must be None, 'left' or 'right'")
    l_cols = [c for c in left.columns if c not in keys + ["start", "end"]]
    r_cols = [c for c in right.columns if c not in keys + ["start", "end"]]
    clash = set(l_cols) & set(r_cols)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")

    lft = (left.where(F.col("start").isNotNull() & F.col("end").isNotNull())
           .withColumnRenamed("start", "_ls").withColumnRenamed("end", "_le"))
    rgt = (right.where(F.col("start").isNotNull() & F.col("end").isNotNull())
           .withColumnRenamed("start", "_rs").withColumnRenamed("end", "_re")
           .withColumn("_rs_w", F.col("_rs") - gap).withColumn("_re_w", F.col("_re") + gap))
    lb = _binned(lft, "_ls", "_le", bin_width)
    rb = _binned(rgt, "_rs_w", "_re_w", bin_width)
    if broadcast == "left" and binned_side_bytes(lft, "_ls", "_le", bin_width) <= max_broadcast_bytes:
        lb = F.broadcast(lb)
    if broadcast == "right" and binned_side_bytes(rgt, "_rs_w", "_re_w", bin_width) <= max_broadcast_bytes:
        rb = F.broadcast(rb)

    home = F.floor(F.greatest(F.col("_ls"), F.col("_rs_w")) / F.lit(bin_width))
    cond = ((F.col("_ls") <= F.col("_re_w")) & (F.col("_rs_w") <= F.col("_le"))
            & (F.col("_bin") == home))
    if gap == 0 and min_overlap > 1:
        cond = cond & (F.least("_le", "_re") - F.greatest("_ls", "_rs") + 1 >= min_overlap)
    pairs = lb.join(rb, on=[*keys, "_bin"]).where(cond)

    out = [F.col(k) for k in keys] + [F.col(c) for c in l_cols] + [F.col(c) for c in r_cols]
    if intersection:
        out += [F.greatest("_ls", "_rs").alias("start"), F.least("_le", "_re").alias("end")]
    if left_bounds:
        out += [F.col("_ls").alias(left_bounds[0]), F.col("_le").alias(left_bounds[1])]
    if right_bounds:
        out += [F.col("_rs").alias(right_bounds[0]), F.col("_re").alias(right_bounds[1])]
    return pairs.select(*out)
