"""Contig-name normalisation and interval column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_contig(name) -> Column:
    """Add a ``chr`` prefix unless the name already starts with ``chr``.

    The test is case-sensitive, so ``Chr1`` becomes ``chrChr1``; null stays null.
    """
    c = _col(name)
    return F.when(c.startswith("chr"), c).otherwise(F.concat(F.lit("chr"), c))


def raw_contig_names(contig: str) -> list[str]:
    """The spellings that ``normalize_contig`` turns into ``contig``, for filters that a file scan can use."""
    bare = contig.removeprefix("chr")
    if bare == contig:
        return []
    return [contig] if bare.startswith("chr") else [contig, bare]


def interval_length(start="start", end="end", closed: bool = False) -> Column:
    """Length of an interval as the summaries count it: ``end - start``.

    Bounds are closed, so this is one less than the number of positions; the
    summaries keep that convention by default (a one-base overlap has length
    0, and each cut between two touching pieces loses one).  ``closed=True``
    counts positions instead, ``end - start + 1``.
    """
    length = _col(end) - _col(start)
    return length + F.lit(1) if closed else length


def positions(start="start", end="end") -> Column:
    """Number of positions of a closed interval, ``end - start + 1``, as a long."""
    return (_col(end).cast("long") - _col(start).cast("long") + F.lit(1))
