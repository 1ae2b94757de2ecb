"""Bounded samples of labelled rows to learn from, and rows held out of learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Number of the fold of a document: the CRC-32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` rows of a table with a doc_id, chosen by a hash of the id: the same ones on every run."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most)


def even_sample(rows: DataFrame, most: int, by: str) -> DataFrame:
    """Like `bounded_sample`, but shared out evenly among the values of the column `by`.

    Values with fewer rows than their share keep all of them, and leave the rest of it to the others.
    """
    counts = sorted((r["count"], r[by]) for r in rows.groupBy(by).count().collect())
    left, spread = most, []
    for i, (count, value) in enumerate(counts):
        share = min(count, max(1, left // (len(counts) - i)))
        left -= share
        spread.append((value, 0.0 if share == count else count / share))
    if not spread:
        return rows.limit(0)
    # The hash times this factor is below 2 ** 63 for about as many rows of each value as its share.
    factors = F.broadcast(rows.sparkSession.createDataFrame(spread, f"`{by}` string, _factor double"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 1) * F.col("_factor")
    return rows.join(factors, by).orderBy(place, "doc_id").limit(most).select(*rows.columns)
