"""Regions of low depth that short spikes don't break up and short dips don't create.

Every position of a covered range is labelled low or normal. A label that disagrees with the depth costs 1, and so
does nothing else but a change of labels between neighbours, which costs a fixed price; the cheapest labelling counts.

From the right, each run of positions only passes on how much dearer it would be to say low than normal: it adds its
length (negative for low runs) and cuts the sum to the price of a change, since changing costs no more than that.
Such functions, "add, then cut to a range", can be joined to one of the same kind. So runs are joined within small
bins, bins within larger ones, and what comes from the right is handed down again: no step sees more than one bin,
however often the depth crosses the threshold. From the left, a run then takes the label that the sum decides, or
that of the run before if it decides none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .coverage import SAMPLE_KEYS
from .reads import interval_events
from .scan import SCAN_BIN_WIDTH, depth_blocks

#: Positions in the smallest bins, then bins in each larger one. Together they span every 32-bit position.
BINS = (2048, 1024, 1024)
_ANY = 1 << 60
_LOW, _NORMAL = 0, 1


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared work folder: later steps use them several times and plan from there."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _cut(value: Column, low: Column, high: Column) -> Column:
    return F.greatest(low, F.least(high, value))


def _from_the_right(functions: DataFrame, keys: Sequence[str], bins: Sequence[int]) -> DataFrame:
    """What each function gets from those at larger places: columns keys, at and x.

    A row of `functions` (keys, at, add, low, high) adds a number and cuts the sum to a range.
    """
    width, *larger = bins
    packed = functions.groupBy(*keys, F.floor(F.col("at") / width).alias("bin")) \
        .agg(F.sort_array(F.collect_list(F.struct("at", "add", "low", "high")), asc=False).alias("f"))
    if larger:
        joined = F.aggregate("f", F.struct(*[F.lit(v).cast("long").alias(n) for n, v in
                                             (("add", 0), ("low", -_ANY), ("high", _ANY))]),
                             lambda s, f: F.struct((s.add + f.add).alias("add"), _cut(s.low + f.add, f.low, f.high).alias("low"),
                                                   _cut(s.high + f.add, f.low, f.high).alias("high")))
        whole = packed.select(*keys, F.col("bin").alias("at"), joined.alias("f")).select(*keys, "at", "f.*")
        carried = _from_the_right(whole, keys, larger).withColumnRenamed("at", "bin")
        packed = packed.join(carried, [*keys, "bin"])
    else:
        packed = packed.withColumn("x", F.lit(0).cast("long"))
    start = F.struct(F.col("x").alias("x"), F.array().cast("array<struct<at:bigint,x:bigint>>").alias("given"))
    given = F.aggregate("f", start, lambda s, f: F.struct(
        _cut(s.x + f.add, f.low, f.high).alias("x"),
        F.concat(s.given, F.array(F.struct(f["at"].alias("at"), s.x.alias("x")))).alias("given")), lambda s: s.given)
    return packed.select(*keys, F.explode(given).alias("r")).select(*keys, "r.at", "r.x")


def _running_max(rows: DataFrame, keys: Sequence[str], value: Column, name: str, width: int) -> DataFrame:
    """Add the largest `value` of the rows of a key up to each row, by `start`, as column `name`."""
    rows = rows.withColumn("_bin", F.floor(F.col("start") / width)).withColumn("_value", value)
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, "_bin").agg(F.max("_value").alias("_most")) \
        .select(*keys, "_bin", F.max("_most").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, "_bin").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(carry, [*keys, "_bin"]) \
        .withColumn(name, F.greatest("_carry", F.max("_value").over(inside))).drop("_bin", "_value", "_carry")


def smoothed_low_regions(blocks: DataFrame, threshold: int, price: int, bins: Sequence[int] = BINS,
                         scan_width: int = SCAN_BIN_WIDTH) -> DataFrame:
    """Per sample and contig, maximal runs of positions that the cheapest labelling calls low.

    `blocks` are depth blocks that tile covered ranges, `price` is the cost of a change of labels. Of equally cheap
    labellings, the one counts that says normal where they first differ. `low_positions` is how many positions of
    a region have depth below the threshold. Bins don't change the result.
    """
    keys = list(SAMPLE_KEYS)
    low = F.col("coverage") < threshold
    runs = depth_blocks(interval_events(blocks.withColumn("_w", F.when(low, 2).otherwise(1)), keys, "_w"), keys, scan_width)
    length = F.col("end").cast("long") - F.col("start") + 1
    runs = runs.where("coverage > 0").select(*keys, "start", "end", F.when(F.col("coverage") == 2, -length).otherwise(length).alias("add"))
    runs = _stored(runs, "depth-runs")
    functions = runs.select(*keys, F.col("start").cast("long").alias("at"), "add", F.lit(-price).cast("long").alias("low"),
                            F.lit(price).cast("long").alias("high"))
    right = _from_the_right(functions, keys, bins).withColumnRenamed("at", "start")
    first = runs.groupBy(*keys).agg(F.min("start").alias("first"))
    dearer = F.col("add") + F.col("x")
    label = F.when(dearer >= price, _NORMAL).when(dearer < -price, _LOW) \
        .when(F.col("start") == F.col("first"), F.when(dearer < 0, _LOW).otherwise(_NORMAL))
    runs = _stored(runs.join(right, [*keys, "start"]).join(first, keys).withColumn("label", label), "labelled-runs")
    # The last run that decides is the one with the largest start. Two bits behind it hold its label.
    decided = F.when(F.col("label").isNotNull(), 2 * F.col("start").cast("long") + F.col("label"))
    runs = _running_max(runs, keys, decided, "last", scan_width)
    # A region reaches from the last decision for normal to the next one, so that decision tells regions apart.
    runs = _running_max(runs, keys, F.when(F.col("label") == _NORMAL, F.col("start")), "region", scan_width)
    return runs.where(F.col("last") % 2 == _LOW).groupBy(*keys, "region") \
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum(F.greatest(-F.col("add"), F.lit(0))).alias("low_positions")) \
        .select(*keys, "start", "end", "low_positions")
