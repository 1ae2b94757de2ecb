"""Depth blocks kept up to date while alignment records stream in.

The stream keeps only what depth needs: usable records, de-duplicated on
``(sample_id, read_id)`` with streaming state and turned into aligned
stretches.  Depth changes commute, so the order and grouping in which records
arrive (late ones included) does not matter.

Changes are stored as segments: folders with one row per changed position.
Batch ``n`` (from 1) writes one segment that sums the last ``lowbit(n)``
batches, its own and those of older segments, as in a binary indexed tree.
So ``n`` batches are covered by at most ``log2(n) + 1`` segments, a change is
rewritten at most that often, and a refresh reads those few segments instead
of one set of rows for every batch that ever came.

A segment is written to a new folder and counts once Spark has marked it as
complete.  A batch that runs again after a failure writes an equal segment, of
which one is read, so a restart neither loses nor repeats changes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cigar import is_usable
from ..functions.contigs import normalize_contig
from ..operators.reads import aligned_blocks, depth_events
from ..operators.scan import depth_blocks
from ..session import work_dir
from ..sources.tables import ALIGNMENTS_SCHEMA
from .paths import stream_path

KEYS = ["sample_id", "contigName"]
SEGMENT_SCHEMA = "sample_id string, contigName string, pos int, delta long"


def stretch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Aligned stretches of usable, de-duplicated records arriving in ``source``."""
    reader = spark.readStream.schema(ALIGNMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(stream_path(spark, source))
    reads = (raw.where(is_usable())
             .select("read_id", "sample_id", normalize_contig("contig").alias("contigName"), "pos", "cigar")
             .dropDuplicates(["sample_id", "read_id"]))
    return aligned_blocks(reads)


def covering(n: int, after: int = 0) -> list[int]:
    """The segments that together hold the changes of batches ``after + 1`` to ``n``."""
    found = []
    while n > after:
        found.append(n)
        n -= n & -n
    return found


def _segments(spark: SparkSession, log_path: str) -> dict[int, str]:
    """Complete segments by the number of their last batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(log_path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    return {int(name.split("-")[1]): os.path.join(log_path, name) for name in names
            if name.startswith("segment-") and fs.exists(path(os.path.join(log_path, name, "_SUCCESS")))}


def _net_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS, "pos").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)


def add_changes(stretches: DataFrame, batch_id: int, log_path: str) -> None:
    """Write the segment of one batch: its own depth changes and those of the segments it replaces."""
    spark, n = stretches.sparkSession, batch_id + 1
    changes = depth_events(stretches)
    older = covering(n - 1, after=n - (n & -n))
    if older:
        done = _segments(spark, log_path)
        stored = spark.read.schema(SEGMENT_SCHEMA).parquet(*[done[k] for k in older])
        changes = _net_changes(changes.unionByName(stored))
    changes.write.parquet(os.path.join(log_path, f"segment-{n}-{uuid.uuid4().hex[:12]}"))


def start_event_log(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start adding depth changes to the log; returns the streaming query."""
    w = (stretch_stream(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(lambda batch, batch_id: add_changes(batch, batch_id, log_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_blocks(spark: SparkSession, log_path: str) -> DataFrame:
    """Depth blocks from every batch added to the log so far."""
    done = _segments(spark, log_path)
    if not done:
        return depth_blocks(spark.createDataFrame([], SEGMENT_SCHEMA), KEYS)
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(*[done[k] for k in covering(max(done))])
    return depth_blocks(_net_changes(stored), KEYS)


def run_coverage_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> str:
    """Process everything available in ``source`` into the log of depth changes; returns its path."""
    log_path = os.path.join(out_dir, "depth_changes")
    q = start_event_log(spark, source, log_path, os.path.join(out_dir, "_checkpoint"),
                        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return log_path


def stream_coverage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the alignments table and return the depth blocks maintained from it."""
    out = work_dir(spark, "stream-coverage")
    return current_blocks(spark, run_coverage_stream(spark, os.path.join(folder, "alignments.parquet"), out))
