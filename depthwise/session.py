"""Session settings and the shared work folder.

The library never picks a machine-local scratch folder on a cluster: jobs that
need to persist intermediate tables or streaming progress use the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is missing
and Spark runs in local mode (tests, laptops) does the library create a folder
of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: adaptive execution re-plans joins from the
# sizes measured at run time (small sides become broadcasts only when they
# measure below the threshold), splits skewed shuffle partitions and
# coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Dropping repeated reads and adding up their depth changes takes about half a kilobyte of memory a read.
ROWS_PER_TASK = 500_000

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20


def build_session(master: str | None = None, app_name: str = "depthwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def deal_by_size(rows: DataFrame) -> DataFrame:
    """``rows`` as they are, with at least one shuffle partition for each ``ROWS_PER_TASK`` of them.

    A session has the same number of shuffle partitions for every table, so the memory of a task grows with the
    table. Here ``spark.sql.shuffle.partitions`` is raised where the rows need it, never lowered, for the queries
    that the session runs from then on; adaptive execution joins what turns out to be small. The rows of a Parquet
    table are counted from its footers.
    """
    conf = rows.sparkSession.conf
    needed = -(-rows.count() // ROWS_PER_TASK)
    if needed > int(conf.get(SHUFFLE_PARTITIONS)):
        conf.set(SHUFFLE_PARTITIONS, str(needed))
    return rows


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over all of ``spark.sql.shuffle.partitions``.

    Adaptive execution joins the partitions of other shuffles up to a size in
    compressed bytes, which a task's hash tables and sorts can exceed twenty
    times, and which says nothing of the rows that a task makes of them.  Use
    it before steps that hold or make many rows.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *columns)


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes that Spark hands to Python at a time, unless the session has a limit of its own.

    Spark counts rows only: ten thousand long texts take tens of megabytes, several times over, in the executor
    and in each of its Python workers.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run of a job.

    The folder comes from ``spark.checkpoint.dir``.  If it is unset and the
    session is local, a folder is created and registered as the checkpoint
    folder, so later calls and ``DataFrame.checkpoint`` share it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="depthwise-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
