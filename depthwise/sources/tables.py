"""Readers for the quality-control tables, each with a declared schema.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema means a file with a drifted column type fails loudly
instead of being silently re-inferred, and Catalyst still prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import deal_by_size

ALIGNMENTS_SCHEMA = T.StructType([
    T.StructField("read_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("read_name", T.StringType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("contig", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("mapq", T.IntegerType()),
    T.StructField("cigar", T.StringType()),
    T.StructField("read_group", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ALIGNMENT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("run_number", T.IntegerType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("subject_code", T.StringType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("capture_kit", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("read_length", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

CONTIGS_SCHEMA = T.StructType([
    T.StructField("contig_name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("alias", T.StringType()),
    T.StructField("topology", T.StringType()),
    T.StructField("note", T.StringType()),
])

GTF_RECORDS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("seqname", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()),
    T.StructField("frame", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

GTF_TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

CAPTURE_TARGETS_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("contig", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()),
])

SCORE_TRACK_SCHEMA = T.StructType([
    T.StructField("contig", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("score", T.FloatType()),
])

SCHEMAS = {
    "alignments": ALIGNMENTS_SCHEMA,
    "alignment_files": ALIGNMENT_FILES_SCHEMA,
    "samples": SAMPLES_SCHEMA,
    "contigs": CONTIGS_SCHEMA,
    "gtf_records": GTF_RECORDS_SCHEMA,
    "gtf_text": GTF_TEXT_SCHEMA,
    "capture_targets": CAPTURE_TARGETS_SCHEMA,
    "score_track": SCORE_TRACK_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """The tables of one data folder, read lazily by name (``tables.alignments``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._dealt = False

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = read_table(self.spark, self.folder, name)
        if name == "alignments" and not self._dealt:
            # By far the largest table: shuffles get as many partitions as it needs.
            deal_by_size(rows)
            self._dealt = True
        return rows
