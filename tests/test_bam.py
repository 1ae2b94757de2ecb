"""BAM files: round trips of the alignments table, reads of regions, and what the format can't hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from depthwise.functions.contigs import normalize_contig
from depthwise.operators.coverage import coverage_blocks
from depthwise.session import work_dir
from depthwise.sinks.bam import write_bam
from depthwise.sources import bam
from depthwise.sources.bam import read_bam
from depthwise.sources.tables import ALIGNMENTS_SCHEMA, Tables

COLUMNS = [c for c in ALIGNMENTS_SCHEMA.fieldNames() if c != "loaded_at"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def written(spark, data_dir, request):
    alignments = Tables(spark, f"{data_dir}/{request.param}").alignments
    path = work_dir(spark, "bam")
    write_bam(spark, alignments, path)
    held = alignments.exceptAll(spark.read.parquet(f"{path}/quarantine")) \
        .withColumn("pos", F.nullif("pos", F.lit(0))).withColumn("cigar", F.nullif("cigar", F.lit("*"))).select(COLUMNS).cache()
    yield path, alignments, held
    held.unpersist()


def path_of(table) -> str:
    return table.inputFiles()[0]


def differences(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_round_trip_in_several_tasks(spark, written):
    path, alignments, held = written
    found = read_bam(spark, f"{path}/*.bam", split_bytes=5_000)
    if "odd" not in path_of(alignments):
        assert found.rdd.getNumPartitions() > held.select("file_id").distinct().count()
    assert differences(found.select(COLUMNS), held) == 0
    if spark.read.parquet(f"{path}/quarantine").isEmpty():
        assert differences(coverage_blocks(found), coverage_blocks(alignments)) == 0


@pytest.mark.parametrize(("start", "end"), [(1, 100_000), (1_000_000, 30_000_000), (5_000_000, 5_000_000), (1, 2**31 - 1)])
def test_region_equals_filter(spark, written, start, end):
    path, _, held = written
    lengths = F.regexp_extract_all("cigar", F.lit("([0-9]+)[MDN=X]"), F.lit(1))
    span = F.greatest(F.lit(1), F.coalesce(F.aggregate(lengths, F.lit(0).cast("long"), lambda n, x: n + x.cast("long")), F.lit(1)))
    wanted = held.where((normalize_contig("contig") == "chr1") & (F.col("pos") <= end) & (F.col("pos") + span > start))
    assert differences(read_bam(spark, path, region=("chr1", start, end)).select(COLUMNS), wanted) == 0


def test_region_reads_few_blocks(spark, data_dir, monkeypatch):
    path = work_dir(spark, "bam")
    write_bam(spark, Tables(spark, f"{data_dir}/sf0.01").alignments.withColumn("file_id", F.lit(1).cast("long")), path)
    read = []
    blocks = bam.read_blocks

    def counted(file, *offsets):
        for at, data in blocks(file, *offsets):
            read.append(at)
            yield at, data

    monkeypatch.setattr(bam, "read_blocks", counted)
    reader = bam.BamReader({"path": path, "contig": "chr1", "start": "1000000", "end": "1100000"})
    for part in reader.partitions():
        assert list(reader.read(part)) is not None
    regional, read[:] = len(read), []
    reader = bam.BamReader({"path": path})
    for part in reader.partitions():
        assert list(reader.read(part))
    assert regional < len(read) / 8


def test_odd_records(spark):
    """Made-up records at the limits of the format, and beyond."""
    def row(read_id, **other):
        values = {"file_id": 1, "sample_id": "S é", "read_name": "r", "flags": 0, "contig": "1", "pos": 5, "mapq": 0, "cigar": "5M"}
        return tuple({**values, "read_id": read_id, **other}.get(c) for c in ALIGNMENTS_SCHEMA.fieldNames())

    good = [row(1, read_name="!" * 254), row(-(2**63), flags=65535, mapq=254, read_group=""), row(3, contig=None, pos=None, cigar=None),
            row(4, pos=2**31 - 1, cigar="268435455N" * 9), row(5, cigar="1M1D" * 40_000), row(5, cigar="1M1D" * 40_000),
            row(6, file_id=2, contig=None), row(7, mapq=None, contig="HLA*01:01")]
    bad = [row(10, read_name=n) for n in ("", "a@b", "a b", "é", "x" * 255, None)] + [
        row(11, flags=-1), row(11, flags=65536), row(11, mapq=255), row(11, pos=-1), row(11, contig="*"), row(11, contig=""),
        row(11, cigar="268435456M"), row(11, cigar="5"), row(11, cigar=""), row(11, cigar="5M\n"), row(11, read_name="r\n")]
    path = work_dir(spark, "bam")
    assert write_bam(spark, spark.createDataFrame(good + bad, ALIGNMENTS_SCHEMA), path) == 2
    found = read_bam(spark, path).collect()
    assert sorted(map(repr, (tuple(r)[:10] for r in found))) == sorted(map(repr, (r[:10] for r in good)))
    assert spark.read.parquet(f"{path}/quarantine").count() == len(bad)
    assert {r.read_id for r in read_bam(spark, path, region=("chr1", 20_000, 20_000)).collect()} == {5}
    assert sorted(os.listdir(path.removeprefix("file:"))) == ["1.bam", "1.bam.csi", "2.bam", "2.bam.csi", "quarantine"]


def test_no_alignments(spark):
    path = work_dir(spark, "bam")
    assert write_bam(spark, spark.createDataFrame([], ALIGNMENTS_SCHEMA), path) == 0
    with pytest.raises(Exception, match="bam"):
        read_bam(spark, f"{path}/*.bam").count()
