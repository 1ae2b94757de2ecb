"""What the batch jobs write, against rows worked out by hand."""

import csv
import os
import tempfile

import pytest

from depthwise.operators.coverage import interval_blocks
from depthwise.plans import coverage, jobs, sql_functions

from .helpers import RowTables, read


def feature(line, kind, start, end, strand, attributes):
    return {"line_id": line, "seqname": "1", "feature": kind, "start": start, "end": end, "strand": strand,
            "attributes": attributes}


@pytest.fixture(scope="module")
def tables(spark):
    """Depth 2 at 1-40 in sample A and 1-60 in B, then depth 1 up to 100 in both."""
    return RowTables(
        spark,
        alignments=[read(1, "A", 1, "100M"), read(2, "A", 1, "40M", mapq=10),
                    read(3, "B", 1, "100M"), read(4, "B", 1, "60M")],
        contigs=[{"contig_name": "chr1", "length": 110}],
        gtf_records=[feature(1, "gene", 51, 100, "+", 'gene_id "G1";'), feature(2, "gene", 91, 110, "-", 'gene_id "G2";'),
                     feature(3, "gene", 81, 95, "-", 'gene_id "G3";'),
                     feature(4, "exon", 5, 20, "+", 'gene_id "G1"; transcript_id "T1"; exon_id "E1";'),
                     feature(5, "exon", 35, 45, "-", 'gene_id "G2"; transcript_id "T2"; exon_id "E2";'),
                     feature(6, "exon", 21, 25, "-", 'gene_id "G3"; transcript_id "T3"; exon_id "E3";')],
        capture_targets=[{"target_id": 1, "contig": "1", "start": 11, "end": 30},
                         {"target_id": 2, "contig": "chr1", "start": 31, "end": 50}],
        score_track=[{"contig": "1", "start": 70, "end": 80, "score": 0.1},
                     {"contig": "1", "start": 90, "end": 95, "score": 0.9}])


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="depthwise-jobs-")


def lines(out, name):
    with open(os.path.join(out, name)) as fh:
        return [line.rstrip("\n").split("\t") for line in fh]


def rows(out, name):
    with open(os.path.join(out, name)) as fh:
        return sorted(tuple(r) for r in csv.reader(fh))


def test_low_region_files(spark, tables, out):
    jobs.run_low_coverage_regions(spark, tables, out, threshold=2)
    jobs.run_low_regions_without_overlaps(spark, tables, out, threshold=2)
    jobs.run_low_mappability_overlap(spark, tables, out, threshold=2)
    assert lines(out, "coverage_regions_A") == [["chr1", "41", "100"]]
    assert lines(out, "coverage_regions_B") == [["chr1", "61", "100"]]
    assert lines(out, "coverage_regions_intersection") == [["chr1", "61", "100"]]
    assert lines(out, "coverage_regions_any") == [["chr1", "41", "100"]]
    assert lines(out, "coverage_regions_mappability") == [["chr1", "70", "80"]]
    shared = spark.conf.get("spark.checkpoint.dir")
    assert not os.path.isdir(shared) or not [n for n in os.listdir(shared) if n.startswith("low-regions")]


def test_samples_without_low_regions_get_empty_files(spark, out):
    deep = RowTables(spark, alignments=[read(1, "A", 1, "9M"), read(2, "C", 1, "9M"), read(3, "C", 1, "9M")])
    jobs.run_low_coverage_regions(spark, deep, out, threshold=2)
    assert lines(out, "coverage_regions_A") == [["chr1", "1", "9"]]
    assert lines(out, "coverage_regions_C") == lines(out, "coverage_regions_intersection") == []


def test_gene_files_by_strand(spark, tables, out):
    jobs.run_low_covered_genes(spark, tables, out, threshold=2)
    jobs.run_gene_coverage_summary(spark, tables, out, threshold=2)
    assert lines(out, "low_coverage_genes_pos") == [["chr1", "61", "100"]]
    assert lines(out, "low_coverage_genes_neg") == [["chr1", "81", "95"]]
    assert rows(out, "gene_summary.csv") == sorted([
        ("chromosome", "strand", "gene", "gene_coverage"), ("chr1", "+", "G1", str(39 / 49)),
        ("chr1", "-", "G2", str(9 / 19)), ("chr1", "-", "G3", "1.0")])


def test_bait_and_exon_files(spark, tables, out):
    jobs.run_high_covered_baits(spark, tables, out, threshold=1)
    jobs.run_exon_coverage_summary(spark, tables, out, threshold=1)
    assert lines(out, "coverage_regions_high_covered_baits") == [["chr1", "11", "40"]]
    assert lines(out, "coverage_regions_entirely_covered_baits") == [["chr1", "11", "30"]]
    assert lines(out, "entirely_covered_exons_pos") == [["chr1", "5", "20"]]
    assert lines(out, "entirely_covered_exons_neg") == [["chr1", "21", "25"]]
    assert rows(out, "exon_summary.csv") == sorted([
        ("chromosome", "strand", "gene", "exon", "transcript", "exon_coverage"), ("chr1", "+", "G1", "E1", "T1", "1.0"),
        ("chr1", "-", "G2", "E2", "T2", "0.5"), ("chr1", "-", "G3", "E3", "T3", "1.0")])


def test_callable_region_files_hold_states(spark, tables, out):
    jobs.run_callable_regions(spark, tables, out, threshold=2)
    assert lines(out, "callable_regions_A") == [["chr1", "1", "40", "poor_mapping"], ["chr1", "41", "100", "low_coverage"],
                                                ["chr1", "101", "110", "no_coverage"]]
    assert lines(out, "callable_regions_B") == [["chr1", "1", "60", "callable"], ["chr1", "61", "100", "low_coverage"],
                                                ["chr1", "101", "110", "no_coverage"]]


def test_duplicates_are_found_by_the_places_of_both_ends(spark, out):
    # Flags 99 and 147 are a proper pair's forward first and reverse second mate, 1024 marks a duplicate.
    reads = RowTables(spark, alignments=[
        read(1, "A", 100, "50M", 99, name="a"), read(2, "A", 200, "50M", 147, name="a"),
        read(3, "A", 105, "5S45M", 99 + 1024, name="b"), read(4, "A", 200, "48M2S", 147, 50, name="b"),
        read(5, "A", 300, "50M", 99 + 1024, name="c"), read(6, "A", 400, "50M", 147 + 1024, name="c"),
        read(7, "A", 100, "50M", 1024), read(7, "A", 100, "50M", 1024)])
    path = os.path.join(out, "marked")
    jobs.run_mark_duplicates(spark, reads, path)
    got = {r.read_id: r.flags for r in spark.read.parquet(path).collect()}
    assert got == {1: 99, 2: 147, 3: 99 + 1024, 4: 147 + 1024, 5: 99, 6: 147, 7: 1024}
    assert spark.read.parquet(path).count() == 7


def test_export_writes_a_folder_of_csv(spark, tables, out):
    path = os.path.join(out, "depth")
    sql_functions.export_sample_coverage(spark, tables, path)
    assert os.path.isdir(path)
    got = spark.read.option("header", True).csv(path).collect()
    assert sorted(tuple(r) for r in got) == [("A", "chr1", "1", "40", "2"), ("A", "chr1", "41", "100", "1")]


@pytest.mark.parametrize("start,end,expected", [
    (5, 30, [(5, 10, 1), (11, 30, 0)]), (20, 30, [(20, 30, 0)]), (40, 70, [(40, 50, 0), (51, 60, 1)]),
    (61, 70, []), (1, 2, [])])
def test_interval_keeps_depth_zero_inside_the_covered_range(spark, start, end, expected):
    reads = RowTables(spark, alignments=[read(1, "A", 3, "8M"), read(2, "A", 51, "10M", contig="1"),
                                         read(3, "A", 1, "90M", contig="chr2")]).alignments
    if (start, end) == (1, 2):
        assert interval_blocks(reads, "1", start, end).count() == 0
    got = sorted((r.start, r.end, r.coverage) for r in interval_blocks(reads, "chr1", start, end).collect())
    assert got == expected


def test_interval_filters_reach_the_file_scan(spark, data_dir):
    df = coverage.interval_coverage(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "In(contig, [1,chr1])" in plan.replace("[chr1,1]", "[1,chr1]")
    assert "LessThanOrEqual(pos,100000)" in plan
