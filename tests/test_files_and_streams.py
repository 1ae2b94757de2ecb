"""Writers, jobs, the SQL table function and the streaming jobs."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from depthwise.plans import coverage, jobs, regions, sql_functions
from depthwise.sinks.files import write_regions, write_table
from depthwise.sources.tables import read_table
from depthwise.streaming import coverage as stream_coverage


def fresh_dir():
    return tempfile.mkdtemp(prefix="depthwise-test-")


def read_tsv(path):
    with open(path) as fh:
        return [tuple(line.rstrip("\n").split("\t")) for line in fh if line.strip()]


def test_region_file_is_sorted_merged_and_headerless(spark):
    df = spark.createDataFrame([("chr2", 5, 9), ("chr1", 11, 20), ("chr1", 1, 10), ("chr1", 30, 31)],
                               "contigName string, start int, end int")
    path = os.path.join(fresh_dir(), "regions")
    write_regions(df, path)
    assert read_tsv(path) == [("chr1", "1", "20"), ("chr1", "30", "31"), ("chr2", "5", "9")]
    with pytest.raises(FileExistsError):
        write_regions(df, path)


def test_summary_csv_round_trip(spark):
    df = spark.createDataFrame([("chr1", "+", "G1", 0.5), ("chr1", "-", "G2", None)],
                               "chromosome string, strand string, gene string, gene_coverage double")
    path = os.path.join(fresh_dir(), "gene_summary.csv")
    write_table(df, path)
    with open(path) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["chromosome", "strand", "gene", "gene_coverage"]
    assert sorted(rows[1:]) == [["chr1", "+", "G1", "0.5"], ["chr1", "-", "G2", ""]]


def test_low_coverage_region_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = fresh_dir()
    jobs.run_low_coverage_regions(spark, folder, out)
    expected = regions.low_coverage_regions(spark, folder).collect()
    samples = {r.region_set for r in expected}
    assert "intersection" in samples
    for s in samples:
        rows = read_tsv(os.path.join(out, f"coverage_regions_{s}"))
        assert rows == sorted(rows, key=lambda r: (r[0], int(r[1]), int(r[2])))
        want = sorted((r.contigName, str(r.start), str(r.end)) for r in expected if r.region_set == s)
        assert sorted(rows) == want
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]


def test_gene_summary_job_counts_closed_lengths_when_asked(spark, data_dir):
    from depthwise.operators import summaries as S
    from depthwise.plans.common import common_low, tables
    from depthwise.sources.annotation import gtf_genes

    folder = os.path.join(data_dir, "sf0.001")
    out = fresh_dir()
    path = jobs.run_gene_coverage_summary(spark, folder, out, closed=True)
    with open(path) as fh:
        written = sorted((r["chromosome"], r["strand"], r["gene"], round(float(r["gene_coverage"]), 9))
                         for r in csv.DictReader(fh))
    t = tables(spark, folder)
    closed = S.gene_summary(gtf_genes(t.gtf_records), common_low(t), closed=True).collect()
    half_open = S.gene_summary(gtf_genes(t.gtf_records), common_low(t)).collect()
    assert written == sorted((r.chromosome, r.strand, r.gene, round(r.gene_coverage, 9)) for r in closed)
    assert written and {r.gene_coverage for r in closed} != {r.gene_coverage for r in half_open}


def test_sql_table_function(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    al = read_table(spark, folder, "alignments")
    name = sql_functions.register_coverage(spark, al, "cov_test")
    sample = al.agg(F.min("sample_id")).first()[0]
    blocks = coverage.coverage_blocks(spark, folder).where(F.col("sample_id") == sample)
    via_sql = spark.sql(f"SELECT * FROM {name}('{sample}', 'blocks')")
    assert sorted((r.contigName, r.start, r.end, float(r.coverage)) for r in via_sql.collect()) == \
        sorted((r.contigName, r.start, r.end, float(r.coverage)) for r in blocks.collect())
    n_bases = spark.sql(f"SELECT count(*) FROM {name}('{sample}', 'bases')").first()[0]
    assert n_bases == blocks.agg(F.sum(F.col("end") - F.col("start") + 1)).first()[0]
    windows = spark.sql(f"SELECT * FROM {name}('{sample}', '500') AS w(s, c, a, b, m)")
    assert windows.columns == ["s", "c", "a", "b", "m"] and windows.count() > 0
    with pytest.raises(Exception, match="unknown result kind"):
        spark.sql(f"SELECT * FROM {name}('{sample}', 'widgets')").collect()
    # exact sample match: a prefix of a sample id selects nothing
    assert spark.sql(f"SELECT count(*) FROM {name}('{sample[:-1]}', 'blocks')").first()[0] == 0


def split_source(spark, folder, parts):
    """Copy the alignments into ``parts`` files so that a stream sees several arrivals."""
    src = fresh_dir()
    al = read_table(spark, folder, "alignments")
    staged = os.path.join(src, "all")
    al.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def test_segments_cover_every_batch_once():
    for n in range(1, 70):
        parts = stream_coverage.covering(n)
        assert sorted(b for k in parts for b in range(k - (k & -k) + 1, k + 1)) == list(range(1, n + 1))
        assert len(parts) <= n.bit_length()


def test_stream_coverage_matches_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    staged, files = split_source(spark, folder, 3)
    landing = os.path.join(fresh_dir(), "landing")
    os.makedirs(landing)
    out = fresh_dir()
    for i, f in enumerate(files):
        os.link(os.path.join(staged, f), os.path.join(landing, f))
        log = stream_coverage.run_coverage_stream(spark, landing, out, max_files_per_trigger=1)
        if i == 0:
            partial = stream_coverage.current_blocks(spark, log).count()
            assert partial > 0
    got = stream_coverage.current_blocks(spark, log)
    want = coverage.coverage_blocks(spark, folder)
    assert sorted(got.collect()) == sorted(want.collect())
