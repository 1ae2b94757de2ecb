"""The batch jobs: compute region sets and summaries and write them as files.

Each job reads the tables of one folder, builds its plan, persists the
region set that feeds more than one output as a table in the job's own work
folder (under ``spark.checkpoint.dir``, so a lost executor costs a re-read,
not a recomputation of read depth), and writes:

* region files: tab-separated ``contigName, start, end``, no header, sorted,
  neighbours merged;
* summaries: one CSV file with a header.

The stored region set is removed when the job ends.  Outputs go to ``out_dir``, which must not already hold files of the same names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries as S
from ..operators.coverage import SAMPLE_KEYS, wider_windows, window_figures
from ..operators.overlap import overlap_join
from ..operators.pairs import with_duplicate_flags
from ..operators.regions import common_regions
from ..session import work_dir
from ..sinks.files import write_region_sets, write_regions, write_regions_by_strand, write_table
from ..sources import annotation as A
from ..sources.tables import Tables
from ..sources.text import gtf_records, malformed_gtf_lines, write_gtf
from .annotation import LOW_SCORE, low_score_regions
from .common import HIGH_THRESHOLD, LOW_THRESHOLD, blocks, low_merged, sample_count, tables
from .common import common_high as _common_high
from .common import common_low as _common_low
from .coverage import MIN_MAPQ, ZOOM_LENGTHS, callable_regions
from .genes import LOW_GENE_RATIO
from .regions import low_regions_without_overlaps

STRAND_FILES = {"+": "pos", "-": "neg"}


@contextmanager
def stored(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written as Parquet to a new folder under the shared work folder, and read back.

    This cuts the lineage: later steps, and retries after an executor is
    lost, read the stored rows instead of recomputing them.  The folder is
    removed when the block ends.
    """
    path = work_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _sample_names(t: Tables) -> list[str]:
    rows = t.alignments.where(F.col("sample_id").isNotNull()).select("sample_id").distinct().collect()
    return [r.sample_id for r in rows]


def run_low_coverage_regions(spark: SparkSession, folder: str, out_dir: str,
                             threshold: int = LOW_THRESHOLD) -> list[str]:
    """Write ``coverage_regions_<sample>`` per sample and ``coverage_regions_intersection``.

    The intersection file is written when the alignments hold two or more samples. A set without
    regions gets an empty file.
    """
    t = tables(spark, folder)
    n = sample_count(t.alignments)
    names = _sample_names(t)
    names += ["intersection"] if len(names) >= 2 else []
    with stored(spark, low_merged(t, threshold), "low-regions") as per_sample:
        common = (common_regions(per_sample, n).where(n >= 2)
                  .select(F.lit("intersection").alias("region_set"), "contigName", "start", "end"))
        sets = per_sample.select(F.col("sample_id").alias("region_set"), "contigName", "start", "end") \
            .unionByName(common)
        return write_region_sets(sets, "region_set", out_dir, lambda v: f"coverage_regions_{v}",
                                 expected=[f"coverage_regions_{name}" for name in names])


def run_low_regions_without_overlaps(spark: SparkSession, folder: str, out_dir: str,
                                     threshold: int = LOW_THRESHOLD) -> str:
    """Write ``coverage_regions_any``: positions low in at least one sample, as regions that never overlap."""
    return write_regions(low_regions_without_overlaps(spark, folder, threshold),
                         os.path.join(out_dir, "coverage_regions_any"), merge=False)


def run_callable_regions(spark: SparkSession, folder: str, out_dir: str, threshold: int = LOW_THRESHOLD,
                         min_mapq: int = MIN_MAPQ) -> list[str]:
    """Write ``callable_regions_<sample>`` per sample: all contigs tiled, with the state of each region."""
    t = tables(spark, folder)
    return write_region_sets(callable_regions(spark, folder, threshold, min_mapq), "sample_id", out_dir,
                             lambda v: f"callable_regions_{v}", merge=False, columns=("state",),
                             expected=[f"callable_regions_{name}" for name in _sample_names(t)])


def run_mark_duplicates(spark: SparkSession, folder: str, path: str) -> str:
    """Write all alignments, each read once, with corrected duplicate flags; one folder per sample."""
    marked = with_duplicate_flags(tables(spark, folder).alignments)
    marked.hint("rebalance", "sample_id").write.partitionBy("sample_id").parquet(path)
    return path


def run_annotation_import(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the records of GTF lines as a table and as GTF text, and malformed lines to a quarantine table."""
    paths = {name: os.path.join(out_dir, name) for name in ("records", "quarantine", "annotation.gtf")}
    gtf_records(lines).write.parquet(paths["records"])
    malformed_gtf_lines(lines).write.parquet(paths["quarantine"])
    write_gtf(spark.read.parquet(paths["records"]), paths["annotation.gtf"])
    return paths


def run_low_mappability_overlap(spark: SparkSession, folder: str, out_dir: str,
                                threshold: int = LOW_THRESHOLD, score: float = LOW_SCORE) -> str:
    """Write ``coverage_regions_mappability``: common low regions of low mappability."""
    t = tables(spark, folder)
    pieces = overlap_join(_common_low(t, threshold), low_score_regions(spark, folder, score))
    return write_regions(pieces, os.path.join(out_dir, "coverage_regions_mappability"))


def run_low_covered_genes(spark: SparkSession, folder: str, out_dir: str, threshold: int = LOW_THRESHOLD,
                          ratio: float = LOW_GENE_RATIO, closed: bool = False) -> list[str]:
    """Write ``low_coverage_genes_pos`` and ``low_coverage_genes_neg``.

    Lengths are ``end - start`` by default; ``closed=True`` counts positions
    (``end - start + 1``), here and in the other summary jobs.
    """
    t = tables(spark, folder)
    regions = S.low_covered_gene_regions(A.gtf_genes(t.gtf_records), _common_low(t, threshold), ratio, closed)
    names = {k: f"low_coverage_genes_{v}" for k, v in STRAND_FILES.items()}
    return write_regions_by_strand(regions, out_dir, names)


def run_gene_coverage_summary(spark: SparkSession, folder: str, out_dir: str,
                              threshold: int = LOW_THRESHOLD, closed: bool = False) -> str:
    """Write ``gene_summary.csv``: chromosome, strand, gene, gene_coverage."""
    t = tables(spark, folder)
    summary = S.gene_summary(A.gtf_genes(t.gtf_records), _common_low(t, threshold), closed)
    return write_table(summary, os.path.join(out_dir, "gene_summary.csv"))


def run_high_covered_baits(spark: SparkSession, folder: str, out_dir: str,
                           threshold: int = HIGH_THRESHOLD, closed: bool = False) -> list[str]:
    """Write ``coverage_regions_high_covered_baits`` and ``coverage_regions_entirely_covered_baits``."""
    t = tables(spark, folder)
    high, entire = "coverage_regions_high_covered_baits", "coverage_regions_entirely_covered_baits"
    fragments = S.bait_fragments(A.baits(t.capture_targets), _common_high(t, threshold))
    with stored(spark, fragments, "bait-fragments") as frags:
        sets = (frags.select(F.lit(high).alias("_file"), "contigName", "start", "end")
                .unionByName(S.entirely_covered_baits(frags, closed)
                             .select(F.lit(entire).alias("_file"), "contigName", "start", "end")))
        return write_region_sets(sets, "_file", out_dir, expected=[high, entire])


def run_exon_coverage_summary(spark: SparkSession, folder: str, out_dir: str,
                              threshold: int = HIGH_THRESHOLD, closed: bool = False) -> list[str]:
    """Write ``entirely_covered_exons_pos``/``_neg`` and ``exon_summary.csv``."""
    t = tables(spark, folder)
    exons = A.gtf_exons(t.gtf_records)
    names = {k: f"entirely_covered_exons_{v}" for k, v in STRAND_FILES.items()}
    with stored(spark, S.exon_fragments(exons, _common_high(t, threshold)), "exon-fragments") as frags:
        entire = S.entirely_covered(frags, S.EXON_KEYS, closed=closed)
        written = write_regions_by_strand(entire, out_dir, names)
        summary = S.exon_summary_from_fragments(frags, exons, closed)
        return [*written, write_table(summary, os.path.join(out_dir, "exon_summary.csv"))]


def run_depth_zoom_levels(spark: SparkSession, folder: str, path: str, lengths: tuple[int, ...] = ZOOM_LENGTHS) -> DataFrame:
    """Store depth per window at several zoom levels as the table ``path``, and return it.

    ``lengths`` ascend, each a multiple of the one before.  Only the first level is computed from the reads, each
    other one from the stored level below it.  Rows are sorted within ``window_length`` folders, so a reader that
    asks for a stretch of one level skips most of the table.
    """
    if any(b <= a or b % a for a, b in zip(lengths, lengths[1:])):
        raise ValueError(f"each window length must be a multiple of the one before: {lengths}")
    below = None
    for length in lengths:
        level = f"{path}/window_length={length}"
        figures = window_figures(blocks(tables(spark, folder)), length) if below is None \
            else wider_windows(spark.read.parquet(below[0]), length // below[1])
        order = [*SAMPLE_KEYS, "w"]
        figures.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(level)
        below = level, length
    start = F.col("w") * F.col("window_length")
    return spark.read.parquet(path).select(
        "sample_id", F.col("window_length").cast("int").alias("window_length"), "contigName", start.cast("int").alias("start"),
        (start + F.col("window_length") - 1).cast("int").alias("end"), "n_positions",
        (F.col("depth") / F.col("n_positions")).alias("mean"), "min_depth", "max_depth")


def depth_zoom_levels(spark: SparkSession, folder: str) -> DataFrame:
    """All zoom levels of depth, from a table in the shared work folder."""
    return run_depth_zoom_levels(spark, folder, work_dir(spark, "depth-zoom-levels"))
