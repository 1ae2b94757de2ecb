"""Interval tables derived from the raw annotation, bait and track tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.attributes import extract_attribute
from ..functions.contigs import normalize_contig


def gtf_attribute_values(gtf_records: DataFrame) -> DataFrame:
    """Gene, transcript and exon identifiers of every annotation line."""
    return gtf_records.select(
        "line_id", "feature",
        extract_attribute("attributes", "gene_id").alias("gene_id"),
        extract_attribute("attributes", "transcript_id").alias("transcript_id"),
        extract_attribute("attributes", "exon_id").alias("exon_id"),
    )


def gtf_features(gtf_records: DataFrame, feature: str, **attributes: str) -> DataFrame:
    """Lines of one feature type as intervals, with chosen attributes as columns.

    ``attributes`` maps output column names to attribute keys, for example
    ``geneId="gene_id"``.  The feature filter is pushed into the scan.
    """
    cols = [
        "line_id",
        normalize_contig("seqname").alias("contigName"),
        "start", "end", "strand",
    ] + [extract_attribute("attributes", key).alias(name) for name, key in attributes.items()]
    return gtf_records.where(F.col("feature") == feature).select(*cols)


def gtf_genes(gtf_records: DataFrame) -> DataFrame:
    """One interval per gene line: ``line_id, contigName, start, end, strand, geneId``."""
    return gtf_features(gtf_records, "gene", geneId="gene_id")


def gtf_exons(gtf_records: DataFrame) -> DataFrame:
    """One interval per exon line (an exon shared by transcripts appears once per transcript)."""
    return gtf_features(gtf_records, "exon", geneId="gene_id", exonId="exon_id",
                        transcriptId="transcript_id")


def _start(zero_based: bool):
    # BED-style bounds are 0-based with an exclusive end; adding 1 to the start
    # gives the same positions as 1-based closed bounds.  By default the bounds
    # are taken as given and treated as closed.
    return (F.col("start") + F.lit(1)).alias("start") if zero_based else F.col("start")


def bait_lines(capture_targets: DataFrame, zero_based: bool = False) -> DataFrame:
    """Bait rows with bounds (header lines have none), contig normalised, bounds as given.

    ``zero_based=True`` reads the bounds as BED intervals (0-based start,
    exclusive end) and turns them into 1-based closed ones.
    """
    return (capture_targets
            .where(F.col("start").isNotNull() & F.col("end").isNotNull())
            .select(normalize_contig("contig").alias("contigName"), _start(zero_based), "end"))


def bait_intervals(capture_targets: DataFrame, zero_based: bool = False) -> DataFrame:
    """Distinct baits with the number of target lines giving each."""
    return (bait_lines(capture_targets, zero_based)
            .groupBy("contigName", "start", "end")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def baits(capture_targets: DataFrame, zero_based: bool = False) -> DataFrame:
    """Distinct baits ``contigName, start, end`` as closed intervals."""
    return bait_lines(capture_targets, zero_based).distinct()


def track_intervals(score_track: DataFrame, zero_based: bool = False) -> DataFrame:
    """Scored intervals with normalised contig names, bounds unchanged, repeats kept.

    ``zero_based=True`` turns bedGraph bounds into 1-based closed ones, so that
    tiles where one ends where the next starts become neighbours.
    """
    return score_track.select(normalize_contig("contig").alias("contigName"), _start(zero_based), "end",
                              "score")
