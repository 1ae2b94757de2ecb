"""Summaries of regions over genes, exons and baits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.contigs import interval_length, positions
from .overlap import overlap_join

GENE_KEYS = ["contigName", "strand", "geneId"]
EXON_KEYS = ["exonId", "contigName", "strand"]


# ---------------------------------------------------------------- genes

def regions_in_genes(genes: DataFrame, regions: DataFrame) -> DataFrame:
    """Shared parts of gene rows and regions: ``contigName, start, end, strand, geneId``."""
    g = genes.select("contigName", "start", "end", "strand", "geneId")
    r = regions.select("contigName", "start", "end")
    return overlap_join(g, r).select("contigName", "start", "end", "strand", "geneId")


def gene_lengths(genes: DataFrame, closed: bool = False) -> DataFrame:
    """Per ``(contigName, strand, geneId)``: the longest ``end - start`` of its rows.

    ``closed=True``, here and in the summaries below, counts lengths as
    positions (``end - start + 1``) instead.
    """
    return genes.groupBy(*GENE_KEYS).agg(F.max(interval_length(closed=closed)).alias("geneLength"))


def gene_low_coverage(genes: DataFrame, regions: DataFrame, closed: bool = False) -> DataFrame:
    """Per gene with at least one fragment: length, low length and the sorted fragments.

    ``lowLength`` sums ``end - start`` of the fragments (a one-base fragment
    adds 0).  ``regions`` is an array of ``struct<contigName,start,end>``
    sorted by start then end, duplicates kept; it holds at most one entry per
    fragment of one gene, so it stays small.
    """
    frags = regions_in_genes(genes, regions)
    per_gene = frags.groupBy(*GENE_KEYS).agg(
        F.sum(interval_length(closed=closed)).alias("lowLength"),
        F.array_sort(F.collect_list(F.struct("contigName", "start", "end"))).alias("regions"))
    return (per_gene.join(gene_lengths(genes, closed), GENE_KEYS)
            .select(*GENE_KEYS, "geneLength", "lowLength", "regions"))


def low_covered_gene_regions(genes: DataFrame, regions: DataFrame, ratio: float,
                             closed: bool = False) -> DataFrame:
    """Fragments of genes whose low length reaches ``ratio`` of the gene length."""
    frags = regions_in_genes(genes, regions)
    per_gene = frags.groupBy(*GENE_KEYS).agg(F.sum(interval_length(closed=closed)).alias("lowLength"))
    kept = (per_gene.join(gene_lengths(genes, closed), GENE_KEYS)
            .where(F.col("lowLength") >= F.col("geneLength") * F.lit(float(ratio)))
            .select(*GENE_KEYS))
    return (frags.join(kept, GENE_KEYS, "left_semi")
            .select("contigName", "start", "end", "strand", "geneId"))


def gene_summary(genes: DataFrame, regions: DataFrame, closed: bool = False) -> DataFrame:
    """Per gene with a fragment, the low share of its length (null for zero length)."""
    frags = regions_in_genes(genes, regions)
    per_gene = frags.groupBy(*GENE_KEYS).agg(F.sum(interval_length(closed=closed)).alias("lowLength"))
    return (per_gene.join(gene_lengths(genes, closed), GENE_KEYS)
            .select(F.col("contigName").alias("chromosome"), "strand",
                    F.col("geneId").alias("gene"),
                    F.try_divide(F.col("lowLength").cast("double"), F.col("geneLength")).alias("gene_coverage")))


# ---------------------------------------------------------------- exons

def exon_fragments(exons: DataFrame, regions: DataFrame) -> DataFrame:
    """Shared parts of exon rows and regions, with the exon's identifiers and bounds."""
    e = exons.select("contigName", "start", "end", "strand", "geneId", "exonId", "transcriptId")
    r = regions.select("contigName", "start", "end")
    return (overlap_join(e, r, left_bounds=("exonStart", "exonEnd"))
            .select("contigName", "start", "end", "strand", "geneId", "exonId", "transcriptId",
                    "exonStart", "exonEnd"))


def entirely_covered(fragments: DataFrame, keys, bounds=("exonStart", "exonEnd"),
                     distinct_fragments: bool = True, closed: bool = False) -> DataFrame:
    """Intervals whose fragments add up to their whole length.

    Per key: the interval's bounds and ``intervalLength = max(end - start)``
    from the fragments' own bounds, and ``coverageLength`` = summed
    ``end - start`` of the fragments.  With ``distinct_fragments`` each
    distinct fragment counts once (an exon listed under several transcripts
    is not counted several times); without, every fragment row counts.
    """
    keys = list(keys)
    lo, hi = bounds
    per_fragment = fragments.groupBy(*keys, "start", "end").agg(
        F.min(lo).alias("_lo"), F.max(hi).alias("_hi"),
        F.max(interval_length(lo, hi, closed)).alias("_len"), F.count(F.lit(1)).alias("_n"))
    weight = F.lit(1) if distinct_fragments else F.col("_n")
    per_key = per_fragment.groupBy(*keys).agg(
        F.min("_lo").alias("start"), F.max("_hi").alias("end"),
        F.max("_len").alias("intervalLength"),
        F.sum(interval_length(closed=closed) * weight).alias("coverageLength"))
    return per_key.where(F.col("intervalLength") == F.col("coverageLength"))


def exon_lengths(exons: DataFrame, closed: bool = False) -> DataFrame:
    """Per exon id: smallest gene id and longest ``end - start`` among its rows."""
    return exons.groupBy("exonId").agg(F.min("geneId").alias("geneId"),
                                        F.max(interval_length(closed=closed)).alias("exonLength"))


def exon_summary_from_fragments(fragments: DataFrame, exons: DataFrame,
                                closed: bool = False) -> DataFrame:
    """Per transcript and exon with a fragment: covered share of the exon length."""
    covered = fragments.groupBy("transcriptId", "exonId", "contigName", "strand").agg(
        F.sum(interval_length(closed=closed)).alias("covered"))
    return (covered.join(exon_lengths(exons, closed), "exonId")
            .select(F.col("contigName").alias("chromosome"), "strand",
                    F.col("geneId").alias("gene"), F.col("exonId").alias("exon"),
                    F.col("transcriptId").alias("transcript"),
                    F.try_divide(F.col("covered").cast("double"), F.col("exonLength")).alias("exon_coverage")))


def exon_summary(exons: DataFrame, regions: DataFrame, closed: bool = False) -> DataFrame:
    """Per transcript and exon with a fragment: covered share of the exon length."""
    return exon_summary_from_fragments(exon_fragments(exons, regions), exons, closed)


# ---------------------------------------------------------------- baits

def bait_fragments(baits: DataFrame, regions: DataFrame) -> DataFrame:
    """Shared parts of baits and regions with the bait bounds as ``baitStart, baitEnd``."""
    b = baits.select("contigName", "start", "end")
    r = regions.select("contigName", "start", "end")
    return overlap_join(b, r, left_bounds=("baitStart", "baitEnd"))


def entirely_covered_baits(fragments: DataFrame, closed: bool = False) -> DataFrame:
    """Baits whose fragments' summed ``end - start`` equals the bait's ``end - start``."""
    return (fragments.groupBy("contigName", "baitStart", "baitEnd")
            .agg(F.sum(interval_length(closed=closed)).alias("_covered"))
            .where(F.col("_covered") == interval_length("baitStart", "baitEnd", closed))
            .select("contigName", F.col("baitStart").alias("start"), F.col("baitEnd").alias("end")))


# ------------------------------------------------- depth over intervals

def sample_list(alignments: DataFrame) -> DataFrame:
    """Distinct samples of the alignments (one row per sample)."""
    return alignments.select("sample_id").distinct()


def depth_over_intervals(blocks: DataFrame, intervals: DataFrame, id_cols,
                         low_threshold=None) -> DataFrame:
    """Per sample and interval: depth statistics from the blocks overlapping it.

    ``intervals`` has ``contigName, start, end`` and identifying columns
    ``id_cols``.  Output per (sample, interval) with at least one overlapping
    block: ``covered`` positions inside the covered range, ``depth_sum``,
    ``min_cov`` and (with a threshold) ``low_covered`` positions below it.
    Positions outside the covered range have depth 0 and are left to the caller.
    """
    id_cols = list(id_cols)
    b = blocks.select("sample_id", "contigName", "start", "end", "coverage")
    i = intervals.select("contigName", "start", "end", *[c for c in id_cols if c not in ("contigName", "start", "end")])
    pairs = overlap_join(b, i, right_bounds=("_is", "_ie"))
    n = positions()
    aggs = [F.sum(n).alias("covered"), F.sum(n * F.col("coverage")).alias("depth_sum"),
            F.min("coverage").alias("min_cov")]
    if low_threshold is not None:
        aggs.append(F.sum(F.when(F.col("coverage") < low_threshold, n).otherwise(0)).alias("low_covered"))
    other = [c for c in id_cols if c not in ("contigName", "start", "end")]
    return (pairs.groupBy("sample_id", "contigName", F.col("_is").alias("start"),
                          F.col("_ie").alias("end"), *other).agg(*aggs))


def every_sample(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """The full grid of samples and intervals, for reports that need a row for each pair.

    The grid is the defined output size of those reports (samples times
    intervals); it is built as a Cartesian product that adaptive execution
    turns into a broadcast nested loop only when the sample list measures small.
    """
    return samples.crossJoin(intervals)


def depth_quantiles(histogram: DataFrame, probabilities, names) -> DataFrame:
    """Depth values at given percentile ranks from ``sample_id, depth, n_positions``.

    The histogram has one row per sample and distinct depth, so the window
    over it is bounded by the number of distinct depth values, not positions.
    The value at rank ``p`` is the smallest depth whose cumulative count
    reaches ``ceil(p * total)`` (at least 1), which is exact.
    """
    w = Window.partitionBy("sample_id").orderBy("depth")
    h = (histogram
         .withColumn("_cum", F.sum("n_positions").over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_total", F.sum("n_positions").over(Window.partitionBy("sample_id"))))
    aggs = []
    for p, name in zip(probabilities, names):
        rank = F.greatest(F.ceil(F.col("_total") * F.lit(float(p))), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col("depth"))).alias(name))
    aggs.append(F.max("_total").alias("n_positions"))
    return h.groupBy("sample_id").agg(*aggs)
