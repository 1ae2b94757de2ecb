"""Smoothed low regions against a labelling position by position, zoom levels, and library sizes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from depthwise.operators.coverage import SAMPLE_KEYS, coverage_blocks, low_blocks, merged_regions
from depthwise.operators.smoothing import smoothed_low_regions
from depthwise.plans.coverage import DEPTH_ZOOM_LEVELS_SQL
from depthwise.plans.jobs import run_depth_zoom_levels
from depthwise.session import work_dir
from depthwise.sources.tables import Tables

from .helpers import assert_same

SCHEMA = "sample_id string, contigName string, start int, end int, coverage long"


def labelled(runs: list[tuple[int, int, int]], threshold: int, price: int) -> list[tuple]:
    """Regions of the cheapest labelling, from the costs of all positions after each one."""
    low = [depth < threshold for a, b, depth in runs for _ in range(a, b + 1)]
    after = [(0, 0)]
    for is_low in reversed(low):
        as_low, as_normal = after[-1]
        as_low, as_normal = min(as_low, as_normal + price), min(as_normal, as_low + price)
        after.append((as_low + (not is_low), as_normal + is_low))
    after = after[::-1]
    labels, label = [], None
    for as_low, as_normal in after[:-1]:
        label = as_low + price * (label is False) < as_normal + price * (label is True)
        labels.append(label)
    first, regions = runs[0][0], []
    for k, label in enumerate(labels):
        if label and (k == 0 or not labels[k - 1]):
            regions.append([first + k, first + k, 0])
        if label:
            regions[-1][1:] = first + k, regions[-1][2] + low[k]
    return [tuple(r) for r in regions]


@pytest.mark.parametrize(("price", "bins", "width"), [(3, (2048, 1024, 1024), 1 << 16), (3, (7, 3, 1 << 30), 10),
                                                      (5, (1, 2, 1 << 30), 64), (0, (16, 1 << 30), 16), (1, (1 << 31,), 5)])
def test_labels_are_the_cheapest(spark, price, bins, width):
    rng, rows, want = random.Random(price), [], set()
    for sample in range(30):
        at, runs = rng.randrange(1, 50), []
        for _ in range(rng.randrange(1, 60)):
            n = rng.choice([1, 1, 2, 3, 4, 5, 6, 10, 30])
            runs.append((at, at + n - 1, rng.choice([0, 4, 9, 10, 11, 50])))
            at += n
        rows += [(f"s{sample}", "chr1", *run) for run in runs]
        want |= {(f"s{sample}", "chr1", *region) for region in labelled(runs, 10, price)}
    found = smoothed_low_regions(spark.createDataFrame(rows, SCHEMA), 10, price, bins, width)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_smoothing_of_stored_reads(spark, data_dir):
    blocks = coverage_blocks(Tables(spark, f"{data_dir}/sf0.001").alignments).cache()
    plain = merged_regions(low_blocks(blocks, 10))
    assert smoothed_low_regions(blocks, 10, 0).select(*SAMPLE_KEYS, "start", "end").exceptAll(plain).isEmpty()
    runs: dict[tuple, list] = {}
    for r in blocks.where("contigName = 'chrM'").orderBy("start").collect():
        runs.setdefault((r.sample_id, r.contigName), []).append((r.start, r.end, r.coverage))
    found = smoothed_low_regions(blocks, 10, 50)
    assert sorted(map(tuple, found.where("contigName = 'chrM'").collect())) == \
        sorted((*key, *region) for key, own in runs.items() for region in labelled(own, 10, 50))
    blocks.unpersist()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_zoom_levels(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert_same(run_depth_zoom_levels(spark, folder, work_dir(spark, "zoom")), DEPTH_ZOOM_LEVELS_SQL, folder)
    with pytest.raises(ValueError, match="multiple"):
        run_depth_zoom_levels(spark, folder, work_dir(spark, "zoom"), (500, 700))
