"""Writers for region files and CSV summaries.

Region files are tab-separated ``contigName, start, end`` without a header,
sorted by contig, start and end, with neighbouring regions merged.  Summaries
are comma-separated with a header.  Both can be written as one file: the
reduced result is written to a fresh folder of this run, its single part file
is moved to the destination, and that folder is removed.  Writers never
replace or delete an existing destination.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scan import merge_adjacent, merge_overlapping


def _fs_path(spark, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def _write_single(df: DataFrame, dest: str, writer, order: tuple[str, ...] = ()) -> str:
    """Write one file, sorted by ``order`` if given: the rows are sorted where they have come together."""
    spark = df.sparkSession
    fs, dest_path = _fs_path(spark, dest)
    if fs.exists(dest_path):
        raise FileExistsError(dest)
    staging = f"{dest}.staging-{uuid.uuid4().hex[:12]}"
    writer(df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1), staging)
    sfs, staging_path = _fs_path(spark, staging)
    parts = [s.getPath() for s in sfs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not sfs.rename(parts[0], dest_path):
        raise RuntimeError(f"could not move {parts[0]} to {dest}")
    sfs.delete(staging_path, True)
    return dest


def _tsv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path)


def _csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", "true").csv(path)


def _merged(regions: DataFrame, keys, merge: bool, merge_overlaps: bool) -> DataFrame:
    if merge_overlaps:
        return merge_overlapping(regions, keys)
    if merge:
        return merge_adjacent(regions, keys)
    return regions


def sorted_regions(regions: DataFrame, merge: bool = True, merge_overlaps: bool = False) -> DataFrame:
    """Regions merged where ``end + 1 = start`` (per contig) and globally sorted.

    Only touching neighbours are merged, so overlapping regions stay separate
    lines; ``merge_overlaps=True`` merges overlapping and touching regions
    into their union instead.
    """
    r = _merged(regions.select("contigName", "start", "end"), ["contigName"], merge, merge_overlaps)
    return r.orderBy("contigName", "start", "end")


def write_regions(regions: DataFrame, path: str, merge: bool = True, single_file: bool = True,
                  merge_overlaps: bool = False) -> str:
    """Write a region file (TSV, no header, sorted, neighbours merged)."""
    if single_file:
        merged = _merged(regions.select("contigName", "start", "end"), ["contigName"], merge, merge_overlaps)
        return _write_single(merged, path, _tsv, ("contigName", "start", "end"))
    _tsv(sorted_regions(regions, merge, merge_overlaps), path)
    return path


def write_region_sets(regions: DataFrame, set_col: str, out_dir: str, file_for=None,
                      expected=(), merge: bool = True, merge_overlaps: bool = False,
                      columns: tuple[str, ...] = ()) -> list[str]:
    """Write one region file per value of ``set_col`` (per sample, per strand, ...).

    All sets are written by one job: rows are merged per set and contig,
    hash-partitioned on the set and sorted inside each task, so every set
    lands in a single sorted part file of its own partition folder.  Those
    files are then moved to ``out_dir/<file_for(value)>`` (the value itself by
    default); only file metadata passes through the driver.  Names listed in
    ``expected`` get an empty file when their set has no rows.  ``columns``
    names columns to write after the bounds; such regions are not merged.
    """
    if columns and (merge or merge_overlaps):
        raise ValueError("regions with further columns can't be merged")
    file_for = file_for or (lambda v: v)
    r = _merged(regions.select(set_col, "contigName", "start", "end", *columns), [set_col, "contigName"],
                merge, merge_overlaps)
    spark = regions.sparkSession
    _, out_path = _fs_path(spark, out_dir)
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (r.repartition(set_col).sortWithinPartitions(set_col, "contigName", "start", "end")
     .write.mode("errorifexists").partitionBy(set_col)
     .option("sep", "\t").option("header", "false").csv(staging))
    jvm = spark._jvm
    sfs, staging_path = _fs_path(spark, staging)
    written = []
    for status in sfs.listStatus(staging_path):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(set_col + "="):
            continue
        value = unquote(name[len(set_col) + 1:])
        parts = [s.getPath() for s in sfs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {value!r}, found {len(parts)}")
        dest = jvm.org.apache.hadoop.fs.Path(out_path, file_for(value))
        if sfs.exists(dest):
            raise FileExistsError(str(dest))
        if not sfs.rename(parts[0], dest):
            raise RuntimeError(f"could not move {parts[0]} to {dest}")
        written.append(str(dest))
    sfs.delete(staging_path, True)
    present = {p.rsplit("/", 1)[-1] for p in written}
    for name in expected:
        if name not in present:
            dest = jvm.org.apache.hadoop.fs.Path(out_path, name)
            if sfs.exists(dest):
                raise FileExistsError(str(dest))
            sfs.create(dest, False).close()
            written.append(str(dest))
    return sorted(written)


def write_regions_by_strand(regions: DataFrame, out_dir: str, name_for_strand: dict,
                            merge: bool = True, merge_overlaps: bool = False) -> list[str]:
    """One region file per strand, e.g. ``{'+': 'x_pos', '-': 'x_neg'}``; other strands are dropped."""
    named = regions.where(F.col("strand").isin(list(name_for_strand)))
    mapping = F.create_map(*[x for k, v in name_for_strand.items() for x in (F.lit(k), F.lit(v))])
    named = named.withColumn("_file", mapping[F.col("strand")])
    return write_region_sets(named, "_file", out_dir, expected=list(name_for_strand.values()), merge=merge,
                             merge_overlaps=merge_overlaps)


def write_table(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a CSV summary with a header."""
    if single_file:
        return _write_single(df, path, _csv)
    _csv(df, path)
    return path
