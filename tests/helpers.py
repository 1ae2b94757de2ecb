"""Comparison of query results with plain-SQL statements run in DuckDB."""

import math

import duckdb

from depthwise.sources.tables import SCHEMAS, Tables

TABLES = ["alignments", "alignment_files", "samples", "contigs", "gtf_records", "gtf_text", "capture_targets",
          "score_track"]


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(normalize(x) for x in r) for r in records), key=repr)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same(df, sql, folder):
    """The DataFrame equals the SQL statement run in DuckDB over the tables of ``folder``."""
    res = duck(folder).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    got, want = rows(df.collect()), rows(res.fetchall())
    assert len(got) == len(want)
    assert got == want


class RowTables(Tables):
    """Tables that hold the rows a test gives; missing columns are null."""

    def __init__(self, spark, **rows):
        super().__init__(spark, None)
        self.rows = rows

    def __getattr__(self, name):
        return self.spark.createDataFrame([{f: r.get(f) for f in SCHEMAS[name].fieldNames()} for r in self.rows[name]],
                                          SCHEMAS[name])


def read(read_id, sample, pos, cigar, flags=0, mapq=60, name=None, contig="chr1"):
    return {"read_id": read_id, "sample_id": sample, "read_name": name or f"r{read_id}", "flags": flags,
            "contig": contig, "pos": pos, "mapq": mapq, "cigar": cigar}
