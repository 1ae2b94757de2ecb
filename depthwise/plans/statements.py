"""Building blocks of the plain-SQL statements the queries are tested against.

Each query module keeps, beside its Spark code, a constant with the same
result written as ordinary SQL (DuckDB dialect) over the raw tables
registered under their own names.  The SQL takes the direct route: one
window per contig, CIGARs unnested into operations, intervals merged with
``lag`` and a running count.  Tests compare the Spark result with it.

The fragments below are common table expressions; ``with_ctes`` strings the
ones a query needs in front of its final ``SELECT``.
"""

from __future__ import annotations

CHR = "CASE WHEN starts_with({c}, 'chr') THEN {c} ELSE 'chr' || {c} END"


def chr_rule(col: str) -> str:
    return CHR.format(c=col)


# Usable reads, once per read_id.
USABLE = f"""usable AS (
  SELECT read_id, any_value(sample_id) AS sample_id,
         any_value({chr_rule('contig')}) AS contigName,
         any_value(pos) AS pos, any_value(cigar) AS cigar
  FROM alignments
  WHERE (flags & 1796) = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND pos >= 1
    AND cigar IS NOT NULL AND cigar <> '*'
  GROUP BY read_id)"""

# CIGAR operations with the reference offset before each, then the maximal
# stretches of consecutive covered positions per read.
ALIGNED = """cigar_tokens AS (
  SELECT read_id, sample_id, contigName, pos, unnest(t) AS tok, generate_subscripts(t, 1) AS i
  FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]') AS t FROM usable)),
cigar_ops AS (
  SELECT *, CAST(regexp_extract(tok, '^[0-9]+') AS BIGINT) AS n, right(tok, 1) AS op
  FROM cigar_tokens),
cigar_walk AS (
  SELECT *, pos + coalesce(sum(CASE WHEN op IN ('M', '=', 'X', 'D', 'N') THEN n ELSE 0 END)
             OVER (PARTITION BY read_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM cigar_ops),
cigar_cover AS (
  SELECT read_id, sample_id, contigName, i, s, s + n - 1 AS e
  FROM cigar_walk WHERE op IN ('M', '=', 'X') AND n > 0),
cigar_breaks AS (
  SELECT *, CASE WHEN lag(e) OVER (PARTITION BY read_id ORDER BY i) + 1 = s THEN 0 ELSE 1 END AS brk
  FROM cigar_cover),
aligned AS (
  SELECT read_id, any_value(sample_id) AS sample_id, any_value(contigName) AS contigName,
         CAST(blk - 1 AS INTEGER) AS block, CAST(min(s) AS INTEGER) AS "start", CAST(max(e) AS INTEGER) AS "end"
  FROM (SELECT *, sum(brk) OVER (PARTITION BY read_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS blk
        FROM cigar_breaks)
  GROUP BY read_id, blk)"""

EVENTS = """events AS (
  SELECT sample_id, contigName, pos, CAST(sum(d) AS BIGINT) AS delta
  FROM (SELECT sample_id, contigName, "start" AS pos, 1 AS d FROM aligned
        UNION ALL SELECT sample_id, contigName, "end" + 1 AS pos, -1 AS d FROM aligned)
  GROUP BY sample_id, contigName, pos HAVING sum(d) <> 0)"""

BLOCKS = """blocks AS (
  SELECT * FROM (
    SELECT sample_id, contigName, pos AS "start",
           CAST(lead(pos) OVER (PARTITION BY sample_id, contigName ORDER BY pos) - 1 AS INTEGER) AS "end",
           CAST(sum(delta) OVER (PARTITION BY sample_id, contigName ORDER BY pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS coverage
    FROM events)
  WHERE "end" IS NOT NULL)"""


def merged(name: str, source: str, keys: str) -> str:
    """CTE merging rows of ``source`` where the previous row's end + 1 = start.

    One row number fixes the order of equal rows for both the comparison with
    the previous row and the running count of breaks.
    """
    return f"""{name} AS (
  SELECT {keys}, CAST(min("start") AS INTEGER) AS "start", CAST(max("end") AS INTEGER) AS "end"
  FROM (SELECT *, sum(brk) OVER (PARTITION BY {keys} ORDER BY rn ROWS UNBOUNDED PRECEDING) AS isl
        FROM (SELECT *, CASE WHEN lag("end") OVER (PARTITION BY {keys} ORDER BY rn) + 1 = "start"
                             THEN 0 ELSE 1 END AS brk
              FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "start", "end") AS rn
                    FROM {source})))
  GROUP BY {keys}, isl)"""


def united(name: str, source: str) -> str:
    """CTE of the maximal runs of positions inside at least one row of ``source``."""
    return f"""{name} AS (
  SELECT contigName, CAST(min("start") AS INTEGER) AS "start", CAST(max("end") AS INTEGER) AS "end"
  FROM (SELECT *, sum(CASE WHEN "start" <= reach + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY contigName ORDER BY rn) AS isl
        FROM (SELECT *, max("end") OVER (PARTITION BY contigName ORDER BY rn
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
              FROM (SELECT contigName, "start", "end",
                           row_number() OVER (PARTITION BY contigName ORDER BY "start", "end") AS rn
                    FROM {source} WHERE "start" <= "end")))
  GROUP BY contigName, isl)"""


def low_merged(t: int = 10) -> str:
    return (f"""low_blocks AS (SELECT * FROM blocks WHERE coverage < {t}),\n"""
            + merged("low_merged", "low_blocks", "sample_id, contigName"))


def high_merged(t: int = 60) -> str:
    return (f"""high_blocks AS (SELECT * FROM blocks WHERE coverage > {t}),\n"""
            + merged("high_merged", "high_blocks", "sample_id, contigName"))


def common(name: str, source: str) -> str:
    """Runs of positions inside a region of every sample, by counting region sets."""
    return f"""{name}_ev AS (
  SELECT contigName, pos, sum(d) AS delta
  FROM (SELECT contigName, "start" AS pos, 1 AS d FROM {source}
        UNION ALL SELECT contigName, "end" + 1 AS pos, -1 AS d FROM {source})
  GROUP BY contigName, pos HAVING sum(d) <> 0),
{name}_depth AS (
  SELECT contigName, pos AS "start",
         lead(pos) OVER (PARTITION BY contigName ORDER BY pos) - 1 AS "end",
         sum(delta) OVER (PARTITION BY contigName ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n
  FROM {name}_ev),
{name} AS (
  SELECT contigName, CAST("start" AS INTEGER) AS "start", CAST("end" AS INTEGER) AS "end"
  FROM {name}_depth
  WHERE "end" IS NOT NULL AND n = (SELECT count(DISTINCT sample_id) FROM alignments))"""


BAITS = f"""baits AS (
  SELECT DISTINCT {chr_rule('contig')} AS contigName, "start", "end"
  FROM capture_targets WHERE "start" IS NOT NULL AND "end" IS NOT NULL)"""

ATTR = """coalesce(regexp_extract(attributes, '(?s).*{key}\\s"([^"]+)";', 1), '')"""


def attr(key: str) -> str:
    return ATTR.format(key=key)


GENES = f"""genes AS (
  SELECT line_id, {chr_rule('seqname')} AS contigName, "start", "end", strand,
         {attr('gene_id')} AS geneId
  FROM gtf_records WHERE feature = 'gene')"""

EXONS = f"""exons AS (
  SELECT line_id, {chr_rule('seqname')} AS contigName, "start", "end", strand,
         {attr('gene_id')} AS geneId, {attr('exon_id')} AS exonId,
         {attr('transcript_id')} AS transcriptId
  FROM gtf_records WHERE feature = 'exon')"""

COVERAGE = [USABLE, ALIGNED, EVENTS, BLOCKS]


def common_low(t: int = 10) -> list[str]:
    return COVERAGE + [low_merged(t), common("common_low", "low_merged")]


def common_high(t: int = 60) -> list[str]:
    return COVERAGE + [high_merged(t), common("common_high", "high_merged")]


def with_ctes(ctes, body: str) -> str:
    """``WITH <ctes> <body>``, dropping repeated fragments but keeping their order."""
    seen, parts = set(), []
    for c in ctes:
        if c not in seen:
            seen.add(c)
            parts.append(c)
    return "WITH " + ",\n".join(parts) + "\n" + body
