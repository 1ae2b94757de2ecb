"""Alignment flags and CIGAR strings as Spark column expressions.

Everything here is a built-in expression (regular expressions and array
higher-order functions), so it runs inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits.
FLAG_UNMAPPED = 4
FLAG_REVERSE = 16
FLAG_FIRST_MATE = 64
FLAG_SECOND_MATE = 128
FLAG_SECONDARY = 256
FLAG_QC_FAIL = 512
FLAG_DUPLICATE = 1024
FLAG_SUPPLEMENTARY = 2048

# Reads with any of these bits set do not count toward depth:
# unmapped + secondary + QC fail + duplicate = 4 + 256 + 512 + 1024.
DEPTH_FLAG_MASK = 1796

# A whole CIGAR string: operations, each a length and one of nine letters. Possessive repeats need no stack, however many there are.
CIGAR_PATTERN = "^(?:[0-9]++[MIDNSHP=X])++$"


def flag_set(bit: int, flags="flags") -> Column:
    c = F.col(flags) if isinstance(flags, str) else flags
    return (c.bitwiseAND(F.lit(bit)) != 0)


def is_usable(flags="flags", contig="contig", pos="pos", cigar="cigar",
              mask: int = DEPTH_FLAG_MASK) -> Column:
    """A record counts toward depth: no masked flag bit, placed, and a CIGAR present."""
    return (
        (F.col(flags).bitwiseAND(F.lit(mask)) == 0)
        & F.col(contig).isNotNull()
        & F.col(pos).isNotNull()
        & (F.col(pos) >= 1)
        & F.col(cigar).isNotNull()
        & (F.col(cigar) != F.lit("*"))
    )


def is_valid_cigar(cigar="cigar") -> Column:
    c = F.col(cigar) if isinstance(cigar, str) else cigar
    return c.rlike(CIGAR_PATTERN)


def _clipped(cigar: str, pattern: str) -> Column:
    lengths = F.regexp_extract_all(F.regexp_extract(cigar, pattern, 1), F.lit("[0-9]+"), F.lit(0))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + F.coalesce(n.try_cast("long"), F.lit(0)))


def clipped_start(cigar="cigar") -> Column:
    """Number of clipped bases (S, H) before the aligned ones."""
    return _clipped(cigar, "^((?:[0-9]++[SH])*+)")


def clipped_end(cigar="cigar") -> Column:
    """Number of clipped bases (S, H) after the aligned ones."""
    return _clipped(cigar, "((?:[0-9]++[SH])++)$")


# What doesn't move along the reference (I, S, H, P and lengths of zero) goes first. Then each stretch is a run of
# skips (D, N) and the covered lengths (M, =, X) after it, so stretches never touch.
_NO_MOVE = "[0-9]++[ISHP]|(?<![0-9])(?:0++|[0-9]{{19,}}+)[MDN=X]"
_STRETCH = "(?:[0-9]++[DN])*+(?:[0-9]++[M=X])++"
# Positions are added up within blocks of 128 stretches and then over the blocks: appending to one array would copy
# it at every stretch. transform(array(x), s -> ...) computes x once for all its uses.
_BLOCKS_SQL = """
aggregate(
  transform(array(
    transform(regexp_extract_all(regexp_replace({cigar}, '""" + _NO_MOVE + """', ''), '""" + _STRETCH + """', 0),
      t -> aggregate(regexp_extract_all(t, '[0-9]++[MDN=X]', 0),
        named_struct('skip', 0L, 'cover', 0L),
        (acc, o) -> CASE WHEN substring(o, -1, 1) IN ('D', 'N')
          THEN named_struct('skip', acc.skip + CAST(substring(o, 1, length(o) - 1) AS BIGINT), 'cover', acc.cover)
          ELSE named_struct('skip', acc.skip, 'cover', acc.cover + CAST(substring(o, 1, length(o) - 1) AS BIGINT))
        END))),
    s -> transform(sequence(0, (size(s) - 1) div 128),
      k -> aggregate(slice(s, CAST(k * 128 + 1 AS INT), 128),
        named_struct('p', 0L, 'b', CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>)),
        (acc, x) -> named_struct('p', acc.p + x.skip + x.cover, 'b', concat(acc.b, array(
          named_struct('start', acc.p + x.skip, 'end', acc.p + x.skip + x.cover - 1)))))))[0],
  named_struct('p', CAST({pos} AS BIGINT), 'b', CAST(array() AS ARRAY<ARRAY<STRUCT<start: INT, end: INT>>>)),
  (acc, k) -> named_struct('p', acc.p + k.p, 'b', concat(acc.b, array(transform(k.b,
    x -> named_struct('start', CAST(acc.p + x.start AS INT), 'end', CAST(acc.p + x.end AS INT)))))),
  acc -> flatten(acc.b))
"""


# Most reads align in one stretch, clipped or not: its length says it all, without the walk.
_ONE_STRETCH = "^(?:[0-9]++[SH])*+[1-9][0-9]{{0,8}}[M=X](?:[0-9]++[SH])*+$"
_STRETCHES_SQL = """
CASE WHEN {cigar} RLIKE '""" + _ONE_STRETCH + """' THEN array(named_struct('start', CAST({pos} AS INT), 'end',
  CAST(CAST({pos} AS BIGINT) + CAST(regexp_extract({cigar}, '([0-9]++)[M=X]', 1) AS BIGINT) - 1 AS INT)))
ELSE """ + _BLOCKS_SQL + """ END
"""


def aligned_stretches(pos="pos", cigar="cigar") -> Column:
    """Array of ``struct<start:int,end:int>``: the closed reference stretches a read covers.

    Example: pos 1 with ``5M3D5M`` gives ``[1,5]`` and ``[9,13]``; ``5S10M`` at 100
    gives ``[100,109]``.
    """
    return F.expr(_STRETCHES_SQL.format(cigar=cigar, pos=pos))
