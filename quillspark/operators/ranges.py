"""Joins of rows to inclusive id ranges.

Spark has no range join, and a broadcast nested-loop join costs
rows x ranges.  Here both sides get an equi-join key instead: ids are
grouped into blocks, each range is exploded into the blocks it touches, and
the join runs on the block key followed by the exact bounds test.

Ids are 64-bit and very unevenly spread (dense below 2^31, sparse 19-digit
ids above), so one block width cannot fit all ranges.  Blocks are therefore
taken per magnitude class (the signed bit length of the id).  Inside a class
the block width is the power of two nearest below the mean span of the range
pieces in that class, which keeps the exploded range table within a few
times the number of ranges and the candidates per block small.

The range table is broadcast only when its exploded size is within
``broadcast_rows``; otherwise both sides shuffle on the block key and AQE's
skew-join handling splits the block of a heavy user.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def _bit_length(x: str) -> str:
    return f"(CASE WHEN {x} = 0 THEN 0 ELSE length(bin({x})) END)"


def magnitude_class_sql(x: str) -> str:
    """Signed bit-length class of x, monotone in x: ..., -2, -1 | 0 | 1, 2, ..."""
    return (f"(CASE WHEN {x} >= 0 THEN {_bit_length(x)} "
            f"ELSE -({_bit_length(f'(~{x})')} + 1) END)")


# Lowest and highest id of magnitude class k.
# Negative bounds shift -1 instead of negating a power of two, so the class
# of -2^63 does not overflow.
_CLASS_LOW = ("(CASE WHEN {k} > 0 THEN shiftleft(1L, {k} - 1) WHEN {k} = 0 THEN 0L "
              "ELSE shiftleft(-1L, -{k} - 1) END)")
_CLASS_HIGH = ("(CASE WHEN {k} > 0 THEN shiftleft(1L, {k} - 1) + (shiftleft(1L, {k} - 1) - 1) "
               "WHEN {k} >= -1 THEN CAST({k} AS BIGINT) "
               "ELSE shiftleft(-1L, -{k} - 2) - 1 END)")


def _pieces(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Ranges split at magnitude-class borders: adds _cls, _lo, _hi."""
    seq = f"sequence({magnitude_class_sql(f'`{lo}`')}, {magnitude_class_sql(f'`{hi}`')})"
    cut = ranges.select("*", F.explode(F.expr(seq)).alias("_cls"))
    low = _CLASS_LOW.format(k="_cls")
    high = _CLASS_HIGH.format(k="_cls")
    return cut.select(
        "*",
        F.expr(f"greatest(`{lo}`, {low})").alias("_lo"),
        F.expr(f"least(`{hi}`, {high})").alias("_hi"),
    )


def _shifts(pieces: DataFrame) -> dict[int, int]:
    """Block width exponent per magnitude class (at most 130 classes)."""
    stats = (pieces.groupBy("_cls")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("_hi").cast("double") - F.col("_lo").cast("double") + 1).alias("span"))
             .collect())
    out = {}
    for row in stats:
        mean = max(1.0, row["span"] / max(1, row["n"]))
        out[int(row["_cls"])] = max(0, min(62, int(math.floor(math.log2(mean)))))
    return out


def _shift_of(cls_sql: str, shifts: dict[int, int]) -> str:
    """SQL for the block width exponent of a magnitude class."""
    if not shifts:
        return "0"
    pairs = ", ".join(f"{c}, {s}" for c, s in sorted(shifts.items()))
    return f"coalesce(element_at(map({pairs}), {cls_sql}), 0)"


def range_matches(rows: DataFrame, ranges: DataFrame, key: str,
                  lo: str = "min_id", hi: str = "max_id", how: str = "inner",
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join rows to the ranges with ``lo <= key <= hi``.

    ``how`` is ``inner`` (one row per matching pair, range columns added),
    ``left_semi`` (rows inside at least one range, each once) or
    ``left_anti`` (rows inside no range).  Ranges with a NULL bound or
    ``lo > hi`` match nothing.
    """
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    pieces = _pieces(valid, lo, hi)
    shifts = _shifts(pieces)
    blocks = pieces.select(
        *[F.col(c) for c in valid.columns],
        "_cls",
        F.explode(F.expr(f"sequence(shiftright(_lo, {_shift_of('_cls', shifts)}), "
                         f"shiftright(_hi, {_shift_of('_cls', shifts)}))")).alias("_blk"),
    )
    n_blocks = blocks.count()
    rcls = magnitude_class_sql(f"`{key}`")
    probe = rows.select("*", F.expr(rcls).alias("_cls"),
                        F.expr(f"shiftright(`{key}`, {_shift_of(rcls, shifts)})").alias("_blk"))
    side = blocks.select(*[F.col(c).alias(f"_r_{c}") for c in valid.columns],
                         F.col("_cls").alias("_r_cls"), F.col("_blk").alias("_r_blk"))
    if n_blocks <= broadcast_rows:
        side = F.broadcast(side)
    cond = ((probe["_cls"] == side["_r_cls"]) & (probe["_blk"] == side["_r_blk"])
            & (probe[key] >= side[f"_r_{lo}"]) & (probe[key] <= side[f"_r_{hi}"]))
    joined = probe.join(side, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*rows.columns)
    return joined.select(*[probe[c] for c in rows.columns],
                         *[side[f"_r_{c}"].alias(c) for c in valid.columns if c not in rows.columns])
