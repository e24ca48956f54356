"""Exact ascending numbering of distinct values without a single-task window.

A bare ``row_number() OVER (ORDER BY id)`` moves every id into one task.
Instead the distinct ids are range-partitioned, sorted inside each
partition and checkpointed; each id gets its index inside the partition from
``monotonically_increasing_id`` (partition index in the high bits, row index
in the low 33 bits), and a table with one row per partition supplies the
number of ids in all earlier partitions.  That table has as many rows as
there are partitions, so broadcasting it is safe at any data size.

The distinct step runs first, as a hash aggregate with map-side partial
aggregation, so a user who owns a third of all rows costs one id in the
range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.session import shared_root

_ROW_BITS = 33


def _partitions(df: DataFrame, n_partitions: int | None) -> int:
    if n_partitions:
        return n_partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def number_distinct(df: DataFrame, col: str, pos_col: str = "pos",
                    n_partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their 0-based ascending number."""
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = ids.repartitionByRange(_partitions(df, n_partitions), col).sortWithinPartitions(col)
    # Both the partition sizes and the local indexes must see the very same
    # partitioning; a reliable checkpoint fixes it (range bounds come from a
    # sample, so two evaluations could cut at different ids).
    shared_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    part = F.spark_partition_id()
    local = ranged.select(
        col,
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _ROW_BITS)).alias("_idx"),
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_off") + F.col("_idx")).alias(pos_col)))
