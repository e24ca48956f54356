"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows handled at once, so that a task holds few texts as Python objects.
ROWS = 512


def pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows (no copy)."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """``fn`` over slices of ``df``'s rows; one batch out for each slice in."""
    def run(batches):
        yield from map(fn, pieces(batches))
    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """Texts as Python strings, null as the empty text."""
    return [x or "" for x in column.to_pylist()]


def sample_texts(labelled: DataFrame, label: str, most: int) -> dict[str, list[str]]:
    """Up to ``most`` different texts of each value of ``label``: those with the smallest hashes, in that order.

    So the sample depends on neither order, partitioning nor copies.  No column may be null.
    """
    rows = labelled.select(label, "text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("hash"))
    chosen = rows.select(label, "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    found: dict[str, list[str]] = {}
    for value, text in (rows.join(F.broadcast(chosen), [label, "hash"]).dropDuplicates([label, "hash"])
                        .orderBy(label, "hash").select(label, "text").toLocalIterator()):
        found.setdefault(value, []).append(text)
    return found


def sum_vectors(parts: DataFrame, fan_in: int = 64, combine: np.ufunc = np.add) -> DataFrame:
    """Sum vectors that tasks made: ``part long, slot int, vector binary`` to one row per slot.

    ``combine`` may be another way to join two vectors that zeros leave as they are.
    ``vector`` holds int64 values and has the same length in all rows of a
    slot.  Rows meet in two steps, first by slot and group of parts and then
    by slot, so no task reads the vectors of all parts of a large input.  A
    task streams its rows and holds one running sum at a time.
    """
    def add_up(batches):
        slot, total = None, None
        for batch in pieces(batches, 16):
            for key, raw in zip(batch["slot"].to_pylist(), batch["vector"].to_pylist()):
                if key != slot:
                    if slot is not None:
                        yield _vector(slot, total)
                    slot, total = key, np.zeros(len(raw) // 8, np.int64)
                combine(total, np.frombuffer(raw, np.int64), out=total)
        if slot is not None:
            yield _vector(slot, total)

    def _vector(slot, total):
        return pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()),
                                           "vector": pa.array([total.tobytes()], pa.binary())})

    group = F.pmod(F.xxhash64("part"), F.lit(fan_in))
    first = (parts.select("slot", group.alias("grp"), "vector").repartition("slot", "grp")
             .sortWithinPartitions("slot").select("slot", "vector")
             .mapInArrow(add_up, "slot int, vector binary"))
    return (first.repartition("slot").sortWithinPartitions("slot")
            .mapInArrow(add_up, "slot int, vector binary"))
