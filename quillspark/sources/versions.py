"""Stored tables whose parts are replaced as a whole.

A part (one shard, one bucket of keys, one month) is a folder of Parquet files
that is never changed.  To replace parts, a job writes new folders and then
adds one row to the store's manifest that names the current folder of every
part.  Readers take the newest row, so they see either the old or the new
parts, and a job that stops half way leaves folders that nobody reads.
Superseded folders stay until a retention job removes them.  One job at a time
may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.sources.files import write_table

MANIFEST_SCHEMA = "version LONG, parts MAP<STRING, STRING>"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _newest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    manifest = read_if_present(spark, f"{store}/manifest")
    row = manifest.orderBy(F.col("version").desc()).first() if manifest is not None else None
    return (row["version"], dict(row["parts"])) if row else (0, {})


def part_folders(spark: SparkSession, store: str) -> dict[str, str]:
    """The current folder of each part; as many entries as the store has parts."""
    return _newest(spark, store)[1]


def read_store(spark: SparkSession, store: str, schema: str | None = None) -> DataFrame:
    """All current parts as one table.  Give the ``schema`` where the store may still be empty."""
    folders = part_folders(spark, store).values()
    if schema is None:
        return spark.read.parquet(*folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_part(rows: DataFrame, store: str, part: object) -> DataFrame:
    """Make ``rows`` the whole content of one part, also if there are none; returns it as stored."""
    folder = f"{store}/data/{uuid.uuid4().hex}"
    write_table(rows, folder)
    _publish(rows.sparkSession, store, {str(part): folder})
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_parts(rows: DataFrame, store: str, by: str, parts: list) -> None:
    """Make ``rows`` the whole content of ``parts``, the values of column ``by`` that it holds."""
    folder = f"{store}/data/{uuid.uuid4().hex}"
    write_table(rows.withColumn("_part", F.col(by).cast("string")), folder, partition_by="_part")
    _publish(rows.sparkSession, store, {str(p): f"{folder}/_part={p}" for p in parts})


def merge_parts(fresh: DataFrame, store: str, by: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``fresh`` rows with the stored rows of the parts that they fall in; other parts stay as they are.

    ``merge`` gets both together and returns what to keep.  If rows that it gets twice change
    nothing, a stopped call can be repeated.
    """
    spark = fresh.sparkSession
    fresh = fresh.persist()
    # At most one value per part of the store, so the list is small.
    touched = [str(r[0]) for r in fresh.select(by).distinct().collect()]
    if touched:
        held = part_folders(spark, store)
        old = [held[p] for p in touched if p in held]
        rows = fresh.unionByName(spark.read.schema(fresh.schema).parquet(*old)) if old else fresh
        # Few files for each part; a large part is split.
        replace_parts(merge(rows).hint("rebalance", by), store, by, touched)
    fresh.unpersist()


def _publish(spark: SparkSession, store: str, changed: dict[str, str]) -> None:
    version, parts = _newest(spark, store)
    row = spark.createDataFrame([(version + 1, parts | changed)], MANIFEST_SCHEMA)
    write_table(row.coalesce(1), f"{store}/manifest", mode="append")
