"""Typed readers for the stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  The readers
declare the schema instead of inferring it, so a job fails fast on a
mismatched file and Catalyst can prune columns and push filters into the
scan from the first plan on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # One row per delivered post record, in delivery order.
    "tweet_text": T.StructType([
        T.StructField("post_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("shard", T.IntegerType()),
    ]),
    # Raw CSV records of shards that still arrive unparsed.
    "tweet_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]),
    # The keyword table: one row per loaded post.
    "users_keywords": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("load_seq", T.LongType()),
    ]),
    # The stored user-interval file, in file order.
    "id_ranges": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("min_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
    ]),
    # Progress lines of profiling runs.
    "run_log": T.StructType([
        T.StructField("run_no", T.IntegerType()),
        T.StructField("iteration", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def tweet_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_text")


def tweet_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_lines")


def users_keywords(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users_keywords")


def id_ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "id_ranges")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")
