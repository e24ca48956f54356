"""File sources and sinks: keyword files, interval files, profile files.

CSV output uses the common dialect: fields quoted with '"' when needed,
inner quotes doubled, empty strings written as empty fields.  Writers run
on the executors; nothing goes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: str | None = None, replace_partitions: bool = False) -> None:
    """Write CSV files without header.

    With ``replace_partitions`` the write replaces only the partitions
    present in ``df`` (dynamic overwrite) and leaves the others in place.
    """
    w = df.write.options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(partition_by)
    if replace_partitions:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    w.csv(path)


def write_keyword_files(rows: DataFrame, path: str) -> None:
    """One keyword CSV output (user_id, keywords) per shard, replacing only those shards."""
    write_csv(rows.select("shard", "user_id", "keywords"), path,
              partition_by="shard", replace_partitions=True)


def write_interval_file(intervals: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Interval CSV records ``min_id,max_id`` in interval order, no empty pairs."""
    ordered = (intervals.where("min_id IS NOT NULL AND max_id IS NOT NULL")
               .orderBy("interval_id").select("min_id", "max_id"))
    write_csv(ordered, path, mode=mode)


INTERVAL_FILE_SCHEMA = T.StructType([
    T.StructField("min_id", T.LongType()),
    T.StructField("max_id", T.LongType()),
])


def read_interval_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an interval CSV back as typed ranges, skipping empty pairs."""
    df = spark.read.schema(INTERVAL_FILE_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return df.dropna()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: str | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


POST_CSV_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])


def read_post_csv(spark: SparkSession, paths: str | list[str], line_sep: str = "\n",
                  header: bool = False) -> DataFrame:
    """Read post CSV files ``post_id,user_id,text`` with a declared schema.

    Quoted fields may hold commas, quotes and line breaks, so files are read
    whole (``multiLine``); pass ``line_sep="\\r\\n"`` for files with CRLF
    record ends, or a CR stays in the last field.  The shard number comes
    from a ``tweet_text_<n>`` part of the file path.  Spark flags records
    with too few or too many fields as corrupt; those are parsed again by
    the record rules of ``quillspark.sources.records``, so extra fields are
    ignored and short records are rejected.  Output: ``file_name, shard,
    post_id, user_id, text, record, reason`` (``reason`` NULL when accepted,
    ``record`` the raw text of flagged records).
    """
    from quillspark.sources import records

    df = (spark.read.schema(POST_CSV_SCHEMA)
          .options(quote='"', escape='"', multiLine=True, lineSep=line_sep, header=header,
                   mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt")
          .csv(paths))
    raw = df.select("*", F.col("_metadata.file_path").alias("file_name"))
    fields = records.record_fields(F.col("_corrupt"))
    flagged = F.col("_corrupt").isNotNull()
    uid = F.when(flagged, records.field_value(fields, 1)).otherwise(F.col("user_id"))
    uid_ok = F.coalesce(uid.rlike(records.USER_ID), F.lit(False)) & uid.try_cast("bigint").isNotNull()
    reason = (F.when(flagged & ~records.is_complete(F.col("_corrupt"), fields), F.lit(records.UNTERMINATED))
              .when(flagged & (F.size(fields) < 3), F.lit(records.TOO_FEW_FIELDS))
              .when(~uid_ok, F.lit(records.BAD_USER_ID)))
    text = F.when(flagged, records.field_value(fields, 2)).otherwise(F.col("text"))
    post_id = F.when(flagged, records.field_value(fields, 0)).otherwise(F.col("post_id"))
    return raw.select(
        "file_name",
        F.regexp_extract("file_name", records.SHARD_OF_FILE, 1).try_cast("int").alias("shard"),
        post_id.alias("post_id"), uid.try_cast("bigint").alias("user_id"),
        F.when(text != "", text).alias("text"),
        F.col("_corrupt").alias("record"), reason.alias("reason"))
