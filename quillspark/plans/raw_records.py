"""Jobs over raw CSV post records (``tweet_lines``): ingestion with a
quarantine of bad records, and keyword rows straight from the raw records.

Both jobs parse each record once and write the parsed result in a single
pass, split by status: accepted records and quarantined ones (with the raw
record and the reason) land in two partitions of the same output, so the
input is scanned once however the two parts are used later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.session import new_output_dir
from quillspark.sources import files, records, tables

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def write_parsed(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw records, write them split by status, return (accepted, quarantined)."""
    parsed = records.parse_records(lines)
    status = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINE))
    (parsed.select("file_name", "line_no", "shard", "post_id", "user_id", "text",
                   F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
                   "reason", status.alias("status"))
     .write.mode("overwrite").partitionBy("status").parquet(f"{out}/parsed"))
    stored = spark_of(lines).read.parquet(f"{out}/parsed")
    good = (stored.where(F.col("status") == ACCEPTED)
            .select("file_name", "line_no", "shard", "post_id", "user_id", "text"))
    bad = (stored.where(F.col("status") == QUARANTINE)
           .select("file_name", "line_no", "record", "reason"))
    return good, bad


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def ingest_post_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted post records of the raw shards; rejected ones go to ``<out>/parsed/status=quarantine``."""
    out = out or new_output_dir(spark, "ingest_post_records")
    good, _ = write_parsed(tables.tweet_lines(spark, root), out)
    return good


def raw_shard_keywords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyword rows of the raw shards, with quarantine and one keyword CSV output per shard."""
    out = out or new_output_dir(spark, "raw_shard_keywords")
    good, _ = write_parsed(tables.tweet_lines(spark, root), out)
    rows = good.select("file_name", "line_no", "shard", "user_id",
                       tx.keyword_string("text").alias("keywords"))
    files.write_table(rows, f"{out}/rows", mode="overwrite")
    stored = spark.read.parquet(f"{out}/rows")
    files.write_keyword_files(stored, f"{out}/keyword_files")
    return stored


# DuckDB statement of the accepted records.  RE2 has no possessive
# quantifiers; it does not backtrack either, so the plain form is safe there.
_FIELD_RE2 = r',(?:"(?:[^"]+|"")*"(?:[^,"][^,]*)?|[^",][^,]*)?'
_QUOTED_RE2 = r'^"((?:[^"]+|"")*)"([\s\S]*)$'


def _field_sql(i: int) -> str:
    raw = f"substr(f[{i + 1}], 2)"
    val = (f"CASE WHEN starts_with({raw}, '\"') THEN "
           f"replace(regexp_extract({raw}, '{_QUOTED_RE2}', 1), '\"\"', '\"') || "
           f"regexp_extract({raw}, '{_QUOTED_RE2}', 2) ELSE {raw} END")
    return f"nullif({val}, '')"


PARSED_RECORDS_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, record, regexp_extract_all(',' || record, '{_FIELD_RE2}', 0) AS f
  FROM tweet_lines
), v AS (
  SELECT file_name, line_no, record, f,
         CAST(regexp_extract(file_name, 'tweet_text_([0-9]+)', 1) AS INTEGER) AS shard,
         {_field_sql(0)} AS post_id, {_field_sql(1)} AS uid, {_field_sql(2)} AS text
  FROM s
)
SELECT file_name, line_no, shard, post_id, CAST(uid AS BIGINT) AS user_id, text FROM v
WHERE list_sum(list_transform(f, lambda x: length(x))) = length(record) + 1
  AND len(f) >= 3 AND regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
"""

INGEST_POST_RECORDS_SQL = PARSED_RECORDS_SQL


def _raw_keywords_sql() -> str:
    from quillspark.plans.post_text import KEYWORD_LIST_OF_TEXT_SQL
    return (f"WITH a AS ({PARSED_RECORDS_SQL})\n"
            f"SELECT file_name, line_no, shard, user_id, "
            f"array_to_string({KEYWORD_LIST_OF_TEXT_SQL}, ' ') AS keywords FROM a")


RAW_SHARD_KEYWORDS_SQL = _raw_keywords_sql()
