"""Continuous jobs over post records and keyword rows arriving as files.

Every job reads a landing folder with Spark's file stream source and keeps
a checkpoint, so a stopped job restarts where it left off:

* append-only outputs (keyword rows, accepted and quarantined records,
  first arrivals, final hourly windows) go through the file sink, whose
  commit log writes each micro-batch exactly once;
* tables updated in place (per-user keyword counts, profiles, daily active
  users) are maintained by ``foreachBatch``: the streaming aggregation emits
  the new totals of the keys a batch touched (update mode), and only the
  table partitions holding those keys are rewritten.  Replaying a batch
  after a failure writes the same totals again, so nothing is counted twice.

``start_*`` functions return the running ``StreamingQuery``; the caller picks
the trigger (a processing-time trigger for a long-running job, or
``availableNow`` to work off what has landed and stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillspark.functions.pieces import keyword_pieces
from quillspark.functions.timeline import utc_day
from quillspark.operators import keywords as kw
from quillspark.operators import posts as po
from quillspark.operators import sessions as se
from quillspark.sources import records, versions
from quillspark.sources.tables import SCHEMAS

# Default number of hash buckets of the in-place tables; a batch rewrites
# only the buckets its keys fall in, so large tables want thousands.
STORE_BUCKETS = 16
# Parts of the hourly counts that are still open.  Every micro-batch loads and
# stores each part, however little it holds, and only a few days are open.
STATE_PARTITIONS = 16
WATERMARK_DELAY = "2 days"
WINDOW = "1 hour"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (one sub-folder per delivery).

    A micro-batch takes all files that have landed, or the oldest
    ``files_per_batch``, with the declared schema of ``table``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/*")


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------ append-only

def start_keyword_extraction(posts: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keyword rows of streamed posts, written to ``out`` partitioned by shard."""
    rows = po.extract_keywords(posts)
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("shard")
         .option("path", out).option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def start_post_ingest(lines: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parsed raw records written to ``out`` split by status (accepted / quarantine)."""
    parsed = records.parse_records(lines)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    rows = parsed.select("file_name", "line_no", "shard", "post_id", "user_id", "text",
                         F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
                         "reason", status.alias("status"))
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("status")
         .option("path", out).option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def start_dedup_posts(posts: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """First arrival of each post id, written to ``out``: ``post_id, first_shard`` and the micro-batch.

    Seen post ids live in the state store, so a repeat is recognised however
    far back the first copy arrived and across restarts.  If the first
    micro-batch with a post holds it in several shards, the smallest counts.
    The time of a micro-batch is kept in the checkpoint, so a repeated one
    gives the same rows, and it replaces what its first attempt wrote.
    """
    arrivals = posts.select("post_id", F.struct(F.current_timestamp().alias("at"), "shard").alias("arrival"))
    first = (arrivals.groupBy("post_id").agg(F.min("arrival").alias("first"))
             .where(F.col("first.at") == F.current_timestamp())
             .select("post_id", F.col("first.shard").alias("first_shard")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(first.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def hourly_hashtags(posts: DataFrame) -> DataFrame:
    """Hourly hashtag counts by posting time with a two-day watermark.

    The watermark is set on the posts before the hashtags are taken out, so
    every post, with or without hashtags, moves event time forward.
    """
    timed = posts.where(F.col("posted_at").isNotNull()).withWatermark("posted_at", WATERMARK_DELAY)
    tags = po.hashtag_tokens(timed, ["posted_at"])
    return (tags.groupBy(F.window("posted_at", WINDOW).alias("w"), "hashtag")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), "hashtag", "cnt"))


# With several stateful operators allowed, Spark filters late rows against
# the previous batch's watermark.  This job has one stateful operator, and a
# row must be dropped exactly when its window ended at or before the
# watermark in force for the batch, so the query runs with that switch off.
_SINGLE_STATEFUL = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_windowed_hashtag_counts(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                  state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Hourly hashtag counts, each window appended once the watermark passes its end.

    ``state_partitions`` holds for a new checkpoint; one that exists keeps its own number.
    """
    w = (hourly_hashtags(posts).writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    conf = posts.sparkSession.conf
    wanted = {_SINGLE_STATEFUL: "false", "spark.sql.shuffle.partitions": str(state_partitions)}
    before = {name: conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        # The query copies the session settings when it starts.
        return _start(w, trigger)
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


# --------------------------------------------------------- in-place tables

def bucket_of(col: str, n: int = STORE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def upsert_partitions(updates: DataFrame, store: str, keys: list[str], part: str) -> None:
    """Replace the rows of ``store`` whose ``keys`` appear in ``updates``.

    Only the parts (values of ``part``) present in ``updates`` are read and
    written anew; they change over in one step, so a stopped batch loses
    nothing and can be repeated.  ``updates`` is used twice, so the caller
    should cache it.  ``versions.read_store`` reads the table.
    """
    spark = updates.sparkSession
    # At most one value per part of the store, so the list is small.
    touched = [str(r[0]) for r in updates.select(part).distinct().collect()]
    if not touched:
        return
    held = versions.part_folders(spark, store)
    merged, old = updates, [held[p] for p in touched if p in held]
    if old:
        before = spark.read.parquet(*old)
        merged = (before.join(updates.select(*keys).distinct(), keys, "left_anti")
                  .unionByName(updates.select(*before.columns)))
    versions.replace_parts(merged, store, part, touched)


def keyword_count_updates(rows: DataFrame) -> DataFrame:
    """Running per-user keyword counts of streamed keyword rows (emit in update mode)."""
    return (rows.select("user_id", F.explode(keyword_pieces("keywords")).alias("keyword"))
            .groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("cnt")))


def _counts_batch(store: str, buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("bucket", bucket_of("user_id", buckets)).persist()
        upsert_partitions(updates, store, ["user_id", "keyword"], "bucket")
        updates.unpersist()
    return run


def start_keyword_counts(rows: DataFrame, store: str, checkpoint: str,
                         trigger: dict | None = None, buckets: int = STORE_BUCKETS) -> StreamingQuery:
    """Keep ``store`` (user_id, keyword, cnt, bucket) equal to the counts so far.

    ``buckets`` must stay the same across restarts of one store.
    """
    w = (keyword_count_updates(rows).writeStream.outputMode("update")
         .foreachBatch(_counts_batch(store, buckets)).option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def _profiles_batch(counts_store: str, profile_store: str, k: int, buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.withColumn("bucket", bucket_of("user_id", buckets)).persist()
        upsert_partitions(updates, counts_store, ["user_id", "keyword"], "bucket")
        users = updates.select("bucket", "user_id").distinct()
        touched = [r[0] for r in users.select("bucket").distinct().collect()]
        counts = (versions.read_store(spark, counts_store).where(F.col("bucket").isin(touched))
                  .join(users, ["bucket", "user_id"], "left_semi"))
        fresh = kw.top_keywords(counts, ("user_id",), k).select(
            "user_id", "keyword", "cnt", "rnk", "bucket").persist()
        # A touched user's whole profile is replaced, so key on the user.
        upsert_partitions(fresh, profile_store, ["user_id"], "bucket")
        fresh.unpersist()
        updates.unpersist()
    return run


def start_top_keywords(rows: DataFrame, counts_store: str, profile_store: str, checkpoint: str,
                       k: int = kw.PROFILE_SIZE, trigger: dict | None = None,
                       buckets: int = STORE_BUCKETS) -> StreamingQuery:
    """Keep per-user top-k profiles current after every micro-batch.

    ``buckets`` must stay the same across restarts of one pair of stores.
    """
    w = (keyword_count_updates(rows).writeStream.outputMode("update")
         .foreachBatch(_profiles_batch(counts_store, profile_store, k, buckets))
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def daily_user_updates(posts: DataFrame) -> DataFrame:
    """Distinct users per UTC day so far (emit in update mode); late posts count."""
    pairs = (posts.where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
             .select(utc_day("posted_at").alias("day"), "user_id")
             .dropDuplicates(["day", "user_id"]))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_users"))


def _days_batch(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("month", F.trunc("day", "month")).persist()
        upsert_partitions(updates, store, ["day"], "month")
        updates.unpersist()
    return run


def start_daily_active_users(posts: DataFrame, store: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep ``store`` (day, n_users) current; a late post updates its day's row."""
    w = (daily_user_updates(posts).writeStream.outputMode("update")
         .foreachBatch(_days_batch(store)).option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def start_user_sessions(posts: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                        pause_seconds: int = se.PAUSE_SECONDS) -> StreamingQuery:
    """Keep the posting times behind user sessions in ``store``; ``plans.sessions.stored_sessions`` reads the sessions.

    A batch rewrites only the days that it has posts of.  However late a post arrives, the
    next read has it in its session, or finds two sessions joined by it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        slots = se.post_slots(batch, pause_seconds).withColumn("day", utc_day(F.timestamp_micros("slot")))
        versions.merge_parts(slots, store, "day", lambda rows: se.merge_slots(rows, "day"))

    return _start(posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
