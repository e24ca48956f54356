"""Profile variants: the original quirks, incremental merging, drift and rendering."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import split_pieces
from quillspark.functions.render import render_profiles
from quillspark.operators import keywords as kw
from quillspark.session import new_output_dir
from quillspark.sources import files, tables, versions


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.users_keywords(spark, root)


# ----------------------------------------------------------------- legacy

def legacy_profiles_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """Profiles with the original quirks, for comparison with old output.

    NULL keywords read as 'None' and empty pieces stay as the keyword ''.
    A user with exactly one row gets the first k pieces of that row, each
    with count 1, repeats included.  Other users are counted properly and
    ties go to the keyword that appeared first (lowest load_seq, then
    position).  One-row users are recognised from a per-user aggregate
    that also carries the head of the row, so no join with the raw rows is
    needed.
    """
    pieces_col = split_pieces(F.coalesce(F.col("keywords"), F.lit("None")))
    users = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(F.slice(pieces_col, 1, k)).alias("head"))
    singles = (users.where(F.col("n_rows") == 1)
               .select("user_id", F.posexplode("head").alias("_p", "keyword"))
               .select("user_id", "keyword", F.lit(1).cast("long").alias("cnt"),
                       (F.col("_p") + 1).cast("int").alias("rnk")))
    occ = rows.select("user_id", "load_seq", F.posexplode(pieces_col).alias("pos", "keyword"))
    counts = occ.groupBy("user_id", "keyword").agg(
        F.count(F.lit(1)).alias("cnt"), F.min(F.struct("load_seq", "pos")).alias("first"))
    w = Window.partitionBy("user_id").orderBy(F.col("cnt").desc(), F.col("first").asc())
    ranked = counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    # An inner join stays above the ranking; Spark would move a semi join down to the raw rows.
    multi = (ranked.join(users.where(F.col("n_rows") > 1).select("user_id"), "user_id")
             .select("user_id", "keyword", "cnt", "rnk"))
    return multi.unionByName(singles)


def legacy_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles reproducing the original quirks."""
    return legacy_profiles_of(_rows(spark, root))


LEGACY_PROFILES_SQL = """
WITH r AS (SELECT user_id, load_seq, string_split(coalesce(keywords, 'None'), ' ') AS ps
           FROM users_keywords),
u AS (SELECT user_id, count(*) AS n FROM r GROUP BY user_id),
single AS (
  SELECT r.user_id, unnest(ps[1:10]) AS keyword, unnest(range(1, len(ps[1:10]) + 1)) AS rnk
  FROM r JOIN u USING (user_id) WHERE u.n = 1
), occ AS (
  SELECT r.user_id, load_seq, unnest(ps) AS keyword, unnest(range(0, len(ps))) AS pos
  FROM r JOIN u USING (user_id) WHERE u.n > 1
), c AS (
  SELECT user_id, keyword, count(*) AS cnt, min(load_seq * 100000 + pos) AS first FROM occ GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, first) AS rnk FROM c
)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
UNION ALL SELECT user_id, keyword, 1 AS cnt, CAST(rnk AS INTEGER) AS rnk FROM single
"""


# ------------------------------------------------------------ incremental

def _manifest_path(store: str) -> str:
    return f"{store}/manifest"


def merged_shards(spark: SparkSession, store: str, last: int) -> tuple[int, list[int], str | None]:
    """Newest version number; shards and counts path of the fullest version without shards after ``last``."""
    manifest = versions.read_if_present(spark, _manifest_path(store))
    if manifest is None:
        return 0, [], None
    newest = manifest.agg(F.max("version")).first()[0] or 0
    best = (manifest.where(F.array_max("shards") <= last)
            .orderBy(F.size("shards").desc(), F.col("version").desc()).first())
    return (newest, list(best["shards"]), best["path"]) if best else (newest, [], None)


def merge_shard_counts(spark: SparkSession, rows: DataFrame, store: str, last: int) -> DataFrame:
    """Per-user keyword counts over all shards up to ``last``, from the stored ones and the shards they lack.

    The store keeps versions.  The merge starts from the fullest version that
    holds no later shard, adds the counts of the missing shards on (user_id,
    keyword), writes a new counts table and only then appends a manifest row
    naming it and the shards it holds.  So a rerun never adds counts twice, an
    earlier shard can be run again, and a stopped merge leaves an unlisted
    folder that readers ignore.
    """
    newest, done, path = merged_shards(spark, store, last)
    todo = sorted(set(range(1, last + 1)) - set(done))
    if path is not None and not todo:
        return spark.read.parquet(path)
    merged = kw.keyword_counts(rows.where(F.col("shard").isin(todo)))
    if path is not None:
        merged = (spark.read.parquet(path).unionByName(merged)
                  .groupBy("user_id", "keyword").agg(F.sum("cnt").alias("cnt")))
    new_path = f"{store}/counts/{uuid.uuid4().hex}"
    files.write_table(merged, new_path)
    entry = spark.createDataFrame([(newest + 1, sorted(done + todo), new_path)],
                                  "version INT, shards ARRAY<INT>, path STRING")
    files.write_table(entry.coalesce(1), _manifest_path(store), mode="append")
    return spark.read.parquet(new_path)


def incremental_profile_merge(spark: SparkSession, root: str, shard: int = 14,
                              store: str | None = None) -> DataFrame:
    """Merge one shard's counts into the stored counts and return refreshed top-ten profiles.

    A store that does not yet hold the earlier shards is given them in the
    same merge, so the result covers every shard up to ``shard`` and no other.
    """
    store = store or new_output_dir(spark, "keyword_count_store")
    counts = merge_shard_counts(spark, _rows(spark, root), store, shard)
    return kw.top_keywords(counts).select("user_id", "keyword", "cnt", "rnk")


INCREMENTAL_PROFILE_MERGE_SQL = """
WITH pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords
  WHERE keywords IS NOT NULL AND shard <= 14
), counts AS (
  SELECT user_id, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts
)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""


# ------------------------------------------------------------------ drift

def profile_drift(spark: SparkSession, root: str, split_shard: int = 14) -> DataFrame:
    """How each user's top ten changed between shards <= s and shards > s.

    Both sides are ranked in one aggregation keyed by (user_id, side); the
    users with a profile on both sides come from a window over the same
    user partitioning.
    """
    rows = _rows(spark, root).withColumn("after", F.col("shard") > split_shard)
    ranked = kw.profiles(rows, by=("user_id", "after"))
    sides = F.size(F.collect_set("after").over(Window.partitionBy("user_id")))
    both = ranked.withColumn("_sides", sides).where(F.col("_sides") == 2)
    before = both.where(~F.col("after")).select("user_id", "keyword", F.col("rnk").alias("rnk_before"))
    after = both.where(F.col("after")).select("user_id", "keyword", F.col("rnk").alias("rnk_after"))
    joined = before.join(after, ["user_id", "keyword"], "full_outer")
    status = (F.when(F.col("rnk_before").isNotNull() & F.col("rnk_after").isNotNull(), "kept")
              .when(F.col("rnk_after").isNotNull(), "new").otherwise("dropped"))
    return joined.select("user_id", "keyword", "rnk_before", "rnk_after", status.alias("status"))


PROFILE_DRIFT_SQL = """
WITH pieces AS (
  SELECT user_id, shard > 14 AS after, unnest(string_split(keywords, ' ')) AS keyword
  FROM users_keywords WHERE keywords IS NOT NULL
), c AS (SELECT user_id, after, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, after ORDER BY cnt DESC, keyword)
                     AS rnk FROM c) WHERE rnk <= 10),
both_users AS (SELECT user_id FROM r GROUP BY user_id HAVING count(DISTINCT after) = 2),
b AS (SELECT user_id, keyword, CAST(rnk AS INTEGER) AS rnk_before FROM r
      WHERE NOT after AND user_id IN (SELECT user_id FROM both_users)),
a AS (SELECT user_id, keyword, CAST(rnk AS INTEGER) AS rnk_after FROM r
      WHERE after AND user_id IN (SELECT user_id FROM both_users))
SELECT coalesce(b.user_id, a.user_id) AS user_id, coalesce(b.keyword, a.keyword) AS keyword,
       rnk_before, rnk_after,
       CASE WHEN rnk_before IS NOT NULL AND rnk_after IS NOT NULL THEN 'kept'
            WHEN rnk_after IS NOT NULL THEN 'new' ELSE 'dropped' END AS status
FROM b FULL OUTER JOIN a ON b.user_id = a.user_id AND b.keyword = a.keyword
"""


# ----------------------------------------------------------------- render

def render_profile_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's profile rendered as one text field, written as a profile CSV."""
    out = out or new_output_dir(spark, "render_profile_csv")
    rendered = render_profiles(kw.profiles(_rows(spark, root)))
    files.write_csv(rendered, f"{out}/profile_file", mode="overwrite")
    return spark.read.schema("user_id BIGINT, profile STRING").options(**files.CSV_OPTIONS).csv(
        f"{out}/profile_file")
