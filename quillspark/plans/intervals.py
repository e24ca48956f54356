"""Jobs on user intervals: computing them, reading the stored interval file
back, checking its coverage and workload, and profiling range by range.

The stored interval file (``id_ranges``) was appended to by reruns, so it
holds repeated lines and empty pairs.  Jobs that select users through it use
a semi join, so a user inside several lines is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import n_pieces
from quillspark.functions.render import render_profiles
from quillspark.operators import intervals as iv
from quillspark.operators import keywords as kw
from quillspark.operators.ranges import range_matches
from quillspark.session import new_output_dir
from quillspark.sources import files, tables, versions

# The page the original interval query reads: 200,000 users from offset 0.
DEFAULT_OFFSET = 0
DEFAULT_LIMIT = iv.DEFAULT_USERS_PER_INTERVAL
# Default id range for range reads: the ids of a 32-bit keyword table.
DEFAULT_LO = 0
DEFAULT_HI = 2**31 - 1


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.users_keywords(spark, root)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return iv.stored_intervals(tables.id_ranges(spark, root))


# ------------------------------------------------------- computing intervals

def user_intervals(spark: SparkSession, root: str, size: int = iv.DEFAULT_USERS_PER_INTERVAL,
                   max_intervals: int | None = None, out: str | None = None) -> DataFrame:
    """Consecutive id ranges of ``size`` users each, also written as an interval file."""
    out = out or new_output_dir(spark, "user_intervals")
    result = iv.user_intervals(_rows(spark, root), size, max_intervals)
    files.write_table(result, f"{out}/intervals", mode="overwrite")
    stored = spark.read.parquet(f"{out}/intervals")
    files.write_interval_file(stored, f"{out}/interval_file", mode="overwrite")
    return stored


def user_intervals_sql(size: int = iv.DEFAULT_USERS_PER_INTERVAL) -> str:
    return f"""
WITH d AS (SELECT DISTINCT user_id FROM users_keywords WHERE user_id IS NOT NULL),
n AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM d)
SELECT pos // {size} AS interval_id, min(user_id) AS min_id, max(user_id) AS max_id,
       count(*) AS n_users FROM n GROUP BY 1
"""


USER_INTERVALS_SQL = user_intervals_sql()


def user_page(spark: SparkSession, root: str, offset: int = DEFAULT_OFFSET,
              limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One page of the ascending distinct user ids, with their numbers."""
    return iv.user_page(_rows(spark, root), offset, limit).select("user_id", "pos")


USER_PAGE_SQL = f"""
WITH d AS (SELECT DISTINCT user_id FROM users_keywords WHERE user_id IS NOT NULL),
n AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM d)
SELECT user_id, pos FROM n WHERE pos >= {DEFAULT_OFFSET} AND pos < {DEFAULT_OFFSET + DEFAULT_LIMIT}
"""


def page_bounds(spark: SparkSession, root: str, offset: int = DEFAULT_OFFSET,
                limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Lowest and highest id and size of one page of distinct users."""
    return iv.page_bounds(iv.user_page(_rows(spark, root), offset, limit))


PAGE_BOUNDS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id FROM users_keywords WHERE user_id IS NOT NULL),
n AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM d)
SELECT min(user_id) AS min_id, max(user_id) AS max_id, count(*) AS n_users
FROM n WHERE pos >= {DEFAULT_OFFSET} AND pos < {DEFAULT_OFFSET + DEFAULT_LIMIT}
"""


def user_range(spark: SparkSession, root: str, lo: int = DEFAULT_LO,
               hi: int = DEFAULT_HI) -> DataFrame:
    """Keyword rows of users with ``lo <= user_id <= hi`` (pushed into the scan)."""
    return (_rows(spark, root).where(F.col("user_id").between(F.lit(lo), F.lit(hi)))
            .select("load_seq", "user_id", "keywords", "shard"))


USER_RANGE_SQL = f"""
SELECT load_seq, user_id, keywords, shard FROM users_keywords
WHERE user_id BETWEEN {DEFAULT_LO} AND {DEFAULT_HI}
"""


# ------------------------------------------------------ the stored file

def stored_interval_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored interval file as typed ranges, empty pairs skipped."""
    return _stored(spark, root)


STORED_INTERVAL_SCAN_SQL = """
SELECT line_no, min_id, max_id FROM id_ranges WHERE min_id IS NOT NULL AND max_id IS NOT NULL
"""


def clean_stored_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines collapsed into disjoint ranges."""
    return iv.merge_ranges(tables.id_ranges(spark, root))


CLEAN_STORED_INTERVALS_SQL = """
WITH v AS (SELECT line_no, min_id, max_id FROM id_ranges
           WHERE min_id IS NOT NULL AND max_id IS NOT NULL AND min_id <= max_id),
f AS (SELECT *, CASE WHEN min_id <= max(max_id) OVER (ORDER BY min_id, max_id, line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS s FROM v),
g AS (SELECT *, sum(s) OVER (ORDER BY min_id, max_id, line_no ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT CAST(grp - 1 AS BIGINT) AS range_no, min(min_id) AS min_id, max(max_id) AS max_id,
       count(*) AS n_lines FROM g GROUP BY grp
"""


def assign_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each keyword row labelled with every stored line that contains its user."""
    rows = _rows(spark, root).select("load_seq", "user_id")
    return range_matches(rows, _stored(spark, root), "user_id").select("load_seq", "user_id", "line_no")


ASSIGN_INTERVALS_SQL = """
SELECT k.load_seq, k.user_id, r.line_no FROM users_keywords k JOIN id_ranges r
ON k.user_id BETWEEN r.min_id AND r.max_id
"""


def uncovered_users(spark: SparkSession, root: str) -> DataFrame:
    """Users that no stored interval covers, with their row counts."""
    users = _rows(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return range_matches(users, _stored(spark, root), "user_id", how="left_anti")


UNCOVERED_USERS_SQL = """
SELECT user_id, count(*) AS n_rows FROM users_keywords k
WHERE NOT EXISTS (SELECT 1 FROM id_ranges r WHERE k.user_id BETWEEN r.min_id AND r.max_id)
GROUP BY user_id
"""


def interval_row_balance(spark: SparkSession, root: str) -> DataFrame:
    """Users, rows and keyword occurrences covered by each stored line.

    Rows are first reduced to one row per user, so the range join sees each
    user once however many rows a heavy user has.
    """
    users = _rows(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(n_pieces("keywords")).alias("n_keywords"))
    lines = _stored(spark, root)
    per_line = (range_matches(users, lines, "user_id")
                .groupBy("line_no")
                .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n_rows").alias("n_rows"),
                     F.sum("n_keywords").alias("n_keywords")))
    return (lines.join(per_line, "line_no", "left")
            .select("line_no", "min_id", "max_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_users", "n_rows", "n_keywords")]))


INTERVAL_ROW_BALANCE_SQL = """
WITH u AS (
  SELECT user_id, count(*) AS n_rows,
         sum(coalesce(len(list_filter(string_split(keywords, ' '), lambda x: x <> '')), 0)) AS n_kw
  FROM users_keywords GROUP BY user_id
), r AS (SELECT * FROM id_ranges WHERE min_id IS NOT NULL AND max_id IS NOT NULL)
SELECT r.line_no, r.min_id, r.max_id, count(u.user_id) AS n_users,
       CAST(coalesce(sum(u.n_rows), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(u.n_kw), 0) AS BIGINT) AS n_keywords
FROM r LEFT JOIN u ON u.user_id BETWEEN r.min_id AND r.max_id
GROUP BY r.line_no, r.min_id, r.max_id
"""


# ------------------------------------------------ profiling by intervals

def covered_rows(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows whose user lies in at least one stored line, each row once."""
    return range_matches(rows, lines, "user_id", how="left_semi")


def profiles_for_intervals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profiles of the users covered by the stored interval file, written as a profile CSV."""
    out = out or new_output_dir(spark, "profiles_for_intervals")
    selected = covered_rows(_rows(spark, root), _stored(spark, root))
    files.write_table(kw.profiles(selected), f"{out}/profiles", mode="overwrite")
    result = spark.read.parquet(f"{out}/profiles")
    files.write_csv(render_profiles(result), f"{out}/profile_file", mode="overwrite")
    return result


_PROFILE_TAIL_SQL = """
), counts AS (
  SELECT user_id, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY user_id, keyword
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts
)"""

PROFILES_FOR_INTERVALS_SQL = """
WITH sel AS (
  SELECT * FROM users_keywords k
  WHERE EXISTS (SELECT 1 FROM id_ranges r WHERE k.user_id BETWEEN r.min_id AND r.max_id)
), pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM sel WHERE keywords IS NOT NULL
""" + _PROFILE_TAIL_SQL + """
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""


def _covered_by_number(rows: DataFrame, size: int, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Rows of the users numbered below size*iterations, and those users' numbers."""
    numbered = iv.numbered_users(rows).where(F.col("pos") < F.lit(int(size) * int(iterations)))
    cutoff = numbered.agg(F.max("user_id")).scalar()
    return rows.where(F.col("user_id") <= cutoff), numbered


def batched_profiles(spark: SparkSession, root: str, size: int = iv.DEFAULT_USERS_PER_INTERVAL,
                     iterations: int = 6) -> DataFrame:
    """Fused run: intervals and the profiles of the first ``iterations`` intervals."""
    rows, numbered = _covered_by_number(_rows(spark, root), size, iterations)
    prof = kw.profiles(rows)
    labels = numbered.select("user_id", F.expr(f"pos div {int(size)}").alias("interval_id"))
    return prof.join(labels, "user_id").select("user_id", "interval_id", "keyword", "cnt", "rnk")


def batched_profiles_sql(size: int = iv.DEFAULT_USERS_PER_INTERVAL, iterations: int = 6) -> str:
    return f"""
WITH d AS (SELECT DISTINCT user_id FROM users_keywords),
n AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM d),
cov AS (SELECT user_id, pos // {size} AS interval_id FROM n WHERE pos < {size * iterations}),
pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords
  WHERE keywords IS NOT NULL AND user_id IN (SELECT user_id FROM cov)
""" + _PROFILE_TAIL_SQL + """
SELECT r.user_id, c.interval_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk
FROM ranked r JOIN cov c USING (user_id) WHERE rnk <= 10
"""


BATCHED_PROFILES_SQL = batched_profiles_sql()


def bounded_top_keywords_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per-user top-k from per-shard top-k lists; counts are lower bounds."""
    per_shard = kw.keyword_counts(rows, ("user_id", "shard"))
    kept = kw.top_keywords(per_shard, ("user_id", "shard"), k)
    merged = kept.groupBy("user_id", "keyword").agg(F.sum("cnt").alias("cnt"))
    return kw.top_keywords(merged, ("user_id",), k).select("user_id", "keyword", "cnt", "rnk")


def bounded_top_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Approximate per-user top-k keywords with lower-bound counts."""
    return bounded_top_keywords_of(_rows(spark, root), k)


def bounded_top_keywords_sql(where: str = "") -> str:
    return f"""
WITH pieces AS (
  SELECT user_id, shard, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords
  WHERE keywords IS NOT NULL {where}
), c AS (
  SELECT user_id, shard, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY ALL
), k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, shard ORDER BY cnt DESC, keyword)
                 AS r FROM c) WHERE r <= 10
), m AS (SELECT user_id, keyword, CAST(sum(cnt) AS BIGINT) AS cnt FROM k GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM m)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""


BOUNDED_TOP_KEYWORDS_SQL = bounded_top_keywords_sql()


def bounded_batched_profiles(spark: SparkSession, root: str,
                             size: int = iv.DEFAULT_USERS_PER_INTERVAL,
                             iterations: int = 40, k: int = 10) -> DataFrame:
    """Low-memory fused run: bounded top-k for the users of the first intervals."""
    rows, _ = _covered_by_number(_rows(spark, root), size, iterations)
    return bounded_top_keywords_of(rows, k)


BOUNDED_BATCHED_PROFILES_SQL = bounded_top_keywords_sql(
    f"AND user_id IN (SELECT user_id FROM (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 "
    f"AS pos FROM (SELECT DISTINCT user_id FROM users_keywords)) WHERE pos < "
    f"{iv.DEFAULT_USERS_PER_INTERVAL * 40})")


# --------------------------------------------------------- resuming runs

def run_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and interval line: first start, first finish, seconds and whether it finished."""
    log = tables.run_log(spark, root)
    per = log.groupBy("run_no", "iteration").agg(
        F.min(F.when(F.col("event") == "started", F.col("logged_at"))).alias("started_at"),
        F.min(F.when(F.col("event") == "done", F.col("logged_at"))).alias("done_at"))
    seconds = (F.unix_micros("done_at") - F.unix_micros("started_at")).cast("double") / 1e6
    return per.select("run_no", "iteration", "started_at", "done_at", seconds.alias("seconds"),
                      F.col("done_at").isNotNull().alias("finished"))


RUN_PROGRESS_REPORT_SQL = """
WITH p AS (
  SELECT run_no, iteration, min(logged_at) FILTER (WHERE event = 'started') AS started_at,
         min(logged_at) FILTER (WHERE event = 'done') AS done_at
  FROM run_log GROUP BY run_no, iteration
)
SELECT run_no, iteration, started_at, done_at,
       (epoch_us(done_at) - epoch_us(started_at)) / 1e6 AS seconds, done_at IS NOT NULL AS finished
FROM p
"""


def pending_rows(rows: DataFrame, lines: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of users inside an unfinished stored line and inside no finished one."""
    done = log.where(F.col("event") == "done").select(F.col("iteration").alias("line_no")).distinct()
    finished = lines.join(done, "line_no", "left_semi")
    unfinished = lines.join(done, "line_no", "left_anti")
    inside = range_matches(rows, unfinished, "user_id", how="left_semi")
    return range_matches(inside, finished, "user_id", how="left_anti")


def resume_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profiles of the users no earlier run finished, appended to the profile output.

    Users already present in ``<out>/profiles`` are not written again, so a
    repeated resume never writes a user twice.  Only the pending users' rows
    are returned, whatever else the output holds.
    """
    out = out or new_output_dir(spark, "resume_profiles")
    pending = pending_rows(_rows(spark, root), _stored(spark, root), tables.run_log(spark, root))
    target = f"{out}/profiles"
    fresh, existing = kw.profiles(pending), versions.read_if_present(spark, target)
    if existing is not None:
        fresh = fresh.join(existing.select("user_id").distinct(), "user_id", "left_anti")
    files.write_table(fresh, target, mode="append")
    return (spark.read.parquet(target).join(pending.select("user_id").distinct(), "user_id", "left_semi")
            .select("user_id", "keyword", "cnt", "rnk"))


def profiles_from_interval_file(spark: SparkSession, root: str, size: int = iv.DEFAULT_USERS_PER_INTERVAL,
                                out: str | None = None) -> DataFrame:
    """Write the user intervals to a file, then profile the users of that file's intervals.

    Both the interval file and the profile CSV (one record per user) replace
    those of an earlier run.  ``interval_id`` is the interval's place in the
    file's ascending order.
    """
    out = out or new_output_dir(spark, "profiles_from_interval_file")
    user_intervals(spark, root, size, out=out)
    # One row per interval of ``size`` users, so numbering them in one task is cheap.
    order = Window.orderBy("min_id")
    intervals = (files.read_interval_file(spark, f"{out}/interval_file")
                 .withColumn("interval_id", (F.row_number().over(order) - 1).cast("long")))
    profiles = kw.profiles(covered_rows(_rows(spark, root), intervals))
    labelled = range_matches(profiles, intervals, "user_id")
    files.write_table(labelled.select("user_id", "interval_id", "keyword", "cnt", "rnk"), f"{out}/profiles", mode="overwrite")
    result = spark.read.parquet(f"{out}/profiles")
    files.write_csv(render_profiles(result), f"{out}/profile_file", mode="overwrite")
    return result


PROFILES_FROM_INTERVAL_FILE_SQL = f"""
WITH d AS (SELECT user_id, (dense_rank() OVER (ORDER BY user_id) - 1) // {iv.DEFAULT_USERS_PER_INTERVAL} AS interval_id
           FROM (SELECT DISTINCT user_id FROM users_keywords)),
pieces AS (SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords WHERE keywords IS NOT NULL
""" + _PROFILE_TAIL_SQL + """
SELECT user_id, interval_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked JOIN d USING (user_id) WHERE rnk <= 10
"""


RESUME_PROFILES_SQL = """
WITH lines AS (SELECT * FROM id_ranges WHERE min_id IS NOT NULL AND max_id IS NOT NULL),
done AS (SELECT DISTINCT iteration FROM run_log WHERE event = 'done'),
fin AS (SELECT * FROM lines WHERE line_no IN (SELECT iteration FROM done)),
unf AS (SELECT * FROM lines WHERE line_no NOT IN (SELECT iteration FROM done)),
sel AS (
  SELECT * FROM users_keywords k
  WHERE EXISTS (SELECT 1 FROM unf WHERE k.user_id BETWEEN unf.min_id AND unf.max_id)
    AND NOT EXISTS (SELECT 1 FROM fin WHERE k.user_id BETWEEN fin.min_id AND fin.max_id)
), pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM sel WHERE keywords IS NOT NULL
""" + _PROFILE_TAIL_SQL + """
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""
