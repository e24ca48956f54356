"""Jobs over post records (``tweet_text``): the keyword rule stage by stage,
keyword rows and the reports built on hashtags, mentions and links.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
like the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.functions.timeline import utc_day
from quillspark.operators import keywords as kw
from quillspark.operators import posts as po
from quillspark.operators.ranking import top_k
from quillspark.sources import tables

# DuckDB spellings of the keyword rule's patterns (RE2 accepts them as is).
_WS = tx.WHITESPACE
_PUNCT = tx.PUNCTUATION
_LINK = tx.LINK


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return po.spread(tables.tweet_text(spark, root))


# DuckDB list expression of the keyword rule over a text expression.
def _keyword_list_sql(text: str) -> str:
    return (
        "list_filter(flatten(list_transform("
        f"list_filter(regexp_split_to_array(coalesce({text}, ''), '{_WS}'), "
        f"lambda w: w <> '' AND w <> 'RT' AND NOT regexp_matches(w, '{_LINK}')), "
        f"lambda w: flatten(list_transform(list_filter(regexp_split_to_array(w, '{_PUNCT}'), "
        "lambda f: f <> ''), lambda f: CASE WHEN starts_with(f, '#') THEN [replace(f, '#', '')] "
        "WHEN starts_with(f, '@') THEN []::VARCHAR[] "
        "ELSE regexp_split_to_array(f, '[_/]+') END)))), lambda x: x <> '')"
    )


KEYWORD_LIST_OF_TEXT_SQL = _keyword_list_sql("text")

_WORDS_CTE = f"""
w0 AS (
  SELECT post_id, user_id, shard,
         list_filter(regexp_split_to_array(text, '{_WS}'), lambda x: x <> '') AS ws
  FROM tweet_text WHERE text IS NOT NULL
), words AS (
  SELECT post_id, user_id, shard, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS pos FROM w0
), content AS (
  SELECT * FROM words WHERE word <> 'RT' AND NOT regexp_matches(word, '{_LINK}')
), f0 AS (
  SELECT post_id, user_id, shard, pos,
         list_filter(regexp_split_to_array(word, '{_PUNCT}'), lambda x: x <> '') AS fs
  FROM content
), frags AS (
  SELECT post_id, user_id, shard, pos, unnest(fs) AS fragment,
         unnest(range(1, len(fs) + 1)) AS frag_no FROM f0
)"""


# ------------------------------------------------------------ rule by stage

def post_words(spark: SparkSession, root: str) -> DataFrame:
    """Every post split into its white-space separated words, with positions."""
    return po.post_words(_posts(spark, root))


POST_WORDS_SQL = ("WITH" + _WORDS_CTE +
                  "\nSELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, word FROM words")


def content_words(spark: SparkSession, root: str) -> DataFrame:
    """Words without retweet markers and links."""
    return po.content_words(_posts(spark, root))


CONTENT_WORDS_SQL = ("WITH" + _WORDS_CTE +
                     "\nSELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, word FROM content")


def post_links(spark: SparkSession, root: str) -> DataFrame:
    """Link words of each post with their scheme."""
    return po.post_links(_posts(spark, root))


POST_LINKS_SQL = ("WITH" + _WORDS_CTE + r"""
SELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, word AS link,
       regexp_extract(word, '^(https?|ftp|mailto|www)[:.]', 1) AS scheme
FROM words WHERE regexp_matches(word, '""" + _LINK + "')")


def post_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Content words split into fragments at punctuation."""
    return po.post_fragments(_posts(spark, root))


POST_FRAGMENTS_SQL = ("WITH" + _WORDS_CTE + """
SELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, CAST(frag_no AS INTEGER) AS frag_no,
       fragment FROM frags""")


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag keywords per post."""
    return po.post_hashtags(_posts(spark, root))


POST_HASHTAGS_SQL = ("WITH" + _WORDS_CTE + """
SELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, CAST(frag_no AS INTEGER) AS frag_no,
       replace(fragment, '#', '') AS hashtag
FROM frags WHERE starts_with(fragment, '#') AND replace(fragment, '#', '') <> ''""")


def post_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per post: the fragments the mention filter drops."""
    return po.post_mentions(_posts(spark, root))


POST_MENTIONS_SQL = ("WITH" + _WORDS_CTE + """
SELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, CAST(frag_no AS INTEGER) AS frag_no,
       substr(fragment, 2) AS mention
FROM frags WHERE starts_with(fragment, '@')""")


def split_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Plain fragments split at underscores and slashes."""
    return po.split_compounds(_posts(spark, root))


SPLIT_COMPOUNDS_SQL = ("WITH" + _WORDS_CTE + """, c0 AS (
  SELECT *, list_filter(regexp_split_to_array(fragment, '[_/]+'), lambda x: x <> '') AS ps
  FROM frags WHERE NOT starts_with(fragment, '#') AND NOT starts_with(fragment, '@')
), c1 AS (
  SELECT post_id, user_id, shard, pos, frag_no, unnest(ps) AS keyword,
         unnest(range(1, len(ps) + 1)) AS part_no FROM c0
)
SELECT post_id, user_id, shard, CAST(pos AS INTEGER) AS pos, CAST(frag_no AS INTEGER) AS frag_no,
       CAST(part_no AS INTEGER) AS part_no, keyword FROM c1""")


EXTRACT_KEYWORDS_SQL = f"""
SELECT post_id, user_id, shard, array_to_string({KEYWORD_LIST_OF_TEXT_SQL}, ' ') AS keywords
FROM tweet_text
"""


# ------------------------------------------------------------- profiles

def posts_to_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts straight to each user's top ten keywords."""
    posts = _posts(spark, root).where(F.col("user_id").isNotNull())
    counts = (po.post_keyword_tokens(posts, ["user_id"])
              .groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("cnt")))
    return kw.top_keywords(counts).select("user_id", "keyword", "cnt", "rnk")


POSTS_TO_PROFILES_SQL = f"""
WITH t AS (
  SELECT user_id, unnest({KEYWORD_LIST_OF_TEXT_SQL}) AS keyword FROM tweet_text
  WHERE user_id IS NOT NULL
), c AS (SELECT user_id, keyword, count(*) AS cnt FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM c)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 10
"""


def monthly_post_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top ten keywords per UTC calendar month of posting."""
    from quillspark.functions.timeline import utc_month
    posts = (_posts(spark, root)
             .where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
             .withColumn("month", utc_month("posted_at")))
    counts = (po.post_keyword_tokens(posts, ["user_id", "month"])
              .groupBy("user_id", "month", "keyword").agg(F.count(F.lit(1)).alias("cnt")))
    return (kw.top_keywords(counts, ("user_id", "month"))
            .select("user_id", "month", F.col("rnk").cast("int"), "keyword", "cnt"))


MONTHLY_POST_PROFILES_SQL = f"""
WITH t AS (
  SELECT user_id, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
         unnest({KEYWORD_LIST_OF_TEXT_SQL}) AS keyword
  FROM tweet_text WHERE user_id IS NOT NULL AND posted_at IS NOT NULL
), c AS (SELECT user_id, month, keyword, count(*) AS cnt FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, month ORDER BY cnt DESC, keyword) AS rnk
      FROM c)
SELECT user_id, month, CAST(rnk AS INTEGER) AS rnk, keyword, cnt FROM r WHERE rnk <= 10
"""


# ------------------------------------------------------------- hashtags

_HASHTAG_LIST_SQL = (
    "list_filter(list_transform(list_filter(flatten(list_transform("
    f"list_filter(regexp_split_to_array(coalesce(text, ''), '{_WS}'), "
    f"lambda w: w <> '' AND w <> 'RT' AND NOT regexp_matches(w, '{_LINK}')), "
    f"lambda w: regexp_split_to_array(w, '{_PUNCT}'))), lambda f: starts_with(f, '#')), "
    "lambda f: replace(f, '#', '')), lambda h: h <> '')"
)


def user_hashtag_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten most used hashtags."""
    posts = _posts(spark, root).where(F.col("user_id").isNotNull())
    counts = (po.hashtag_tokens(posts, ["user_id"])
              .groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("cnt")))
    return (top_k(counts, ["user_id"], "hashtag", "cnt", 10)
            .select("user_id", F.col("rnk").cast("int"), "hashtag", "cnt"))


USER_HASHTAG_PROFILES_SQL = f"""
WITH t AS (SELECT user_id, unnest({_HASHTAG_LIST_SQL}) AS hashtag FROM tweet_text
           WHERE user_id IS NOT NULL),
c AS (SELECT user_id, hashtag, count(*) AS cnt FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, hashtag) AS rnk FROM c)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, hashtag, cnt FROM r WHERE rnk <= 10
"""


def top_hashtags_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used hashtags of each source shard."""
    counts = (po.hashtag_tokens(_posts(spark, root), ["shard"])
              .groupBy("shard", "hashtag").agg(F.count(F.lit(1)).alias("cnt")))
    return (top_k(counts, ["shard"], "hashtag", "cnt", 10)
            .select("shard", F.col("rnk").cast("int"), "hashtag", "cnt"))


TOP_HASHTAGS_PER_SHARD_SQL = f"""
WITH t AS (SELECT shard, unnest({_HASHTAG_LIST_SQL}) AS hashtag FROM tweet_text),
c AS (SELECT shard, hashtag, count(*) AS cnt FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY cnt DESC, hashtag) AS rnk FROM c)
SELECT shard, CAST(rnk AS INTEGER) AS rnk, hashtag, cnt FROM r WHERE rnk <= 10
"""


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily hashtag usage by UTC posting day, with distinct users."""
    posts = (_posts(spark, root).where(F.col("posted_at").isNotNull())
             .withColumn("day", utc_day("posted_at")))
    tags = po.hashtag_tokens(posts, ["day", "user_id"])
    per_user = tags.groupBy("day", "hashtag", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_user.groupBy("day", "hashtag")
            .agg(F.sum("c").alias("cnt"), F.count("user_id").alias("n_users")))


HASHTAG_DAILY_COUNTS_SQL = f"""
WITH t AS (SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, user_id,
                  unnest({_HASHTAG_LIST_SQL}) AS hashtag
           FROM tweet_text WHERE posted_at IS NOT NULL)
SELECT day, hashtag, count(*) AS cnt, count(DISTINCT user_id) AS n_users FROM t GROUP BY ALL
"""


def trending_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC day the k hashtags whose number of users rose most over the seven days before.

    The first seven days have no complete week before them and no rows.
    """
    posts = _posts(spark, root).where(F.col("posted_at").isNotNull())
    first_day = tables.tweet_text(spark, root).select(F.min(utc_day("posted_at"))).scalar()
    uses = po.hashtag_tokens(posts.where(F.col("user_id").isNotNull()), ["posted_at", "user_id"])
    daily = (uses.select(utc_day("posted_at").alias("day"), "hashtag", "user_id").distinct()
             .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_users")))
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rising = (daily.withColumn("week_before", F.coalesce(F.sum("n_users").over(week), F.lit(0)))
              .withColumn("rise", 7 * F.col("n_users") - F.col("week_before"))
              .where((F.col("rise") > 0) & (F.col("day") >= F.date_add(first_day, 7))))
    order = Window.partitionBy("day").orderBy(F.col("rise").desc(), "hashtag")
    return (rising.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)
            .select("day", "rnk", "hashtag", "n_users", "week_before", "rise"))


TRENDING_HASHTAGS_SQL = f"""
WITH u AS (SELECT DISTINCT CAST(posted_at AS DATE) AS day, unnest({_HASHTAG_LIST_SQL}) AS hashtag, user_id
           FROM tweet_text WHERE user_id IS NOT NULL AND posted_at IS NOT NULL),
d AS (SELECT day, hashtag, count(*) AS n_users FROM u GROUP BY day, hashtag),
w AS (SELECT a.day, a.hashtag, a.n_users, CAST(coalesce(sum(b.n_users), 0) AS BIGINT) AS week_before
      FROM d a LEFT JOIN d b ON a.hashtag = b.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1
      GROUP BY a.day, a.hashtag, a.n_users),
r AS (SELECT *, 7 * n_users - week_before AS rise FROM w
      WHERE day >= (SELECT CAST(min(posted_at) AS DATE) + 7 FROM tweet_text)),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS rnk FROM r WHERE rise > 0)
SELECT day, CAST(rnk AS INTEGER) AS rnk, hashtag, n_users, week_before, rise FROM n WHERE rnk <= 10
"""


# ------------------------------------------------------------- mentions

def hashtag_usage_levels(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag usage by shard, by month, by both and in total: ``hashtag, level, shard, month, cnt, n_users``.

    ``shard`` and ``month`` are NULL where a level does not use them.  Posts without a
    time are a group of their own with a NULL month.  All levels come from one scan, counted first by
    hashtag, shard, month and user.
    """
    month = F.trunc("posted_at", "month").alias("month")
    once = (po.hashtag_tokens(_posts(spark, root), ["shard", month, "user_id"])
            .groupBy("hashtag", "shard", "month", "user_id").agg(F.count(F.lit(1)).alias("cnt")))
    tag, shard, month = F.col("hashtag"), F.col("shard"), F.col("month")
    unused = F.grouping("shard") * 2 + F.grouping("month")
    level = F.element_at(F.array(*map(F.lit, ["shard_month", "shard", "month", "total"])), (unused + 1).cast("int"))
    return (once.groupingSets([[tag, shard], [tag, month], [tag, shard, month], [tag]], tag, shard, month)
            .agg(level.alias("level"), F.sum("cnt").alias("cnt"), F.count_distinct("user_id").alias("n_users"))
            .select("hashtag", "level", "shard", "month", "cnt", "n_users"))


_HASHTAG_LEVEL_SQL = """
SELECT hashtag, '{level}' AS level, {shard} AS shard, {month} AS month, count(*) AS cnt, count(DISTINCT user_id) AS n_users
FROM t GROUP BY ALL"""

HASHTAG_USAGE_LEVELS_SQL = f"""
WITH t AS (SELECT shard, CAST(date_trunc('month', posted_at) AS DATE) AS m, user_id, unnest({_HASHTAG_LIST_SQL}) AS hashtag FROM tweet_text)
""" + " UNION ALL ".join(_HASHTAG_LEVEL_SQL.format(level=level, shard=shard, month=month) for level, shard, month in (
    ("shard", "t.shard", "NULL"), ("month", "NULL", "t.m"), ("shard_month", "t.shard", "t.m"), ("total", "NULL", "NULL")))


_MENTION_LIST_SQL = (
    "list_transform(list_filter(flatten(list_transform("
    f"list_filter(regexp_split_to_array(coalesce(text, ''), '{_WS}'), "
    f"lambda w: w <> '' AND w <> 'RT' AND NOT regexp_matches(w, '{_LINK}')), "
    f"lambda w: regexp_split_to_array(w, '{_PUNCT}'))), lambda f: starts_with(f, '@')), "
    "lambda f: substr(f, 2))"
)


def _handles(posts: DataFrame, keep: list[str]) -> DataFrame:
    m = po.mention_tokens(posts, keep).where(F.col("mention") != "")
    # ASCII letters only are lower-cased, so other scripts keep their case.
    return m.withColumn("handle", F.translate("mention", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                              "abcdefghijklmnopqrstuvwxyz"))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each handle is mentioned, in how many posts and by how many users."""
    h = _handles(_posts(spark, root), ["post_id", "user_id"])
    per_post = h.groupBy("handle", "post_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("handle").agg(F.sum("c").alias("n_mentions"), F.count_distinct("post_id").alias("n_posts"),
                                          F.count_distinct("user_id").alias("n_authors"))


MENTION_COUNTS_SQL = f"""
WITH t AS (SELECT post_id, user_id, unnest({_MENTION_LIST_SQL}) AS mention FROM tweet_text),
h AS (SELECT post_id, user_id,
             translate(mention, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle
      FROM t WHERE mention <> '')
SELECT handle, count(*) AS n_mentions, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT user_id) AS n_authors FROM h GROUP BY handle
"""


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted edges from posting users to the handles they mention."""
    posts = _posts(spark, root).where(F.col("user_id").isNotNull())
    h = _handles(posts, ["post_id", "user_id"])
    per_post = h.groupBy("user_id", "handle", "post_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_post.groupBy("user_id", "handle")
            .agg(F.sum("c").alias("n_mentions"), F.count(F.lit(1)).alias("n_posts")))


MENTION_EDGES_SQL = f"""
WITH t AS (SELECT post_id, user_id, unnest({_MENTION_LIST_SQL}) AS mention FROM tweet_text
           WHERE user_id IS NOT NULL),
h AS (SELECT post_id, user_id,
             translate(mention, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle
      FROM t WHERE mention <> '')
SELECT user_id, handle, count(*) AS n_mentions, count(DISTINCT post_id) AS n_posts
FROM h GROUP BY user_id, handle
"""


# ---------------------------------------------------------------- links

def link_hosts(links: DataFrame) -> DataFrame:
    """Adds ``host``: the lower-cased host a link points to ('' dropped)."""
    rest = F.regexp_replace(F.col("link"), r"^(https?:|ftp:|mailto:|www\.)/*", "")
    cut = F.regexp_extract(rest, r"^([^/?#),]*)", 1)
    host = F.when(F.col("scheme") == "mailto", F.regexp_extract(cut, r"([^@]*)$", 1)).otherwise(cut)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return links.withColumn("host", lowered).where(F.col("host") != "")


def link_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Which hosts posts link to: links, distinct posts and distinct users per host."""
    links = link_hosts(po.post_links(_posts(spark, root), ["post_id", "user_id"]))
    per_post = links.groupBy("host", "post_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("host").agg(F.sum("c").alias("n_links"), F.count_distinct("post_id").alias("n_posts"),
                                        F.count_distinct("user_id").alias("n_users"))


LINK_HOST_COUNTS_SQL = ("WITH" + _WORDS_CTE + r""", l AS (
  SELECT post_id, user_id, word,
         regexp_extract(word, '^(https?|ftp|mailto|www)[:.]', 1) AS scheme,
         regexp_extract(regexp_replace(word, '^(https?:|ftp:|mailto:|www\.)/*', ''), '^([^/?#),]*)', 1)
           AS cut
  FROM words WHERE regexp_matches(word, '""" + _LINK + r"""')
), h AS (
  SELECT post_id, user_id,
         translate(CASE WHEN scheme = 'mailto' THEN regexp_extract(cut, '([^@]*)$', 1) ELSE cut END,
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM l
)
SELECT host, count(*) AS n_links, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT user_id) AS n_users FROM h WHERE host <> '' GROUP BY host""")
