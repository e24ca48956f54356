"""Users with overlapping top-ten keyword sets, exactly, without listing
all pairs of users who share a popular keyword.

The similarity of users with keyword sets S and T is the Jaccard index
c / (|S| + |T| - c) with c = |S & T|.  A set's keywords are ordered from the
rarest to the most used.  Users are grouped by their keywords, one at first:

* In a group of at most ``DIRECT`` users all members are compared.
* A larger group is split: its users are grouped again by each keyword that
  comes later in their sets.  Users who share no later one have exactly the
  group's keywords A in common.  For them it is enough to look at the group's
  first users by (set size, id): each has at least |A| keywords in common with
  S and a set no larger than those after it, so it is at least as similar and
  wins a tie by its smaller id.

Two users meet in the groups of their first common keywords until one of these
is small, or until no common keyword is left.  Most keywords are rare, so few
sets are split far.

Users with equal sets have the same neighbours.  One of them, the head, looks
for the six most similar users (six, because a user may be one of them), and
only the first six of them can be found by others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.operators import keywords as kw
from quillspark.operators.numbering import number_distinct
from quillspark.session import shared_root
from quillspark.sources import tables

NEIGHBOURS = 5
#: Groups of up to so many users are compared member by member.
DIRECT = 1000
_FOUND = "head long, other_id long, common long, similarity double"


def keyword_sets(rows: DataFrame, k: int = kw.PROFILE_SIZE) -> DataFrame:
    """``user_id, kws``: each user's top-k keywords as numbers, those of the fewest users first."""
    prof = kw.profiles(rows, k=k).select("user_id", "keyword").checkpoint(eager=True)
    used = prof.groupBy("keyword").agg(F.count(F.lit(1)).alias("users"))
    numbers = number_distinct(used.select(F.struct("users", "keyword").alias("word")), "word", "number")
    return (prof.join(numbers.select(F.col("word.keyword").alias("keyword"), "number"), "keyword")
            .groupBy("user_id").agg(F.array_sort(F.collect_list("number")).alias("kws")))


def _best_of_group(users: np.ndarray, heads: np.ndarray, sizes: np.ndarray, kws: np.ndarray, most: int) -> list[np.ndarray]:
    """``head, other_id, common, similarity`` of the ``most`` best members for each head; members ascend by id."""
    asks = np.flatnonzero(users == heads)
    words, at = np.unique(kws, return_inverse=True)
    has = np.zeros((len(users), len(words)), np.float32)
    has[np.repeat(np.arange(len(users)), sizes), at] = 1
    common = has[asks] @ has.T
    similarity = common.astype(np.float64) / (sizes[asks, None] + sizes[None, :] - common)
    # Different similarities are further apart than this, so it only settles ties, by the smaller id.
    order = np.arange(len(users)) / (len(users) * (2.0 * sizes.max()) ** 2) - similarity
    best = np.argpartition(order, most - 1, axis=1)[:, :most] if len(users) > most else np.tile(np.arange(len(users)), (len(asks), 1))
    row = np.arange(len(asks))[:, None]
    found = [np.repeat(users[asks], best.shape[1]), users[best].ravel(), common[row, best].ravel().astype(np.int64),
             similarity[row, best].ravel()]
    shared = found[2] > 0
    return [column[shared] for column in found]


def _compare_members(rows: DataFrame, most: int) -> DataFrame:
    """The best members of every group for each head in it; ``rows``: ``grp, user_id, head, kws``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            if table is None or not len(table):
                continue
            table = table.combine_chunks()
            groups = table["grp"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])
            if batch is not None:  # the last group may go on in the next batch
                rest, cuts = table.slice(cuts[-2]), cuts[:-1]
            users, heads = table["user_id"].to_numpy(), table["head"].to_numpy()
            sizes = table["kws"].combine_chunks().value_lengths().to_numpy()
            kws = table["kws"].combine_chunks().flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            found = [_best_of_group(users[a:b], heads[a:b], sizes[a:b], kws[ends[a]:ends[b]], most)
                     for a, b in zip(cuts, cuts[1:])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["head", "other_id", "common", "similarity"])

    return rows.repartition("grp").sortWithinPartitions("grp", "user_id").mapInArrow(run, _FOUND)


def _first_members(rows: DataFrame, most: int) -> DataFrame:
    """The first users of every group by (set size, id), for each head in it; ``rows``: ``sub, user_id, head, kws``."""
    first = Window.partitionBy("sub").orderBy(F.size("kws"), "user_id")
    firsts = (rows.select("sub", "user_id", "kws").withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= most)
              .groupBy("sub").agg(F.collect_list(F.struct("user_id", "kws")).alias("firsts")))
    pairs = (rows.where("user_id = head").join(firsts, "sub").select("head", "kws", F.explode("firsts").alias("other"))
             .withColumn("common", F.size(F.array_intersect("kws", "other.kws")).cast("long")))
    return pairs.select("head", F.col("other.user_id").alias("other_id"), "common",
                        (F.col("common") / (F.size("kws") + F.size("other.kws") - F.col("common"))).alias("similarity"))


def _candidates(members: DataFrame, most: int) -> DataFrame:
    """``head, other_id, common, similarity``: among others, the ``most`` best users for every head."""
    level = members.select("user_id", "head", "kws", F.posexplode("kws").alias("at", "number")).select(
        "user_id", "head", "kws", "at", F.array("number").alias("sub"))
    found = []
    while True:
        large = level.groupBy("sub").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > DIRECT).select("sub").checkpoint(eager=True)
        small = level.join(large, "sub", "left_anti").select(F.xxhash64("sub").alias("grp"), "user_id", "head", "kws")
        found.append(_compare_members(small, most))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        split = level.join(large, "sub", "left_semi")
        found.append(_first_members(split, most))
        level = (split.select("user_id", "head", "kws", "sub", "at", F.posexplode("kws").alias("next", "number"))
                 .where(F.col("next") > F.col("at"))
                 .select("user_id", "head", "kws", F.col("next").alias("at"), F.concat("sub", F.array("number")).alias("sub")))


def similar_users_of(rows: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    shared_root(rows.sparkSession)
    most = neighbours + 1
    sets = keyword_sets(rows).checkpoint(eager=True)
    heads = sets.groupBy("kws").agg(F.min("user_id").alias("head"))
    same = Window.partitionBy("kws").orderBy("user_id")
    members = (sets.withColumn("_r", F.row_number().over(same)).where(F.col("_r") <= most)
               .join(heads, "kws").select("user_id", "head", "kws").checkpoint(eager=True))
    # A pair may be found in several groups; its copies share a rank.
    best = Window.partitionBy("head").orderBy(F.col("similarity").desc(), F.col("other_id").asc())
    lists = (_candidates(members, most).withColumn("_r", F.dense_rank().over(best)).where(F.col("_r") <= most)
             .groupBy("head").agg(F.array_sort(F.collect_set(F.struct("_r", "other_id", "common", "similarity"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["other_id"] != F.col("user_id")), 1, neighbours)
    return (sets.join(heads, "kws").select("user_id", "head").join(lists, "head")
            .select("user_id", F.posexplode(others).alias("_p", "b"))
            .select("user_id", (F.col("_p") + 1).cast("int").alias("rnk"), "b.other_id", "b.common", "b.similarity"))


def similar_users(spark: SparkSession, root: str) -> DataFrame:
    """For each user, the five users whose top-ten keyword sets overlap most."""
    return similar_users_of(tables.users_keywords(spark, root))


SIMILAR_USERS_SQL = """
WITH pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords
  WHERE keywords IS NOT NULL
), counts AS (
  SELECT user_id, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY user_id, keyword
), prof AS (
  SELECT user_id, keyword FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts)
  WHERE rnk <= 10
), sz AS (SELECT user_id, count(*) AS n FROM prof GROUP BY user_id),
pairs AS (
  SELECT a.user_id, b.user_id AS other_id, count(*) AS common
  FROM prof a JOIN prof b ON a.keyword = b.keyword AND a.user_id <> b.user_id
  GROUP BY a.user_id, b.user_id
), scored AS (
  SELECT p.user_id, p.other_id, p.common,
         CAST(p.common AS DOUBLE) / (s1.n + s2.n - p.common) AS similarity
  FROM pairs p JOIN sz s1 ON s1.user_id = p.user_id JOIN sz s2 ON s2.user_id = p.other_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, other_id) AS rnk
  FROM scored
)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, other_id, common, similarity FROM ranked WHERE rnk <= 5
"""
