"""Hashtags that a user has not used yet but is likely to, learned from all users.

Users and hashtags get factors from who used what how often (implicit ALS).  A
hashtag's score for a user is the product of their factors.  All hashtags are scored
for all users: hashtags come in blocks of a fixed size, each sent to the tasks that
hold the users, and a user keeps only the best of every block.

This pays where users differ in what they write about.  Where all draw from the
same hashtags, a list of the most used ones finds more.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import posts as po
from quillspark.operators.numbering import number_distinct
from quillspark.operators.ranking import top_k
from quillspark.session import new_output_dir
from quillspark.sources import tables

RANK, ROUNDS, SEED = 16, 10, 23
#: How much more one use says than none, and how strongly factors are held near zero.
CONFIDENCE, REGULARIZATION = 5.0, 1.0
#: A hashtag of fewer users is not recommended: too little is known of who uses it.
LEAST_USERS = 3
#: Hashtags whose factors are sent to the tasks at once, and users scored at once.
BLOCK_HASHTAGS, BATCH_USERS = 1 << 16, 128


def _best_of_block(users: DataFrame, first: int, factors: np.ndarray, k: int) -> DataFrame:
    """``user_id, tag, score``: each user's k best unused hashtags among those numbered from ``first``.

    A row of ``factors`` without numbers stands for a hashtag that is not to be recommended.
    """
    shared = users.sparkSession.sparkContext.broadcast(factors)  # BLOCK_HASHTAGS rows at most

    def run(batches):
        table = shared.value
        never, places = np.isnan(table[:, 0]), min(k, len(table))
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_USERS):
                part = batch.slice(at, BATCH_USERS)
                own = np.array(part["features"].to_pylist(), np.float32)
                scores = own @ np.nan_to_num(table).T
                scores[:, never] = -np.inf
                for row, used in enumerate(part["used"].to_pylist()):
                    inside = np.array(used, np.int64) - first
                    scores[row, inside[(inside >= 0) & (inside < len(table))]] = -np.inf
                best = np.argpartition(-scores, places - 1, axis=1)[:, :places]
                value = np.take_along_axis(scores, best, axis=1)
                found = np.isfinite(value)
                user = np.repeat(part["user_id"].to_numpy(), found.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(user), pa.array(best[found] + first), pa.array(value[found].astype(float))],
                                                 ["user_id", "tag", "score"])

    return users.mapInArrow(run, "user_id long, tag long, score double")


def recommend(uses: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rnk, hashtag, score``: for each user of ``uses`` (user_id, hashtag, cnt) the k best hashtags not in it.

    Users have fewer where fewer are left.  Equal scores rank by hashtag number, which
    follows code-point order.  An empty table gives an empty result.
    """
    spark, folder = uses.sparkSession, new_output_dir(uses.sparkSession, "recommendations")
    uses.where("user_id IS NOT NULL AND hashtag IS NOT NULL").write.parquet(f"{folder}/uses")
    uses = spark.read.parquet(f"{folder}/uses")
    if uses.isEmpty():
        return spark.createDataFrame([], "user_id long, rnk int, hashtag string, score double")
    users, tags = number_distinct(uses, "user_id", "user").checkpoint(), number_distinct(uses, "hashtag", "tag").checkpoint()
    (uses.join(users, "user_id").join(tags, "hashtag")
     .select("user_id", F.col("user").cast("int"), F.col("tag").cast("int"), F.log1p("cnt").cast("float").alias("weight"))
     .write.parquet(f"{folder}/rated"))
    rated = spark.read.parquet(f"{folder}/rated")
    model = ALS(rank=RANK, maxIter=ROUNDS, implicitPrefs=True, alpha=CONFIDENCE, regParam=REGULARIZATION, seed=SEED,
                userCol="user", itemCol="tag", ratingCol="weight").fit(rated)
    known = rated.groupBy("user").agg(F.first("user_id").alias("user_id"), F.collect_list("tag").alias("used"))
    (model.userFactors.join(known, F.col("id") == F.col("user")).select("user_id", "used", "features")
     .write.parquet(f"{folder}/users"))
    usual = rated.groupBy("tag").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= LEAST_USERS)
    (model.itemFactors.join(usual, F.col("id") == F.col("tag")).select("tag", "features")
     .withColumn("block", F.floor(F.col("tag") / BLOCK_HASHTAGS).cast("int")).write.partitionBy("block").parquet(f"{folder}/tags"))
    stored_users, stored_tags, best = spark.read.parquet(f"{folder}/users"), spark.read.schema(
        "tag int, features array<float>, block int").parquet(f"{folder}/tags"), []
    for block in sorted(r[0] for r in stored_tags.select("block").distinct().collect()):
        rows = stored_tags.where(F.col("block") == block).select("tag", "features").collect()  # BLOCK_HASHTAGS rows at most
        first = min(r["tag"] for r in rows)
        factors = np.full((max(r["tag"] for r in rows) - first + 1, RANK), np.nan, np.float32)
        factors[[r["tag"] - first for r in rows]] = [r["features"] for r in rows]
        best.append(_best_of_block(stored_users, first, factors, k))
    if not best:
        return spark.createDataFrame([], "user_id long, rnk int, hashtag string, score double")
    ranked = top_k(reduce(DataFrame.unionByName, best), ["user_id"], "tag", "score", k)
    return ranked.join(tags, "tag").select("user_id", F.col("rnk").cast("int"), "hashtag", "score")


def hashtag_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten hashtags for every user who has used any, none of them used before."""
    posts = po.spread(tables.tweet_text(spark, root).where("user_id IS NOT NULL"))
    return recommend(po.hashtag_tokens(posts, ["user_id"]).groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("cnt")), k)
