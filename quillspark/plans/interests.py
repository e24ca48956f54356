"""Interest models learned from the keyword table.

A user is described by all of its keywords, each weighted 1 + floor(log2(count)),
so a very active user weighs more without one account dominating.  Keywords are
hashed to a fixed number of features, which bounds the cluster centres and
topics that the Spark driver holds without leaving any keyword out.

* ``user_interest_clusters``: MLlib's k-means on L2-normalised weights.
* ``topic_profiles``: latent topics learned from all keyword rows in every round
  (expectation maximisation), then each user's topic mixture.
* ``keyword_embeddings``: factors of the counts of keywords used near each
  other (implicit ALS); every such keyword gets a vector, and keywords, counts
  and vectors stay distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces
from quillspark.operators import keywords as kw
from quillspark.operators import topics
from quillspark.operators.numbering import number_distinct
from quillspark.operators.topics import TopicModel
from quillspark.session import shared_root
from quillspark.sources import tables

CLUSTER_FEATURES, TOPIC_FEATURES = 1 << 17, 1 << 15
#: How far apart in a row two keywords may stand to count as used together.
NEIGHBOURS = 5
SEED = 17


def user_documents(rows: DataFrame) -> DataFrame:
    """``user_id, terms``: each user's keywords repeated by log-scaled count."""
    counts = kw.keyword_counts(rows)
    reps = (F.floor(F.log2(F.col("cnt"))) + 1).cast("int")
    return (counts.select("user_id", F.array_repeat("keyword", reps).alias("rep"))
            .groupBy("user_id").agg(F.flatten(F.collect_list("rep")).alias("terms")))


def fit_interest_clusters(rows: DataFrame, k: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fitted k-means pipeline and the users' documents it was fitted on."""
    docs = user_documents(rows)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=CLUSTER_FEATURES),
        Normalizer(inputCol="tf", outputCol="features", p=2.0),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ])
    return pipe.fit(docs), docs


def user_interest_clusters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """``user_id, cluster``: each user's interest group (users with keywords only)."""
    model, docs = fit_interest_clusters(tables.users_keywords(spark, root), k)
    return model.transform(docs).select("user_id", F.col("cluster").cast("int"))


def fit_topics(rows: DataFrame, k: int = 10, max_iter: int = 20) -> TopicModel:
    """Topics over keyword rows as documents; every round uses all rows."""
    docs = rows.select(keyword_pieces("keywords").alias("terms"))
    return topics.fit_topics(docs, k, max_iter, TOPIC_FEATURES, SEED)


def topic_profiles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``user_id, topic, weight``: each user's mixture over k topics (weights sum to 1)."""
    rows = tables.users_keywords(spark, root)
    model = fit_topics(rows, k)
    mixed = model.transform(user_documents(rows))
    return (mixed.select("user_id", F.posexplode(vector_to_array("mix")).alias("topic", "weight"))
            .select("user_id", F.col("topic").cast("int"), "weight"))


def neighbour_counts(rows: DataFrame) -> DataFrame:
    """``a, b, cnt``: how often keyword b stands within ``NEIGHBOURS`` places of keyword a, in both directions."""
    placed = rows.select(keyword_pieces("keywords").alias("ks")).select("ks", F.posexplode("ks").alias("i", "a"))
    after = placed.select("a", F.explode(F.slice("ks", F.col("i") + 2, NEIGHBOURS)).alias("b")).where("a <> b")
    # Counted once for both directions, so that each pair is shuffled once.
    once = (after.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count(F.lit(1)).alias("cnt")))
    return once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b"), "cnt"))


def fit_embeddings(rows: DataFrame, dim: int = 50, rounds: int = 10) -> DataFrame:
    """``keyword, vector`` for every keyword that stands near another one."""
    pairs = neighbour_counts(rows).checkpoint(eager=True)
    ids = number_distinct(pairs, "a", "id").select("a", F.col("id").cast("int")).checkpoint(eager=True)
    rated = (pairs.join(ids, "a").select(F.col("id").alias("item"), "b", "cnt")
             .join(ids.select(F.col("a").alias("b"), F.col("id").alias("near")), "b")
             .select("item", "near", F.log1p("cnt").cast("float").alias("weight")))
    model = ALS(rank=dim, maxIter=rounds, implicitPrefs=True, alpha=10.0, seed=SEED,
                userCol="item", itemCol="near", ratingCol="weight").fit(rated)
    return (model.userFactors.join(ids, "id")
            .select(F.col("a").alias("keyword"), F.col("features").cast("array<double>").alias("vector")))


def keyword_embeddings(spark: SparkSession, root: str, dim: int = 50) -> DataFrame:
    """``keyword, vector``: keywords used near the same others get similar vectors."""
    shared_root(spark)
    return fit_embeddings(tables.users_keywords(spark, root), dim)
