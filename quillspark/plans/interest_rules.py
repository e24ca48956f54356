"""Which interests go together, as rules between the keywords of user profiles.

A set of keywords is frequent when at least one user in a hundred, and two at least,
have all of them in their profile.  Frequent sets are mined with FP-growth, which
deals the profiles out by keyword and never lists the subsets of a profile.

A profile has ten keywords at most, so 1,023 subsets; each frequent set takes up a
hundredth of the users, so there are at most 102,300 frequent sets, however many users there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import keywords as kw
from quillspark.plans.keyword_table import USER_PROFILES_SQL
from quillspark.session import new_output_dir
from quillspark.sources import tables

#: A frequent set belongs to one user in so many at least, and to so many users at least.
USERS_PER_HOLDER, LEAST_USERS = 100, 2
RULES_SCHEMA = "antecedent string, consequent string, n_users bigint, confidence double, lift double"


def rules_between(profiles: DataFrame) -> DataFrame:
    """``antecedent, consequent, n_users, confidence, lift`` from profile rows ``user_id, keyword``.

    For every frequent set of two keywords or more, each keyword is the consequent of
    the others once.  ``n_users`` have the whole set; ``confidence`` is their share of
    the users who have the antecedent, ``lift`` that share against the consequent's
    share of all users.  A keyword counts once for each user.
    """
    spark = profiles.sparkSession
    baskets = profiles.groupBy("user_id").agg(F.collect_set("keyword").alias("items"))  # a profile's size
    folder = new_output_dir(spark, "interest_rules")
    baskets.write.parquet(f"{folder}/baskets")
    baskets = spark.read.parquet(f"{folder}/baskets")
    n_users = baskets.count()
    if n_users == 0:
        return spark.createDataFrame([], RULES_SCHEMA)
    least = max(LEAST_USERS, -(-n_users // USERS_PER_HOLDER))
    # Half a user less keeps the share clear of rounding: it is multiplied by the number of users and rounded up.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n_users)).fit(baskets)
    (model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).where(F.col("n") >= least)
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    parts = (sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
             .withColumn("rest", F.array_remove("items", F.col("consequent"))))
    of_rest = sets.select(F.col("items").alias("rest"), F.col("n").alias("n_rest"))
    of_one = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_one"))
    return (parts.join(of_rest, "rest").join(of_one, "consequent")
            .select(F.array_join("rest", " ").alias("antecedent"), "consequent", F.col("n").alias("n_users"),
                    (F.col("n") / F.col("n_rest")).alias("confidence"),
                    (F.col("n") / F.col("n_rest") * n_users / F.col("n_one")).alias("lift")))


def interest_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules between the keywords of all user profiles."""
    return rules_between(kw.profiles(tables.users_keywords(spark, root)))


INTEREST_RULES_SQL = f"""
WITH RECURSIVE profile AS ({USER_PROFILES_SQL}),
u AS (SELECT count(DISTINCT user_id) AS n_all FROM profile),
ones AS (SELECT keyword, count(*) AS n_one FROM profile GROUP BY keyword
         HAVING count(*) >= {LEAST_USERS} AND {USERS_PER_HOLDER} * count(*) >= (SELECT n_all FROM u)),
own AS (SELECT user_id, keyword FROM profile JOIN ones USING (keyword)),
grown AS (
  SELECT user_id, [keyword] AS items FROM own
  UNION ALL
  SELECT g.user_id, list_append(g.items, o.keyword) FROM grown g JOIN own o ON o.user_id = g.user_id AND o.keyword > g.items[-1]
),
sets AS (SELECT items, count(*) AS n FROM grown GROUP BY items
         HAVING count(*) >= {LEAST_USERS} AND {USERS_PER_HOLDER} * count(*) >= (SELECT n_all FROM u)),
parts AS (SELECT items, n, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
SELECT array_to_string(r.items, ' ') AS antecedent, p.consequent, p.n AS n_users,
       p.n / r.n AS confidence, p.n / r.n * n_all / n_one AS lift
FROM parts p JOIN sets r ON r.items = list_filter(p.items, lambda x: x <> p.consequent)
JOIN ones o ON o.keyword = p.consequent CROSS JOIN u
"""
