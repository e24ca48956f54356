"""Graph operators on DataFrames: connected components and group PageRank.

Both are iterative; every round is a few joins and aggregations, and each
round's result is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor costs one round, not the job.

Connected components use the large-star / small-star rounds of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014): edges are
rewired towards the smallest node of each neighbourhood until every
component is a star around its smallest node.  The number of rounds grows
with the logarithm of the component size, not its diameter, and a hub node
is handled by partial aggregation (its minimum neighbour) and a join, never
by listing its neighbour pairs.  Its joins are merges: the sizes that Spark
estimates for checkpointed edges may be far too low, and a broadcast passes
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.session import shared_root

MAX_ROUNDS = 200


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (lo, hi) with lo < hi, each once."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m.hint("merge"), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    out = (e.join(m.hint("merge"), "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select(F.col("hi").alias("a"), F.col("m").alias("b"))))
    return _undirected(out)


def _all_stars(e: DataFrame) -> bool:
    """Every edge joins a root to a leaf: each higher end has one edge and is no lower end."""
    ends = (e.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(e.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``
    (undirected, self loops and repeats allowed).  Nodes are compared with
    the column's ordering (code-point order for strings).
    """
    spark = nodes.sparkSession
    shared_root(spark)
    e = _undirected(edges).checkpoint(eager=True)
    for _ in range(MAX_ROUNDS):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _all_stars(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.select("node").distinct().join(labels.hint("merge"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))



def group_pagerank(members: DataFrame, damping: float = 0.85, tol: float = 1e-4,
                   max_rounds: int = 300) -> DataFrame:
    """PageRank of members linked through groups: ``node, score``.

    ``members`` has columns ``grp, node, m``: group key, member (distinct
    within its group) and the group's multiplicity.  Two members of a group
    are linked with weight m for each group they share, so a member b
    receives, per group G holding it, m_G * (S_G - s_b), where s_a is a's
    score divided by its total link weight and S_G the sum of s_a over G;
    the member pairs are never built.  Members without links spread their
    score evenly, the teleport share goes evenly to all, and scores sum to 1.
    Rounds stop when no score changes by more than ``tol`` of itself, which
    leaves an error of about damping / (1 - damping) times ``tol``.  Each
    round brings two numbers to the Spark driver: the score of unlinked
    members and the largest relative change.
    """
    spark = members.sparkSession
    shared_root(spark)
    sizes = members.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
    linked = (members.join(sizes.where(F.col("size") >= 2), "grp")
              .select("grp", "node", "m", "size").checkpoint(eager=True))
    weight = linked.groupBy("node").agg(F.sum(F.col("m") * (F.col("size") - 1)).cast("double").alias("w"))
    nodes = (members.select("node").distinct().join(weight, "node", "left")
             .select("node", F.coalesce("w", F.lit(0.0)).alias("w")).checkpoint(eager=True))
    n, unlinked = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("w") == 0)).first()
    rank, dangling = nodes.select("node", "w", F.lit(1.0 / max(n, 1)).alias("score")), unlinked / max(n, 1)
    # Every round reads the links by node, so they are dealt out once; a lost part comes back from the checkpoint.
    by_node = linked.select("grp", "node", "m").repartition("node").persist()
    group = Window.partitionBy("grp")
    try:
        for _ in range(max_rounds):
            share = rank.where(F.col("w") > 0).select("node", (F.col("score") / F.col("w")).alias("share"))
            incoming = (by_node.join(share, "node")
                        .withColumn("others", F.sum("share").over(group) - F.col("share"))
                        .groupBy("node").agg(F.sum(F.col("m") * F.col("others")).alias("inc")))
            base = ((1 - damping) + damping * dangling) / max(n, 1)
            new = (rank.join(incoming, "node", "left")
                   .select("node", "w", F.col("score").alias("old"),
                           (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("score"))
                   .checkpoint(eager=True))
            change, dangling = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")),
                                       F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("score"))), F.lit(0.0))).first()
            rank = new.select("node", "w", "score")
            if change is None or change < tol:
                return rank.select("node", "score")
    finally:
        by_node.unpersist()
    raise RuntimeError("pagerank did not converge")
