"""Jobs on the graph of hashtags used together in posts.

A post's distinct hashtags form one group.  Posts with the same set of
hashtags are merged first (with their number), so the iterative work runs
over distinct sets, which repeat heavily, instead of over posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import graph
from quillspark.operators import posts as po
from quillspark.session import shared_root
from quillspark.sources import tables


def hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hashtag sets of posts with their multiplicity: ``tags, m``.

    ``tags`` is the sorted array of a post's distinct hashtags; posts without
    hashtags are left out.
    The graph jobs read the sets several times, so they are checkpointed once.
    """
    posts = po.spread(tables.tweet_text(spark, root))
    sets = posts.select(F.array_sort(F.array_distinct(po.hashtag_list("text"))).alias("tags"))
    shared_root(spark)
    return (sets.where(F.size("tags") > 0)
            .groupBy("tags").agg(F.count(F.lit(1)).alias("m"))).checkpoint(eager=True)


def hashtag_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of hashtags linked by shared posts, named by their smallest hashtag."""
    sets = hashtag_sets(spark, root)
    nodes = sets.select(F.explode("tags").alias("node"))
    # Each set links its members to its first (smallest) member: a star with
    # the same connectivity as all pairs of the set.
    edges = (sets.where(F.size("tags") >= 2)
             .select(F.element_at("tags", 1).alias("a"),
                     F.explode(F.slice("tags", 2, 1 << 30)).alias("b")))
    comp = graph.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("hashtag"), "component", "size"))



def hashtag_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of hashtags over co-use; edge weight = number of posts holding both."""
    sets = hashtag_sets(spark, root)
    members = sets.select(F.array_join("tags", " ").alias("grp"), "m",
                          F.explode("tags").alias("node"))
    ranked = graph.group_pagerank(members, damping)
    return ranked.select(F.col("node").alias("hashtag"), "score")
