"""Bounded-memory summaries: frequent items and quantile cut points.

``frequent_items`` keeps a Misra-Gries summary of at most ``k`` counters per
partition.  Each Arrow batch is counted, added to the counters, and when
more than ``k`` counters exist the (k+1)-th largest value is subtracted
from all of them and the non-positive ones are dropped.  Every item's
summary count is then a lower bound of its true count that falls short by
at most ``T / (k + 1)``, T being the number of items in the partition.
Summaries of different partitions add up with the same guarantee over the
whole input (mergeable summaries), so the merge is a plain ``groupBy`` sum
over at most ``k`` rows per partition: the shuffle is bounded by
partitions x k whatever the input size, and one item holding a third of all
rows costs one counter per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.session import shared_root

SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("total", T.LongType()),
])


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(items)
            counters = counters.add(items.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object),
                            "cnt": counters.to_numpy(dtype="int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [0], "total": [total]})],
                        ignore_index=True)
    return run


def frequent_items(items: DataFrame, col: str, k: int) -> DataFrame:
    """``item, est, total``: summary counts (lower bounds) and the input size.

    ``est`` is at most ``total / (k + 1)`` below the true count; items whose
    counters were all dropped do not appear (their count is below that bound).
    """
    summaries = items.select(F.col(col).cast("string").alias("item")).mapInPandas(
        _summarize(k), SUMMARY_SCHEMA)
    shared_root(items.sparkSession)
    # The summary is read twice; the input is read and counted once.
    merged = (summaries.groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
              .checkpoint(eager=True))
    total = merged.where(F.col("item").isNull()).select(F.lit(1).alias("_one"), F.col("total"))
    counted = merged.where(F.col("item").isNotNull()).select(F.lit(1).alias("_one"), "item", "cnt")
    return (counted.join(F.broadcast(total), "_one")
            .select("item", F.col("cnt").cast("double").alias("est"), "total"))


def quantile_accuracy(n_cuts: int, rank_slack: float) -> int:
    """``percentile_approx`` accuracy keeping every cut within ``rank_slack`` of its rank.

    The rank error of ``percentile_approx`` is at most n / accuracy, so
    accuracy >= 1 / rank_slack (slack as a fraction of n) is enough.
    """
    return max(10_000, int(1.0 / rank_slack) + 1, n_cuts * 40)
