"""Latent topics of documents, learned by expectation maximisation over all documents.

Every keyword occurrence of a document is shared out between the topics, by how
much the topic uses the keyword and how much the document uses the topic.  The
shares, added up, are the next round's topics and mixtures.  A document's
keywords and mixture stay in its partition; only the topics, of a fixed
size, are added up across partitions and sent out again each round.  A round
therefore shuffles nothing that grows with the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that are worked on at once, so that their shares stay small.
BLOCK = 2048
#: Prior weight of a keyword in a topic, above that of the plain estimate.
TOPIC_PRIOR = 0.1


def hashed(terms: str, n_features: int) -> Column:
    """The keywords of an array column as feature numbers below ``n_features``."""
    return F.transform(terms, lambda t: F.pmod(F.hash(t), F.lit(n_features)))


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of log gamma for positive ``x``, to about eight digits."""
    y = x + 6
    return np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - sum(1 / (x + i) for i in range(6))


def shares(words: np.ndarray, sizes: np.ndarray, mixes: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Each topic's share (row) of each keyword occurrence (column); ``sizes`` are the documents' numbers of occurrences."""
    found = np.take(topics, words, axis=1) * np.repeat(mixes, sizes, axis=1)
    found /= found.sum(axis=0)
    return found


def per_document(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares added up for each document; no document may be empty."""
    return np.add.reduceat(found, np.cumsum(sizes) - sizes, axis=1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            docs = batch.column(0).slice(start, BLOCK)
            packed = [docs.flatten().to_numpy().astype(np.int32), docs.value_lengths().to_numpy().astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], ["words", "sizes"])


@dataclass
class TopicModel:
    """``used``: occurrences of each feature (column) in each topic (row); ``prior``: weight of every topic in a mixture."""

    used: np.ndarray
    prior: float

    def transform(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with an array column ``terms``) and ``mix``, the vector of each document's topic weights."""
        k, n_features = self.used.shape
        used, prior = np.maximum(self.used, 1e-9), self.prior
        topics = docs.sparkSession.sparkContext.broadcast(
            np.exp(digamma(used) - digamma(used.sum(axis=1, keepdims=True))) + 1e-100)

        def mixtures(docs: list[np.ndarray]) -> np.ndarray:
            sizes = np.array([len(d) for d in docs])
            weights = np.full((k, len(docs)), prior)
            open_ = np.flatnonzero(sizes)
            while len(open_):  # documents whose mixture still changes
                words = np.concatenate([docs[i] for i in open_])
                now = prior + per_document(shares(words, sizes[open_], np.exp(digamma(weights[:, open_])), topics.value), sizes[open_])
                change = np.abs(now - weights[:, open_]).mean(axis=0)
                weights[:, open_] = now
                open_ = open_[change >= 1e-3]
            return (weights / weights.sum(axis=0)).T

        @F.pandas_udf("array<double>")
        def mix(words: pd.Series) -> pd.Series:
            docs = list(words)
            return pd.Series([m for i in range(0, len(docs), BLOCK) for m in mixtures(docs[i:i + BLOCK])])

        once = mix.asNondeterministic()  # else a filter on the result works it out a second time
        return docs.withColumn("mix", array_to_vector(once(hashed("terms", n_features))))


def fit_topics(docs: DataFrame, k: int, rounds: int, n_features: int, seed: int) -> TopicModel:
    """``k`` topics of ``docs`` (array column ``terms``); every round uses all occurrences of all documents.

    The topics start from random weights of the features, so the result does not
    depend on how the documents are dealt out.
    """
    context = docs.sparkSession.sparkContext
    prior = 50 / k  # of a topic in a document, above that of the plain estimate
    packed = (docs.where(F.size("terms") > 0).select(hashed("terms", n_features).alias("words"))
              .mapInArrow(_blocks, "words binary, sizes binary"))
    tasks = max(packed.rdd.getNumPartitions(), 3 * context.defaultParallelism)
    state = packed.repartition(tasks).rdd.map(
        lambda r: (np.frombuffer(r.words, np.int32), np.frombuffer(r.sizes, np.int32), None))
    used = np.random.default_rng(seed).random((k, n_features))

    def shared_out(topics):
        def run(blocks):
            total = np.zeros((k, n_features))
            for words, sizes, mixes in blocks:
                if words is None:  # the last round's sum
                    continue
                mixes = np.zeros((k, len(sizes)), np.float32) if mixes is None else mixes
                found = shares(words, sizes, mixes + np.float32(prior), topics.value)
                for t in range(k):
                    total[t] += np.bincount(words, found[t], n_features)
                yield words, sizes, per_document(found, sizes)
            yield None, None, total
        return run

    for _ in range(rounds):
        weights = (used + TOPIC_PRIOR) / (used + TOPIC_PRIOR).sum(axis=1, keepdims=True)
        after = state.mapPartitions(shared_out(context.broadcast(weights.astype(np.float32)))).persist(StorageLevel.MEMORY_AND_DISK)
        used = after.filter(lambda b: b[0] is None).map(lambda b: b[2]).treeReduce(np.add)
        state.unpersist()
        state = after
    state.unpersist()
    return TopicModel(used, prior + 1)
