"""Interest models checked by what they are for: nearest centres, topic
mixtures that separate unrelated vocabularies, embeddings that place
keywords used together next to each other."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quillspark.plans import interests as it


def _made_up_rows(spark, n_users=120, seed=4):
    """Made-up keyword rows: half the users talk about one vocabulary, half about another."""
    rnd = random.Random(seed)
    left = [f"sail{i}" for i in range(12)]
    right = [f"code{i}" for i in range(12)]
    rows, seq = [], 0
    for u in range(n_users):
        vocab = left if u % 2 else right
        for _ in range(6):
            seq += 1
            rows.append((u, " ".join(rnd.choice(vocab) for _ in range(8)), 1, seq))
    return spark.createDataFrame(rows, "user_id bigint, keywords string, shard int, load_seq bigint")


def test_clusters_assign_nearest_centre_and_beat_random(spark, sf01, monkeypatch):
    monkeypatch.setattr(it, "CLUSTER_FEATURES", 1 << 11)  # small enough to look at all of them
    from quillspark.sources import tables
    model, docs = it.fit_interest_clusters(tables.users_keywords(spark, sf01), k=8)
    out = model.transform(docs).select("user_id", "cluster", vector_to_array("features").alias("x")).collect()
    centres = np.array([c for c in model.stages[-1].clusterCenters()])
    xs = np.array([r["x"] for r in out])
    assigned = np.array([r["cluster"] for r in out])
    d = ((xs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == assigned).mean() > 0.99
    cost = d[np.arange(len(xs)), assigned].sum()
    rnd = np.random.default_rng(0).integers(0, len(centres), len(xs))
    assert cost < d[np.arange(len(xs)), rnd].sum()


def test_topic_mixtures_separate_vocabularies(spark):
    rows = _made_up_rows(spark)
    model = it.fit_topics(rows, k=2, max_iter=40)
    mix = model.transform(it.user_documents(rows)).select("user_id", vector_to_array("mix").alias("m")).collect()
    for r in mix:
        assert abs(sum(r["m"]) - 1) < 1e-6
    top = {r["user_id"]: int(np.argmax(r["m"])) for r in mix}
    odd = {t for u, t in top.items() if u % 2}
    even = {t for u, t in top.items() if not u % 2}
    assert len(odd) == 1 and len(even) == 1 and odd != even


def test_topics_do_not_depend_on_how_rows_are_dealt_out(spark):
    rows = _made_up_rows(spark, n_users=30)
    docs = it.user_documents(rows)

    def mixtures(dealt):
        mixed = it.fit_topics(dealt, k=3, max_iter=3).transform(docs).orderBy("user_id")
        return np.array([r["m"] for r in mixed.select(vector_to_array("mix").alias("m")).collect()])

    assert np.allclose(mixtures(rows.repartition(5, "load_seq")), mixtures(rows.coalesce(1)), atol=1e-4)


def test_embeddings_place_co_used_keywords_together(spark):
    """Made-up rows drawn from six small vocabularies: a keyword's nearest
    neighbour should come from its own vocabulary."""
    rnd = random.Random(9)
    groups = [[f"g{g}w{i}" for i in range(4)] for g in range(6)]
    sentences = [(" ".join(rnd.choice(grp) for _ in range(5)),)
                 for grp in (rnd.choice(groups) for _ in range(3000))]
    df = spark.createDataFrame(sentences, "keywords string")
    found = {r["keyword"]: np.array(r["vector"]) for r in it.fit_embeddings(df, dim=12).collect()}
    words = [w for grp in groups for w in grp]
    units = np.array([found[w] / np.linalg.norm(found[w]) for w in words])
    near = units @ units.T - 2 * np.eye(len(words))
    hits = sum(words[int(i)][:2] == w[:2] for w, i in zip(words, near.argmax(axis=1)))
    assert hits >= 0.9 * len(words)


def test_rare_keywords_and_long_profiles_are_whole(spark):
    """Made-up rows: a user with 90 keywords, one of them used by nobody else."""
    words = [f"w{i}" for i in range(89)] + ["once"]
    rows = spark.createDataFrame([(1, " ".join(words), 1, 1), (2, "w1 w2 w3", 1, 2)],
                                 "user_id bigint, keywords string, shard int, load_seq bigint")
    terms = {r["user_id"]: set(r["terms"]) for r in it.user_documents(rows).collect()}
    assert terms[1] == set(words)
    assert {r["keyword"] for r in it.fit_embeddings(rows, dim=4, rounds=2).collect()} == set(words)
