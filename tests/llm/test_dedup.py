"""Near-duplicate texts and vectors against comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from helpers import ODD_TEXTS, documents, empty
from quillspark.llm import embedding_dedup as ed
from quillspark.llm import simhash_dedup as sd


def components(ids, linked):
    """Smallest id reachable from each id."""
    label, changed = dict(zip(ids, ids)), True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text, k=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\r", " ").replace("\n", " ")
             .replace("\t", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in [*ODD_TEXTS, "The cat SAT on\u00a0the mat\u2003and Ä slept", "a\vb\fc d e"]:
        assert sd.fingerprint((text or "")[:9000], 4) == plain_fingerprint((text or "")[:9000])


def test_fingerprint_groups_match_all_pairs(spark):
    rnd = random.Random(4)
    values = {0, (1 << 64) - 1}
    for _ in range(25):  # chains, stars and strangers
        at = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 25)):
            values.add(at)
            for bit in rnd.sample(range(64), rnd.randint(1, 6)):
                at ^= 1 << bit
    signed = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    for bits in (3, 4):
        linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits]
        found = sd.fingerprint_groups(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
        assert sorted(map(tuple, found)) == sorted(components(signed, linked).items())


def test_index_keys_are_not_broadcast(spark):
    # 20,000 fingerprints are small, the keys that they share are not.
    fps = spark.range(20000).select((F.col("id") * (1 << 20)).alias("fp"))
    setting = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4m")
    try:
        assert sd.fingerprint_groups(fps.checkpoint(), 4).count() == 20000
    finally:
        spark.conf.set(setting, before)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    found = sd.simhash_components(docs, 4, 4)
    assert found.count() == docs.count()
    kept = sd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == found.select("component_id").distinct().count()
    assert {r["doc_id"] for r in kept.collect()} >= {0, 4, 5, 7, 8}
    assert sd.simhash_components(empty(docs)).collect() == [] == sd.keep_one_per_group(empty(docs)).collect()


def test_near_copies_are_dropped_without_any_broadcast(spark):
    docs = documents(spark)
    setting = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        assert sd.keep_one_per_group(docs).count() > 0
    finally:
        spark.conf.set(setting, before)


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ed, "CELL_ROWS", 40)
    monkeypatch.setattr(ed, "BLOCK_ROWS", 15)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    vectors = np.concatenate([c + rng.normal(size=(25, 8)) * s for c, s in zip(centres, np.linspace(0.02, 1, 12))])
    vectors = np.concatenate([vectors, vectors[:5] * 3.0, -vectors[:3]])
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1, None), (2, [0.0] * 8), (4, [float("nan")] * 8), (5, [None] + [1.0] * 7), (7, []), (8, [1.0] * 3),
           (10, [float("inf")] + [0.0] * 7), (None, [1.0] * 8), (0, vectors[0].tolist())]
    found = ed.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    label = components([r[0] for r in rows], [(int(a) * 3, int(b) * 3) for a, b in np.argwhere(near)])
    want = {i * 3: (int(near[i].sum()), label[i * 3]) for i in range(len(vectors))}
    want |= {i: (0, i) for i, _ in odd[:7]}
    assert len(found) == len(want)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_vectors_of_every_length_and_their_copies_link(spark, monkeypatch):
    monkeypatch.setattr(ed, "CELL_ROWS", 20)
    monkeypatch.setattr(ed, "BLOCK_ROWS", 15)
    rng = np.random.default_rng(1)
    vectors = [v for length in (3, 6) for v in rng.normal(size=(60, length)).round(1).tolist()]
    vectors += [vectors[3]] * 30 + [vectors[70]] * 5 + [[2.0]] * 2
    rows = [(i * 7 % 997, v) for i, v in enumerate(vectors)]

    def linked(a, b):
        return len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    pairs = [(i, j) for i, a in rows for j, b in rows if i != j and linked(a, b)]
    label = components([i for i, _ in rows], pairs)
    found = ed.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found} == {
        (i, sum(p[0] == i for p in pairs), label[i]) for i, _ in rows}


def test_tables_without_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, ed.vector_links(rows).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    zero = spark.createDataFrame([(1, [0.0]), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, ed.vector_links(zero).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert ed.vector_links(empty(rows)).collect() == []
