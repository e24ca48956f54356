"""Ranked search returns what scoring every document for every query returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quillspark.llm import lexical_search
from tests.llm.helpers import documents, empty

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_scoring_all(docs, queries, top):
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    rows = set()
    for item_id, text in queries:
        scores = []
        for doc_id, counts in held:
            length = 100 - 25 + (25 * sum(counts.values()) * n_docs) // max(all_terms, 1)
            score = 0
            for term in terms_of(text):
                holding, times = sum(term in c for _, c in held), counts[term]
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * ((1000000000 * times) // (1000 * times + 12 * length))
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize("block_terms", [50, 2_000_000])
def test_equals_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "naïve", "漢字", "A-b", "x_y", "É"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7 % 401, " ".join(random.choices(words, weights, k=random.choice([0, 1, 5, 40])))) for i in range(401)]
    docs += [(1000 + i, "w1 w40 w41 W41") for i in range(90)]  # copies tie, so the lowest ids rank
    queries = [(i, " ".join(random.choices(words, k=8))) for i in range(12)] + [(50, "w41, w1! w41"), (51, "W66 w66"), (52, "...")]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                          spark.createDataFrame(queries, "item_id long, text string"), 20)
    assert {tuple(r) for r in found.collect()} == ranked_by_scoring_all(docs, queries, 20)


def test_odd_rows(spark):
    docs, queries = documents(spark), spark.createDataFrame([(1, "WORD one"), (2, None), (3, "")], "item_id long, text string")
    rows = lexical_search.rank_documents(docs, queries).collect()
    assert {r["item_id"] for r in rows} == {1} and sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert None in {r["doc_id"] for r in rows}
    assert lexical_search.rank_documents(empty(docs), queries).count() == 0
    assert lexical_search.rank_documents(docs, empty(queries)).count() == 0


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", 1)
    docs = spark.createDataFrame([(1, "red fox"), (2, "red hen"), (3, "blue jay")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "fox"), (2, "jay"), (3, "hen")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, queries)
    assert {(r["item_id"], r["doc_id"]) for r in found.collect()} == {(1, 1), (2, 3), (3, 2)}
