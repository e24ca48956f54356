"""Phrases found and counted as a plain loop over made-up rows finds and counts them."""

from __future__ import annotations

import random
from collections import Counter

from quillspark.plans import phrases as ph
from quillspark.sources.tables import SCHEMAS


def by_loop(rows, lift, discount):
    split = [(user, [k for k in (text or "").split(" ") if k]) for user, text, _, _ in rows]
    words = Counter(k for _, ks in split for k in ks)
    pairs = Counter(p for _, ks in split for p in zip(ks, ks[1:]))
    phrases = {(a, b) for (a, b), n in pairs.items() if (n - discount) * sum(words.values()) > lift * words[a] * words[b]}
    terms = Counter()
    for user, ks in split:
        at = 0
        while at < len(ks):
            size = 2 if tuple(ks[at:at + 2]) in phrases else 1
            terms[user, " ".join(ks[at:at + size])] += 1
            at += size
    return phrases, terms


def found(spark, rows, lift=ph.LIFT, discount=ph.DISCOUNT):
    table = spark.createDataFrame(rows, SCHEMAS["users_keywords"])
    phrases = ph.phrases_of(table, lift, discount)
    return {tuple(r) for r in phrases.collect()}, {(r[0], r[1]): r[2] for r in ph.term_counts(table, phrases).collect()}


def test_overlapping_phrases_are_taken_from_the_left(spark):
    # Made-up rows: a run of one word, a chain of three, double spaces, empty rows and a repeated row.
    rows = [(1, "new york city", 1, 1)] * 8 + [(2, "ha ha ha  ha ha", 1, 2)] * 4 + [(1, None, 1, 3), (3, "", 1, 4), (3, "york", 1, 5)]
    rows += [(4, f"w{i} x{i} y{i}", 1, 10 + i) for i in range(200)]
    phrases, terms = found(spark, rows)
    assert phrases == {("new", "york"), ("york", "city"), ("ha", "ha")}
    assert {k: n for k, n in terms.items() if k[0] < 4} == {
        (1, "new york"): 8, (1, "city"): 8, (2, "ha ha"): 8, (2, "ha"): 4, (3, "york"): 1}


def test_random_rows_equal_a_plain_loop(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([0, 0, 1, 2]), " ".join(rnd.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=rnd.randrange(12))), 1, i) for i in range(300)]
    phrases, terms = by_loop(rows, 1, 2)
    assert phrases
    assert found(spark, rows, 1, 2) == (phrases, terms)


def test_no_rows(spark):
    assert found(spark, []) == (set(), {})
