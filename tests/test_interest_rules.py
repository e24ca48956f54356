"""Interest rules equal what counting every subset of every profile gives."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from quillspark.plans.interest_rules import rules_between


def rules_by_subsets(profiles):
    n_users = len(profiles)
    n = Counter(s for p in profiles for size in range(1, len(p) + 1) for s in combinations(sorted(p), size))
    rules = {}
    for items, count in n.items():
        if len(items) > 1 and count >= 2 and 100 * count >= n_users:
            for b in items:
                rest = tuple(x for x in items if x != b)
                rules[" ".join(rest), b] = (count, count / n[rest], count / n[rest] * n_users / n[(b,)])
    return rules


@pytest.mark.parametrize("n_users", [7, 250, 301])  # one in a hundred is 2.5 and 3.01 users
def test_rules_equal_counting_all_subsets(spark, n_users):
    rnd = random.Random(n_users)
    words = ["Zoo", "a", "b", "B", "é", "x#", "k1", "k2", "k3", "k4", "k5", "k6", "k7", "k8"]
    profiles = [set(rnd.choices(words, [1 / (i + 1) ** 2 for i in range(len(words))], k=rnd.randint(1, 8))) for _ in range(n_users)]
    rows = spark.createDataFrame([(u, k) for u, p in enumerate(profiles) for k in p], "user_id long, keyword string")
    found = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rules_between(rows).collect()}
    want = rules_by_subsets(profiles)
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert rules_between(rows.where("false")).collect() == []
