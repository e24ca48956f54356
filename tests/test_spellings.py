"""Main spellings equal a comparison of all pairs of keywords."""

from __future__ import annotations

import random
from string import ascii_letters

from quillspark.plans.spellings import main_spellings


def one_letter_apart(a, b):
    if len(a) == len(b):
        differing = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differing) == 1 and all(c in ascii_letters for c in differing[0])
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[i] in ascii_letters and longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def by_all_pairs(counts):
    result = []
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if other == word or one_letter_apart(word, other)]
        result.append((word, n, min(near)[1], -min(near)[0]))
    return sorted(result)


def spelled(spark, counts):
    return sorted(map(tuple, main_spellings(spark.createDataFrame(list(counts.items()), "keyword string, cnt long")).collect()))


def test_letters_only(spark):
    counts = {"spark": 9, "Spark": 10, "sparks": 3, "spakr": 1, "2018": 5, "2019": 6, "C#": 2, "C": 7, "é": 4, "éa": 1, "😀x": 3,
              "😀y": 8, "a": 2, "b": 2, "1:x": 1, "x": 9, "w" * 3000: 1, "w" * 2999: 2}
    got = spelled(spark, counts)
    assert got == by_all_pairs(counts)
    main = {word: spelling for word, _, spelling, _ in got}
    assert main["sparks"] == "spark" and main["spark"] == "Spark" and main["2018"] == "2018" and main["éa"] == "é"
    assert main_spellings(spark.createDataFrame([], "keyword string, cnt long")).count() == 0


def test_random_keywords_equal_all_pairs(spark):
    rnd = random.Random(2)
    counts = {"".join(rnd.choice("abA1é") for _ in range(rnd.randint(1, 5))): rnd.randint(1, 6) for _ in range(500)}
    assert spelled(spark, counts) == by_all_pairs(counts)
