"""The keyword rule: hand-derived vectors, a plain-Python statement of the
rule on random text, and the DuckDB statement of the rule."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.plans.post_text import KEYWORD_LIST_OF_TEXT_SQL

VECTORS = [
    ("RT @bob: Loving #Big_Data and spark_sql/ml! https://t.co/x", "Loving Big_Data and spark sql ml"),
    ("RT: rt RT (RT) #RT", "RT rt RT RT"),
    ("http://a.b https://a.b ftp://a mailto:a@b.c www.a.b", ""),
    ("(http://t.co/x)", "http t co x"),
    ("HTTP://A.B", "HTTP A B"),
    ("www.a.b,hello wwwx", "wwwx"),
    ("#a#b ##c #", "ab c"),
    ("#a_b/c", "a_b/c"),
    ("a#b C#", "a#b C#"),
    ("#@x", "@x"),
    ("x_@y x/#z", "x @y x #z"),
    ("@a_b/c .@d @e's @f-g", "g"),
    ("me@x.com", "me@x com"),
    ("don't `q` 'hi'", "don't `q` 'hi'"),
    ("don’t", "don t"),
    ("café naïve 日本 #café", "caf na ve caf"),
    ("3.14 1,000 a-b", "3 14 1 000 a b"),
    ("a &amp; b", "a amp b"),
    ("a RT http://x\u001fb", "a b"),
    ("a\tb\nRT\r\nc", "a b c"),
    ("___ /// !!!", ""),
    ("", ""),
    ("Spark spark the the", "Spark spark the the"),
    ("é@x é#y_z", "y_z"),
    (None, ""),
]

_LINK = re.compile(r"^(https?:|ftp:|mailto:|www\.)")
_PUNCT = re.compile(r"[^a-zA-Z0-9@#_/'`]+")


def rule(text: str | None) -> str:
    """The keyword rule written word by word in plain Python."""
    out = []
    for w in (text or "").split():
        if w == "RT" or _LINK.match(w):
            continue
        for f in _PUNCT.split(w):
            if not f:
                continue
            if f.startswith("#"):
                out.append(f.replace("#", ""))
            elif not f.startswith("@"):
                out.extend(re.split(r"[_/]+", f))
    return " ".join(p for p in out if p)


def test_vectors_match_plain_rule():
    for text, want in VECTORS:
        assert rule(text) == want, text


def test_keyword_string_vectors(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(VECTORS)], "i int, text string")
    got = dict(df.select("i", tx.keyword_string("text").alias("k")).collect())
    for i, (text, want) in enumerate(VECTORS):
        assert got[i] == want, text


# Alphabet for random text: every separator class, link prefixes, markers and
# characters outside ASCII.
_PIECES = ["a", "B", "z9", "_", "/", "#", "@", "'", "`", "-", ".", ",", ":", "RT", "rt", "http:",
           "https://", "ftp:", "mailto:", "www.", " ", "  ", "\t", "\n", "\r\n", " ", " ",
           "　", "\u001f", "\u0085", "​", "é", "日", "’", "\U0001F343", "(", ")"]


def test_random_text_matches_plain_rule(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.choice(_PIECES) for _ in range(rnd.randint(0, 25))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = dict(df.select("i", tx.keyword_string("text").alias("k")).collect())
    bad = [(t, got[i], rule(t)) for i, t in enumerate(texts) if got[i] != rule(t)]
    assert not bad, bad[:5]


def test_step_form_reassembles_keywords(spark):
    """Words, fragments, hashtags and compound parts give the same keywords in order."""
    df = spark.createDataFrame([(str(i), 1, 1, t) for i, (t, _) in enumerate(VECTORS)],
                               "post_id string, user_id bigint, shard int, text string")
    keys = ("post_id",)
    from quillspark.operators import posts as po
    tags = po.post_hashtags(df, keys).select("post_id", "pos", "frag_no", F.lit(0).alias("part_no"),
                                             F.col("hashtag").alias("keyword"))
    plain = po.split_compounds(df, keys).select("post_id", "pos", "frag_no", "part_no", "keyword")
    pieces = tags.unionByName(plain).groupBy("post_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "frag_no", "part_no", "keyword"))),
                                 lambda s: s["keyword"]), " ").alias("k"))
    got = dict(pieces.collect())
    for i, (text, want) in enumerate(VECTORS):
        assert got.get(str(i), "") == want, text


@pytest.mark.parametrize("text,want", VECTORS[:-1])
def test_duckdb_statement_of_rule(text, want):
    import duckdb

    con = duckdb.connect()
    got = con.execute(f"SELECT array_to_string({KEYWORD_LIST_OF_TEXT_SQL}, ' ') "
                      f"FROM (SELECT ?::VARCHAR AS text)", [text]).fetchall()[0][0]
    assert got == want
