"""Fingerprints tell equal texts, show how alike texts are and find edits, in any partitioning."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillspark.llm.text_fingerprint import MAX_NODES, compare_with_edits, edited_spans, fingerprint, fingerprints, likeness, tree
from tests.llm.helpers import ODD_TEXTS, documents, empty


def prose(n_words, seed):
    random.seed(seed)
    words = ["".join(random.choices("abcdefgh", k=random.randint(1, 8))) for _ in range(n_words)]
    return "".join(w + random.choices([" ", ". ", "\n"], [20, 2, 1])[0] for w in words)


@given(st.lists(st.text(alphabet="ab \n漢é.", max_size=60), min_size=2, max_size=2))
@settings(max_examples=200, deadline=None)
def test_roots_are_equal_for_equal_texts_only(texts):
    a, b = texts
    assert (fingerprint(a).split(",")[0] == fingerprint(b).split(",")[0]) == (a == b)
    assert (likeness(fingerprint(a), fingerprint(b)) == 1) >= (a == b)


def test_levels_cover_the_text():
    for text in [*filter(None, ODD_TEXTS), prose(5000, 1), "漢字" * 3000]:
        levels = tree(text)
        assert len(levels[-1][0]) == 1
        for _, ends in levels:
            assert ends == sorted(set(ends)) and ends[-1] == len(text.encode())


@pytest.mark.parametrize("n_words", [40, 300, 3000, 60_000])
def test_half_of_the_text_gives_about_half_the_likeness(n_words):
    a, b = prose(n_words, 2), prose(n_words, 3)
    half = fingerprint(a[:len(a) // 2] + b[:len(a) // 2])
    assert 0.25 < likeness(fingerprint(a), half) < 0.75
    assert likeness(fingerprint(a), fingerprint(b)) < 0.1
    assert len(half) < 40 + 2 * 8 * MAX_NODES


def test_edits_are_located():
    text = prose(200, 4)
    at = text.index(" ", 500) + 1
    edited = text[:at] + "INSERTED WORDS " + text[at:]
    spans = edited_spans(edited, fingerprint(text))
    assert "INSERTED WORDS" in "".join(spans) and len("".join(spans)) < 200
    assert edited_spans(text, fingerprint(text)) == []
    assert edited_spans(text, fingerprint("")) == [text]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    found = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        marks = [fingerprint(t) for t in (text, edited, after)]
        found.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), *marks[:2],
                      likeness(marks[0], marks[1]), likeness(marks[0], marks[2])))
    return sorted(found, key=repr)


def test_every_text_is_compared_with_its_follower(spark):
    rows = [(i * 37 % 211, prose(i % 50, i)) for i in range(211)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, compare_with_edits(docs).collect()), key=repr) == expected(rows)
    assert {(r[0], r[1]) for r in fingerprints(docs).collect()} == {(i, fingerprint(t)) for i, t in rows}


def test_odd_rows(spark):
    docs = documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, compare_with_edits(docs).collect()), key=repr) == expected(rows)
    assert compare_with_edits(empty(docs)).count() == 0
    assert compare_with_edits(docs.where("doc_id = 4")).first()["near_next"] == 1
