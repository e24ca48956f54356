"""Alignment of two tokenizers equals plain loops over token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quillspark.llm import token_alignment
from tests.llm.helpers import documents, empty

FOLDER = os.environ["TOKENIZER_DIR"]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def by_loops(rows, files):
    """Every overlap of two tokens' byte ranges, found by comparing all tokens of a group."""
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    signs = token_alignment._bytes_of_signs()
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell_a = [bytes(signs[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, [], []))
            continue
        spans = []
        for ids, spelled in ((a, spell_a), (b, spell_b)):
            at, own = 0, []
            for i, s in zip(ids, spelled):
                own.append((at, at + len(s), i))
                at += len(s)
            spans.append(own)
        groups, start = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append([[t for t in side if start <= t[0] and t[1] <= end] for side in spans])
            start = end
        links = [(x[2], y[2]) for g in groups for x in g[0] for y in g[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    rows = []
    for doc_id, n_a, n_b, groups, links in found:
        written = ";".join("|".join(",".join(str(t[2]) for t in side) for side in g) for g in groups)
        rows.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("group_chars", [300, 8_000_000])
def test_equals_plain_loops(spark, files, monkeypatch, group_chars):
    monkeypatch.setattr(token_alignment, "GROUP_CHARS", group_chars)
    random.seed(5)
    words = ["the", "Of", "tokenization", "naïve", "漢字", "🙂", "aaaaaaa", "<|endoftext|>", "</s>", "größer", "x\ny", "1234", "  ", "▁", "it's"]
    rows = [(i, " ".join(random.choices(words[:13] + words[14:], k=random.randint(0, 30)))) for i in range(80)]
    rows += [(100, "with ▁ mark"), (101, None), (102, " starts with a space"), (103, "\x00")]
    found = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), *files)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == by_loops(rows, files)


def test_odd_rows(spark, files):
    docs = documents(spark)
    rows = [(r["doc_id"], r["text"] if len(r["text"] or "") < 50_000 else None) for r in docs.collect()]
    short = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.align_documents(short, *files).collect()), key=repr) == by_loops(rows, files)
    assert token_alignment.align_documents(docs, *files).count() == len(rows)
    assert token_alignment.align_documents(empty(docs), *files).count() == 0
