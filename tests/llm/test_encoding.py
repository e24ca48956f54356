"""Piece encoding and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helpers import ODD_TEXTS, documents, empty
from quillspark.llm import token_files as tf
from quillspark.llm.piece_encoding import PieceCodec, encode_documents


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def random_texts(n=300):
    rnd = random.Random(8)
    return ["".join(rnd.choice(["the", "ing", "er", "a", "  ", " ", "\n", "ß", "中", "🙂", "'ll", "!!", "10", "S", "\t", "é"])
                    for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def test_bpe_pieces_match_the_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for text in [t or "" for t in ODD_TEXTS if len(t or "") < 1000] + random_texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert own.decode(ids) == text


def test_unigram_pieces_have_the_best_score(model):
    own = PieceCodec(model, "unigram")
    score = own.library.get_score
    for text in ["▁the", "▁hereabout", "ingening", "▁tion"]:
        best = {0: 0.0}
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score(own.library.piece_to_id(text[start:end])) for start in range(end)
                            if start in best and text[start:end] in own.automaton)
        assert sum(map(score, own.segment(text))) == best[len(text)]


def test_encoded_documents_come_back(spark, model):
    docs = documents(spark)
    found = encode_documents(docs, model).collect()
    assert len(found) == docs.count() and all(r["same_text"] and r["n_ids"] == len(r["ids"]) for r in found)
    assert encode_documents(empty(docs), model).collect() == []


def test_words_are_encoded_like_whole_texts(definition):
    library, own = Tokenizer.from_str(definition), tf.WordEncoder(definition)
    texts = [t or "" for t in ODD_TEXTS] + random_texts() + ["a<|endoftext|> ΣΑΣ x\x1cy.\x1c! e \u0301x I'll 'S\u00a0t", "<|ENDOFTEXT|> THE", "İSTANBUL ǅ ẞ ÄÉ, x"]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_hold_all_documents_in_order(spark, definition, scratch):
    docs = documents(spark).repartition(5)
    manifest = tf.write_token_files(docs, f"{scratch}/files", definition, 1)
    found = tf.token_index(manifest).orderBy("start").collect()
    library = Tokenizer.from_str(definition)
    rows = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, r["text"] or "") for r in docs.collect()))
    start = 0
    assert len(found) == len(rows)
    for row, (has_id, doc_id, _, text) in zip(found, rows):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id if has_id else None, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty_manifest = tf.write_token_files(empty(docs), f"{scratch}/none", definition, 1)
    assert tf.token_index(empty_manifest).collect() == []


def test_single_documents_and_damage(scratch):
    path = f"{scratch}/one.ids.zst"
    writer = tf.TokenFileWriter(path)
    for doc_id, n in ((None, 3), (-4, 2), (7, 0), (7, 1000), (9, 1)):
        writer.add(doc_id, np.arange(n, dtype="<u4").tobytes())
    writer.close()
    reader = tf.TokenFileReader(path)
    assert [len(x) // 4 for x in reader.find(7)] == [0, 1000] and list(reader.find(0)) == [] and len(reader) == 5
    with open(path, "r+b") as file:  # corrupted on purpose
        file.seek(int(reader.starts[3]) + 20)
        file.write(b"\xff\xff\xff")
    with pytest.raises(Exception):
        tf.TokenFileReader(path).ids(3)
    assert len(tf.TokenFileReader(path).ids(1)) == 8


def test_start_counts_earlier_files(spark, definition, scratch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("some text here").alias("text"))
    found = tf.token_index(tf.write_token_files(docs, f"{scratch}/many", definition, 1)).orderBy("doc_id").collect()
    assert [r["start"] for r in found] == [4 * i for i in range(500)]
