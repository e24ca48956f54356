"""Language identification by prediction by partial matching (PPM).

For every language a variable-order byte context tree is counted from sample
texts: how often each byte follows each context of up to two bytes.  A byte
that a context has not seen is coded by an escape to the next shorter context
(method C: the escape's count is the number of distinct bytes seen there), and
at last by a uniform code over all bytes.  The statistics are frozen after
training, so the code length of a byte is a fixed function of its context, and
the trees are flattened to one table: context by byte by language.  A text's
score under a language is its exact code length; the shortest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, sample_texts, texts_of

UNDETERMINED = "und"
#: Two line ends stand before every text, so its first bytes have a context too.
LEAD = b"\n\n"
#: Bytes whose code lengths are looked up at once.
BLOCK = 1 << 20


@dataclass
class ContextTrees:
    """Frozen code lengths: ``bits[state[b1 * 256 + b2], b3, language]``."""

    languages: list[str]
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        data = np.frombuffer(LEAD + text, np.uint8)
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), BLOCK):
            part = data[at:at + BLOCK + 2].astype(np.intp)
            rows = self.state[part[:-2] * 256 + part[1:-1]] * 256 + part[2:]
            total += self.bits.take(rows, axis=0).sum(axis=0, dtype=np.float64)
        return total


def _backed_off(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Code lengths from ``counts`` (contexts by bytes), escaping to ``shorter``."""
    total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen, escape = -np.log2(counts / (total + distinct)), -np.log2(distinct / (total + distinct))
    return np.where(total == 0, shorter, np.where(counts > 0, seen, escape + shorter))


def train(samples: dict[str, list[str]]) -> ContextTrees:
    """Context trees from sample texts by language; languages in alphabetical order."""
    languages = sorted(samples)
    seen, pairs = np.zeros(1 << 16, bool), []
    for language in languages:
        data = np.frombuffer(b"".join(LEAD + t.encode("utf-8", "replace") for t in samples[language]), np.uint8)
        codes = (data[:-2].astype(np.int64) << 16) | (data[1:-1].astype(np.int64) << 8) | data[2:]
        grams, counts = np.unique(codes, return_counts=True)
        pairs.append((grams, counts))
        seen[grams >> 8] = True
    # States 0-255 are the contexts of one byte, for pairs of bytes that no language has.
    contexts = np.flatnonzero(seen)
    state = np.tile(np.arange(256), 256)
    state[contexts] = 256 + np.arange(len(contexts))
    bits = np.empty((256 + len(contexts), 256, len(languages)), np.float32)
    for k, (grams, counts) in enumerate(pairs):
        second = np.zeros((len(contexts), 256))
        second[state[grams >> 8] - 256, grams & 255] = counts
        first = np.zeros((256, 256))
        np.add.at(first, ((grams >> 8) & 255, grams & 255), counts)
        none = _backed_off(first.sum(axis=0)[None, :], np.full((1, 256), 8.0))
        one = _backed_off(first, none)
        bits[:256, :, k] = one
        bits[256:, :, k] = _backed_off(second, one[contexts & 255])
    return ContextTrees(languages, state, bits.reshape(len(bits) * 256, len(languages)))


def fit(labelled: DataFrame, docs_per_language: int = 400) -> ContextTrees:
    """Trees from ``labelled`` (text, lang): up to ``docs_per_language`` different whole texts per language.

    Rows without text or language teach nothing.
    """
    usable = labelled.select("text", "lang").where("lang is not null and text is not null and text <> ''")
    return train(sample_texts(usable, "lang", docs_per_language))


def predict(trees: ContextTrees, text: str) -> tuple[str, float]:
    """The language of one text and its posterior probability at equal priors.

    Without a letter, or without any learned language: ``und`` and 0.  At a
    tie the alphabetically first language wins.
    """
    if not trees.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    lengths = trees.code_lengths(text.encode("utf-8", "replace"))
    best = int(lengths.argmin())
    return trees.languages[best], float(1.0 / np.exp2(lengths[best] - lengths).sum())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text; other columns are ignored)."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded: at most 2^16 + 256 contexts

    def run(batch):
        found = [predict(shared.value, t) for t in texts_of(batch["text"])]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, lang_pred string, score double")
