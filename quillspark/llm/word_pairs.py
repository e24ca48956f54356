"""How usual the neighbours of a text's words are in all other texts of its language.

Nonsense made of ordinary words has usual letters but unusual neighbours.  So
each pair of neighbouring words has a code length: the negative logarithm of the
share of the other texts with its first word that hold the pair too.  Only ordinary
words are paired, those in at least ``ORDINARY_SHARE`` of a language's texts: what
follows a rare word is new in nearly every text and tells nothing.

There are few ordinary words, however large the corpus is: a language has at most the
number of different words of an average text divided by that share.  Their pairs
grow with the corpus and are never in one place.  They are counted for groups of
texts, each different pair once, and every group gets the sums of its own pairs back.
Copies of a text share the weight of one, so they do not vouch for each other.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import pieces, texts_of
from quillspark.llm.lexical_search import hashed_terms
from quillspark.llm.shared_counts import (binary, by_group, n_shares, pack, pack_sorted, share_rows, sums_of_share, unpack,
                                          unpack_sorted)
from quillspark.session import new_output_dir

#: A word in this share of a language's texts is ordinary.
ORDINARY_SHARE = 0.01
#: Characters of text in one group, and in what one task counts on average.
GROUP_CHARS, SHARE_CHARS = 16_000_000, 64_000_000
#: Signs of scripts that put no spaces between words (Thai to Lao, Burmese, Khmer, kana, Han); each counts as a word.
_UNSPACED = re.compile("([฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff])")
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that are kept.  With a billion different pairs one in a thousand is taken for another; more bits would only take room.
_KEPT_BITS = np.uint64(0xFFFFFFFFFF000000)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    return (numbers ^ (numbers >> np.uint64(32))) * _MIX


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Number of the row and hash of every word, the same word in two languages being two."""
    lower = [t.lower() if t.isascii() else _UNSPACED.sub(r" \1 ", t.lower()) for t in texts_of(batch["text"])]
    owner, hashes = hashed_terms(lower)
    return owner, _mixed(hashes + batch["lang_hash"].to_numpy().view(np.uint64)[owner])


def _groups(batches):
    """The rows of a task in groups of about ``GROUP_CHARS`` characters: the group's number and its slices of rows."""
    number, group, chars = None, [], 0
    for batch in pieces(batches):
        number = batch["task"][0].as_py() << 32 if number is None else number
        group.append(batch)
        chars += sum(map(len, texts_of(batch["text"])))
        if chars >= GROUP_CHARS:
            yield number, group
            number, group, chars = number + 1, [], 0
    if group:
        yield number, group


def _row(**columns) -> dict:
    return dict.fromkeys(("grp", "share", "keys", "adds", "text_hash", "first_bits", "n_pairs")) | columns


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.float64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(_row(), types)], list(_row()))


_SCHEMA = "grp long, share int, keys binary, adds binary, text_hash long, first_bits double, n_pairs long"


def ordinary_words(docs: DataFrame, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ordinary words, ascending, and in what share of their language's texts each is."""
    def collect(batches):
        for _, group in _groups(batches):
            found: dict[float, list] = {}  # by number of texts, as languages with equally many may go together
            for batch in group:
                owner, words = _words(batch)
                each, places = np.unique(words, return_inverse=True)
                held = np.unique(owner * len(each) + places)
                held_words, holder = each[held % max(len(each), 1)], held // max(len(each), 1)
                n_texts = batch["n_texts"].to_numpy()
                for n in np.unique(n_texts):
                    of_language = n_texts[holder] == n
                    found.setdefault(float(n), []).append((held_words[of_language], batch["weight"].to_numpy()[holder[of_language]]))
            for n, parts in found.items():
                keys, places = np.unique(np.concatenate([k for k, _ in parts]) & _KEPT_BITS, return_inverse=True)
                adds = np.bincount(places, np.concatenate([a for _, a in parts]), len(keys)).astype(np.float32)
                rows = share_rows(keys, adds, shares)
                if rows:
                    share, packed, weights = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(share, pa.int32()), binary(packed), binary(weights), pa.array([n] * len(rows))],
                                                     ["share", "keys", "adds", "n_texts"])

    def count(batches):
        rows = [r for batch in pieces(batches, 64) for r in zip(*(batch[c].to_pylist() for c in ("keys", "adds", "n_texts")))]
        if rows:
            keys, sums, places = sums_of_share([r[:2] for r in rows], np.float32)
            n_texts = np.ones(len(keys))
            for (_, _, n), own in zip(rows, places):
                n_texts[own] = n
            known = sums >= ORDINARY_SHARE * n_texts
            yield pa.RecordBatch.from_arrays([pa.array(keys[known].view(np.int64)), pa.array((sums / n_texts)[known])], ["word", "share"])

    found = (docs.mapInArrow(collect, "share int, keys binary, adds binary, n_texts double").repartitionById(shares, F.col("share"))
             .mapInArrow(count, "word long, share double").toPandas())  # few, as the module's text says
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], found["share"].to_numpy(float)[order]


def _pair_rows(number: int, group: list[pa.RecordBatch], known: np.ndarray, common: np.ndarray, shares: int):
    """A group's pairs for each share, and for each different text its pairs as places among the group's."""
    hashes, weights, first_bits, pairs, seen = [], [], [], [], {}
    for batch in group:
        owner, words = _words(batch)
        words &= _KEPT_BITS
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        ordinary = known[at] == words
        both = ordinary[:-1] & ordinary[1:] & (owner[:-1] == owner[1:])
        n_holding = common[at[:-1][both]] * batch["n_texts"].to_numpy()[owner[:-1][both]]
        keys, owner = _mixed(words[:-1][both] * _MIX + (words[1:][both] >> np.uint64(7))) & _KEPT_BITS, owner[:-1][both]
        bits = np.bincount(owner, np.log2(np.maximum(n_holding - 0.5, 0.5)), batch.num_rows)
        for row, own in enumerate(np.split(keys, np.searchsorted(owner, np.arange(1, batch.num_rows)))):
            text, weight = batch["text_hash"][row].as_py(), batch["weight"][row].as_py()
            if text in seen:  # a copy
                weights[seen[text]] += weight
            elif len(own):
                seen[text] = len(hashes)
                hashes.append(text)
                weights.append(weight)
                first_bits.append(bits[row])
                pairs.append(np.unique(own, return_counts=True))
    if not hashes:
        return
    sizes = [len(k) for k, _ in pairs]
    keys, places = np.unique(np.concatenate([k for k, _ in pairs]), return_inverse=True)
    adds = np.bincount(places, np.repeat(weights, sizes), len(keys)).astype(np.float32)
    yield _batch([_row(grp=number, share=s, keys=k, adds=a) for s, k, a in share_rows(keys, adds, shares)])
    own = np.split(places.astype(np.uint32), np.cumsum(sizes)[:-1])
    for at in range(0, len(hashes), 1024):
        yield _batch([_row(grp=number, share=shares, keys=pack_sorted(p), adds=pack(n.astype(np.uint32)), text_hash=h, first_bits=b,
                           n_pairs=int(n.sum()))
                      for h, b, p, (_, n) in list(zip(hashes, first_bits, own, pairs))[at:at + 1024]])


def pair_bits(docs: DataFrame) -> DataFrame:
    """``text_hash, pair_bits, n_pairs`` for each different text of ``docs`` that holds a pair of ordinary words.

    ``docs`` has text, text_hash (of text and language), lang and weight: one,
    shared by the copies of a text.  ``pair_bits`` is the code length of all pairs of the text.
    """
    spark, folder, shares = docs.sparkSession, new_output_dir(docs.sparkSession, "word_pairs"), n_shares(docs, SHARE_CHARS)
    sizes = docs.groupBy(F.xxhash64("lang").alias("lang_hash")).agg(F.sum("weight").alias("n_texts"))
    docs = (docs.select("text", "text_hash", F.xxhash64("lang").alias("lang_hash"), F.col("weight").cast("double").alias("weight"))
            .join(F.broadcast(sizes), "lang_hash")  # one row for each language
            .withColumn("task", F.spark_partition_id().cast("long")))
    shared = spark.sparkContext.broadcast(ordinary_words(docs, shares))

    def collect(batches):
        if len(shared.value[0]):
            for number, group in _groups(batches):
                yield from _pair_rows(number, group, *shared.value, shares)

    docs.mapInArrow(collect, _SCHEMA).write.parquet(folder)
    parts = spark.read.schema(_SCHEMA).parquet(folder)

    def count(batches):
        rows = [r for batch in pieces(batches, 64) for r in zip(*(batch[c].to_pylist() for c in ("keys", "adds", "grp", "share")))]
        if rows:
            _, sums, places = sums_of_share([r[:2] for r in rows], np.float32)
            for (_, _, grp, share), own in zip(rows, places):
                yield pa.RecordBatch.from_arrays([pa.array([grp]), pa.array([share], pa.int32()), binary([pack(sums[own].astype(np.float32))])],
                                                 ["grp", "share", "adds"])

    def finish(batches):
        known = []
        for _, rows, is_first in by_group(batches):
            known = [] if is_first else known
            answers = rows["share"].to_numpy() < shares
            known.extend(unpack(x, np.float32) for x in rows.filter(pa.array(answers))["adds"].to_pylist())
            texts = rows.filter(pa.array(~answers))
            if texts.num_rows:
                known = [np.concatenate(known)]
                bits = -np.log2(np.maximum(known[0] - 0.5, 0.5))  # the other texts and a half
                found = [first + (bits[unpack_sorted(k, np.uint32)] * unpack(n, np.uint32)).sum()
                         for first, k, n in zip(*(texts[c].to_pylist() for c in ("first_bits", "keys", "adds")))]
                yield pa.RecordBatch.from_arrays([texts["text_hash"], pa.array(found, pa.float64()), texts["n_pairs"]],
                                                 ["text_hash", "pair_bits", "n_pairs"])

    sums = (parts.where(F.col("share") < shares).select("grp", "share", "keys", "adds").repartitionById(shares, F.col("share"))
            .mapInArrow(count, "grp long, share int, adds binary"))
    return (parts.where(F.col("share") == shares).unionByName(sums, allowMissingColumns=True)
            .repartition(shares, "grp").sortWithinPartitions("grp", "share")
            .mapInArrow(finish, "text_hash long, pair_bits double, n_pairs long").dropDuplicates(["text_hash"]))
