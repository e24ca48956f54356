"""Which tokens of two tokenizers stand for the same stretches of text.

Both token sequences of a text spell the same bytes.  They are cut into groups
wherever a token of both ends.  Within a group, tokens of the two sides are linked
where their bytes overlap.  How often two ids are linked over all documents says
how well one stands for the other.

Most words are one token on both sides, with the same bytes.  Such links need no
pair: an array gives, for every id of the first tokenizer, the id of the second that
spells the same bytes, so these links are counted in one vector as long as the
vocabulary.  Only links between ids that spell different bytes are counted as pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import pieces, sum_vectors, texts_of
from quillspark.llm.shared_counts import (binary, by_group, n_shares, pack, pack_sorted, share_rows, sums_of_share, unpack,
                                          unpack_sorted)
from quillspark.session import new_output_dir

#: Characters of text in one group of documents, and in what one task counts on average.
GROUP_CHARS, SHARE_CHARS = 8_000_000, 64_000_000
#: The words of a byte-level vocabulary: contractions, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = "▁"


def _bytes_of_signs() -> dict[str, int]:
    """The printable sign that a byte-level vocabulary writes for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """A byte-level tokenizer (content of a tokenizers file) and a SentencePiece model with byte pieces."""

    def __init__(self, byte_level: str, piece_model: bytes):
        definition, signs = json.loads(byte_level), _bytes_of_signs()
        special = {t["id"] for t in definition.get("added_tokens", [])}
        spelled = {i: bytes(signs[c] for c in token) for token, i in definition["model"]["vocab"].items() if i not in special}
        # The same merges by rank: an id is the rank of its merge, so the vocabulary says it all.
        self.first = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks={b: i for i, b in spelled.items()}, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        same = {b: i for i, b in reversed(list(enumerate(self.bytes_b))) if not self.second.is_byte(i)}
        self.twin = np.array([same.get(b, -1) for b in self.bytes_a], np.int64)  # the id of the second with the same bytes
        self.written = [f"{i}{end}".encode() for ids, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                        for end in ends for i in range(len(ids))]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either does not spell the text with a space before it."""
        if not text:
            return [], []
        wanted = b" " + text.encode("utf-8", "replace")
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text, num_threads=1)
        spells = b"".join(map(self.bytes_a.__getitem__, a)) == wanted == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if spells else ([], [])


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, piece_model: bytes) -> TokenizerPair:
    """Built once in a Python worker."""
    return TokenizerPair(byte_level, piece_model)


class Alignment:
    """Groups and links of several texts at once, with the number of the text for each."""

    def __init__(self, pair: TokenizerPair, encoded: list[tuple[list[int], list[int]]]):
        self.n_a, self.n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
        a, b = (np.array([i for e in encoded for i in e[side]], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(pair.lengths_a[a]), np.cumsum(pair.lengths_b[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        # Each token of the first side is linked with those of the second from the one at its start to the one at its end.
        first = np.searchsorted(ends_b, ends_a - pair.lengths_a[a], "right")
        n_linked = np.searchsorted(ends_b, ends_a) - first + 1
        starts = np.cumsum(n_linked) - n_linked
        self.a = np.repeat(a, n_linked)
        self.b = b[np.arange(len(self.a)) - np.repeat(starts - first, n_linked)] if len(a) else b
        self.owner = np.repeat(np.repeat(np.arange(len(encoded)), self.n_a), n_linked)
        n_in_a, n_in_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        self.n_groups = np.bincount(np.repeat(np.arange(len(encoded)), self.n_a)[np.cumsum(n_in_a) - 1], minlength=len(encoded))
        self.sha256 = self._digests(pair, a, b, group_a, group_b, n_in_a, n_in_b)

    def _digests(self, pair, a, b, group_a, group_b, n_in_a, n_in_b) -> list[str]:
        """Digest of every text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        written = np.empty(len(a) + len(b), np.int64)
        place_a = np.arange(len(a)) + (np.cumsum(n_in_b) - n_in_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(n_in_a)[group_b]
        written[place_a] = a + len(pair.bytes_a) * (np.diff(group_a, append=-1) != 0)
        written[place_b] = b + 2 * len(pair.bytes_a) + len(pair.bytes_b) * (np.diff(group_b, append=-1) != 0)
        found, words = [], list(map(pair.written.__getitem__, written.tolist()))
        for end, n in zip(np.cumsum(self.n_a + self.n_b).tolist(), (self.n_a + self.n_b).tolist()):
            found.append(hashlib.sha256(b"".join(words[end - n:end])[:-1]).hexdigest() if n else "")
        return found


PART_SCHEMA = ("grp long, share int, keys binary, adds binary, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "same binary, same_times binary, pairs binary, pair_times binary")
_DOC_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]


def _counted(keys: np.ndarray, owner: np.ndarray, n_docs: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each document its different keys, ascending, and how often each occurs; ``keys`` are below 2 ** 40."""
    both, times = np.unique((owner << 40) | keys, return_counts=True)
    cuts = np.searchsorted(both, np.arange(1, n_docs) << 40)
    return np.split(both & ((1 << 40) - 1), cuts), np.split(times, cuts)


def _align_groups(docs: DataFrame, byte_level: str, piece_model: bytes, shares: int) -> DataFrame:
    """Rows of three kinds: a group's keys for a share, its vector of links between twins (share -1), and its documents."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_model))  # the size of the tokenizer files

    def rows_of_group(number: int, rows: list[tuple], pairs: list[np.ndarray], twins: np.ndarray):
        keys, places = np.unique(np.concatenate(pairs), return_inverse=True)
        adds = np.bincount(places, np.concatenate([r[-1] for r in rows]), len(keys)).astype(np.uint32)
        mixed = keys.astype(np.uint64) * _MIX
        order = np.argsort(mixed)
        rank = np.empty(len(keys), np.uint32)
        rank[order] = np.arange(len(keys))
        for share, part, n in share_rows(mixed[order], adds[order], shares):
            yield {"grp": number, "share": share, "keys": part, "adds": n}
        yield {"grp": number, "share": -1, "keys": twins.tobytes()}
        for row, own in zip(rows, np.split(rank[places], np.cumsum([len(p) for p in pairs])[:-1])):
            order = np.argsort(own)
            yield dict(zip(_DOC_COLUMNS, row)) | {
                "grp": number, "same": pack_sorted(row[5].astype(np.uint32)), "same_times": pack(row[6].astype(np.uint32)),
                "pairs": pack_sorted(own[order]), "pair_times": pack(row[7][order].astype(np.uint32))}

    def run(batches):
        pair, number, schema = tokenizer_pair(*shared.value), None, pa.schema(
            [(n, pa.binary() if t == "binary" else pa.string() if t == "string" else pa.int32() if t == "int" else pa.int64())
             for n, t in re.findall(r"(\w+) (\w+)", PART_SCHEMA)])
        rows, pairs, twins, chars = [], [], np.zeros(len(pair.bytes_a), np.int64), 0

        def flush():
            found = list(rows_of_group(number, rows, pairs, twins))
            for at in range(0, len(found), 512):
                yield pa.RecordBatch.from_pylist(found[at:at + 512], schema)

        for batch in pieces(batches, 64):
            number = batch["task"][0].as_py() << 32 if number is None else number
            texts = texts_of(batch["text"])
            found = Alignment(pair, list(map(pair.encode, texts)))
            plain = pair.twin[found.a] == found.b
            twins += np.bincount(found.a[plain], minlength=len(twins))
            same, same_times = _counted(found.a[plain], found.owner[plain], len(texts))
            keys, times = _counted(found.a[~plain] * len(pair.bytes_b) + found.b[~plain], found.owner[~plain], len(texts))
            rows.extend(zip(batch["doc_id"].to_pylist(), found.n_a.tolist(), found.n_b.tolist(), found.n_groups.tolist(), found.sha256,
                            same, same_times, times))
            pairs.extend(keys)
            chars += sum(map(len, texts))
            if chars >= GROUP_CHARS:
                yield from flush()
                number, rows, pairs, chars = number + 1, [], [], 0
                twins[:] = 0
        if rows:
            yield from flush()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().cast("long").alias("task"))
            .mapInArrow(run, PART_SCHEMA))


def _sum_pairs(parts: DataFrame, shares: int, n_b: int) -> DataFrame:
    """``grp, share, keys, sums``: each group's pairs with their sums; and for each share one row (grp -1) with every second id's highest sum."""
    def run(batches):
        rows = [r for batch in pieces(batches, 64) for r in zip(*(batch[c].to_pylist() for c in ("grp", "share", "keys", "adds")))]
        if not rows:
            return
        different, sums, places = sums_of_share([r[2:] for r in rows], np.uint32)
        sums = sums.astype(np.int64)
        highest = np.zeros(n_b, np.int64)
        np.maximum.at(highest, (different * _UNMIX % np.uint64(n_b)).astype(np.int64), sums)
        for (grp, share, keys, _), own in [*zip(rows, places), ((-1, rows[0][1], highest.tobytes(), None), np.zeros(0, int))]:
            yield pa.RecordBatch.from_arrays([pa.array([grp], pa.int64()), pa.array([share], pa.int32()), binary([keys]),
                                              binary([pack(sums[own])])], ["grp", "share", "keys", "sums"])

    return (parts.where("share >= 0").select("grp", "share", "keys", "adds").repartitionById(shares, F.col("share"))
            .mapInArrow(run, "grp long, share int, keys binary, sums binary"))


def align_documents(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of two tokenizers for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``byte_level`` is the content of a byte-level BPE tokenizers file, which
    encodes the text with a space before it; ``piece_model`` that of a SentencePiece
    model, which adds the space.  Strings of special tokens are ordinary text.
    Columns: doc_id; n_a, n_b, n_groups, n_links; n_best, the links that are the
    most frequent of their second id over all documents, ties included; count_sum,
    the sum over the links of how often their two ids are linked in all documents; and
    groups_sha256 over the groups' ids, written ``a1,a2|b1;a3|b2,b3``.  A text that
    is null, empty or changed by a tokenizer has no tokens: zeros and an empty
    digest.  Repeated rows count as often as they stand there.
    """
    spark = docs.sparkSession
    folder, pair = new_output_dir(spark, "token_alignment"), TokenizerPair(byte_level, piece_model)
    shares = n_shares(docs, SHARE_CHARS)
    _align_groups(docs, byte_level, piece_model, shares).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts")
    _sum_pairs(parts, shares, len(pair.bytes_b)).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")

    twins = sum_vectors(parts.where("share = -1").select(F.col("grp").alias("part"), F.lit(0).alias("slot"), F.col("keys").alias("vector")))
    highest = sum_vectors(sums.where("grp = -1").select(F.col("share").cast("long").alias("part"), F.lit(0).alias("slot"),
                                                        F.col("keys").alias("vector")), combine=np.maximum)
    # One number for each id of a vocabulary.
    of_twin, best = (np.frombuffer(row["vector"], np.int64).copy() if row else np.zeros(size, np.int64)
                     for row, size in ((twins.first(), len(pair.bytes_a)), (highest.first(), len(pair.bytes_b))))
    np.maximum.at(best, pair.twin[pair.twin >= 0], of_twin[pair.twin >= 0])
    shared = spark.sparkContext.broadcast((of_twin, best, pair.twin))

    def finish(batches):
        (of_twin, best, twin), known = shared.value, []
        for _, rows, is_first in by_group(batches):
            if is_first:
                known = []
            is_doc = rows["share"].to_numpy() == shares
            for keys, own_sums in zip(*(rows.filter(pa.array(~is_doc))[c].to_pylist() for c in ("same", "pairs"))):
                own_sums = unpack(own_sums, np.int64)
                second = (unpack_sorted(keys, np.uint64) * _UNMIX % np.uint64(len(best))).astype(np.int64)
                known.append((own_sums, own_sums == best[second]))
            docs_ = rows.filter(pa.array(is_doc))
            if not docs_.num_rows:
                continue
            if isinstance(known, list):
                known = [np.concatenate(x) for x in zip(*known)] or [np.zeros(0, np.int64), np.zeros(0, bool)]
                known = tuple(known)
            found = []
            for same, same_times, pairs, pair_times in zip(*(docs_[c].to_pylist() for c in ("same", "same_times", "pairs", "pair_times"))):
                a, n = unpack_sorted(same, np.uint32), unpack(same_times, np.uint32).astype(np.int64)
                place, m = unpack_sorted(pairs, np.uint32), unpack(pair_times, np.uint32).astype(np.int64)
                found.append((n.sum() + m.sum(), n[of_twin[a] == best[twin[a]]].sum() + m[known[1][place]].sum(),
                              (n * of_twin[a]).sum() + (m * known[0][place]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(docs_[c] for c in _DOC_COLUMNS[:4]), *(pa.array(c, pa.int64()) for c in zip(*found)), docs_["groups_sha256"]],
                [*_DOC_COLUMNS[:4], "n_links", "n_best", "count_sum", "groups_sha256"])

    texts = parts.where("share is null").select("grp", F.lit(shares).alias("share"), *_DOC_COLUMNS, "same", "same_times", "pairs", "pair_times")
    answers = sums.where("grp >= 0").select("grp", "share", F.col("keys").alias("same"), F.col("sums").alias("pairs"))
    return (texts.unionByName(answers, allowMissingColumns=True).repartition(shares, "grp").sortWithinPartitions("grp", "share")
            .mapInArrow(finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                "groups_sha256 string"))
