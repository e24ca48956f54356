"""Ranked search: the documents that match a set of query texts best by their words.

Every document is compared with every query, but few are scored.  Documents are
dealt into blocks.  A block keeps a posting list for each wanted term: the
documents that hold it, with the term's impact on their score.  A sparse table
over each list answers at once where the largest impact between two documents
lies.  The sum of these maxima over a query's terms bounds the score of all
documents of an interval.

The search takes the interval with the highest bound, scores the document of its
largest impact, and splits the interval there.  It ends when no interval left can
hold a better document than those found.  Nothing is skipped that could rank.

Scores are whole numbers, so equal documents get equal scores on every machine.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.llm.batches import pieces, sum_vectors, texts_of
from quillspark.session import new_output_dir

#: Terms of text in one block; bounds the memory of its lists and tables.
BLOCK_TERMS = 2_000_000
#: Queries that are answered in one pass over the documents; more take several passes.
PASS_QUERIES = 5_000
#: Intervals that are split at once.
WIDTH = 64
#: Bytes of text that are cut into terms at once.
CHUNK = 1 << 21
#: Stands for a missing doc_id, which sorts before all others.
NO_ID = -(1 << 63)

_IN_TERM = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_GAP = re.compile(rb"[ \n]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def hashed_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and a 64-bit hash for every term of ``texts``, in order.

    Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
    """
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    raw, ends = b"\n".join([*parts, b""]), np.cumsum([len(p) + 1 for p in parts])
    owners, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(raw):
        gap = _GAP.search(raw, at + CHUNK)
        end = gap.end() if gap else len(raw)
        data = np.frombuffer(raw, np.uint8, end - at, at)
        inside = _IN_TERM[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            first = np.cumsum(lengths) - lengths
            powers = np.cumprod(np.full(lengths.max(), _BASE))
            place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
            found = np.add.reduceat((data[inside] + np.uint64(1)) * powers[place], first)
            hashes.append((found ^ (found >> np.uint64(32))) * _BASE)
            owners.append(np.searchsorted(ends, starts + at, "right"))
        at = end
    return np.concatenate(owners), np.concatenate(hashes)


BLOCK_SCHEMA = "block long, doc_ids binary, n_terms binary, sizes binary, docs binary, times binary"


def _block_row(number: int, ids: list[int], lengths: list[np.ndarray], terms: np.ndarray, docs: np.ndarray,
               n_wanted: int) -> pa.RecordBatch:
    """One block: documents by ascending id, then each wanted term's documents and how often they hold it."""
    doc_ids = np.array(ids, np.int64)
    order = np.argsort(doc_ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    entries, times = np.unique(terms * len(ids) + rank[docs], return_counts=True)
    columns = [doc_ids[order], np.concatenate(lengths).astype(np.int32)[order],
               np.bincount(entries // len(ids), minlength=n_wanted).astype(np.int32),
               (entries % len(ids)).astype(np.int32), times.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                                      ["block", "doc_ids", "n_terms", "sizes", "docs", "times"])


def posting_blocks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Posting lists of the terms with the ascending hashes ``wanted``, one row for each block of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # terms of at most PASS_QUERIES queries

    def run(keyed):
        number, terms_of_query = 0, shared.value
        ids, lengths, terms, owners, total, task = [], [], [], [], 0, 0
        for batch in keyed:
            task = batch["task"][0].as_py()
            for part in pieces([batch]):
                owner, hashes = hashed_terms(texts_of(part["text"]))
                at = np.minimum(np.searchsorted(terms_of_query, hashes), len(terms_of_query) - 1)
                hit = terms_of_query[at] == hashes
                terms.append(at[hit])
                owners.append(owner[hit] + len(ids))
                ids.extend(part["doc_id"].to_pylist())
                lengths.append(np.bincount(owner, minlength=part.num_rows))
                total += len(hashes)
                if total >= BLOCK_TERMS:
                    yield _block_row((task << 32) + number, ids, lengths, *map(np.concatenate, (terms, owners)), len(terms_of_query))
                    number, ids, lengths, terms, owners, total = number + 1, [], [], [], [], 0
        if ids:
            yield _block_row((task << 32) + number, ids, lengths, *map(np.concatenate, (terms, owners)), len(terms_of_query))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                       F.spark_partition_id().cast("long").alias("task"))
    return rows.mapInArrow(run, BLOCK_SCHEMA)


class PostingLists:
    """The posting lists of one block with their impacts, and a sparse table of largest impacts over them."""

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impact: np.ndarray):
        self.docs, self.impact = docs, impact
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.keys = (np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) << 32) + docs
        levels = int(sizes.max(initial=1)).bit_length()
        self.peaks = np.empty((levels, len(docs)), np.int32)  # place of the largest impact from here on, 2 ** level entries
        self.peaks[0] = np.arange(len(docs))
        for level in range(1, levels):
            before, half = self.peaks[level - 1], 1 << (level - 1)
            self.peaks[level] = before
            left, right = before[:-half], before[half:]
            self.peaks[level, :len(left)] = np.where(impact[right] > impact[left], right, left)

    def _bounds(self, lo: np.ndarray, hi: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval a bound on the scores in it, and the document with the largest impact of a term."""
        size = hi - lo
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = len(self.docs) - 1
        left, right = self.peaks[level, np.minimum(lo, last)], self.peaks[level, np.clip(hi - (1 << level), 0, last)]
        peak = np.where(self.impact[right] > self.impact[left], right, left)
        value = np.where(size > 0, self.impact[peak] * times, 0)
        return value.sum(axis=1), self.docs[peak[np.arange(len(peak)), value.argmax(axis=1)]]

    def search(self, terms: np.ndarray, times: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents with the highest scores above zero and these scores, equal ones by ascending number."""
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        lo, hi, first = self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64)
        if not (hi > lo).any():
            return docs, scores
        bound, peak = self._bounds(lo, hi, times)
        while True:
            open_ = bound > 0
            if len(docs) == top:  # an equal score ranks only before a higher document
                open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (first < docs[-1]))
            if not open_.any():
                return docs, scores
            lo, hi, first, bound, peak = (x[open_] for x in (lo, hi, first, bound, peak))
            order = np.lexsort((first, -bound))
            now, later = order[:WIDTH], order[WIDTH:]
            wanted = (terms << 32) + peak[now, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            score = (np.where(held, self.impact[np.minimum(at, len(self.keys) - 1)], 0) * times).sum(axis=1)
            docs, scores = np.concatenate([docs, peak[now]]), np.concatenate([scores, score])
            best = np.lexsort((docs, -scores))[:top]
            docs, scores = docs[best], scores[best]
            new_lo, new_hi = np.concatenate([lo[now], at + held]), np.concatenate([at, hi[now]])
            new_first = np.concatenate([first[now], peak[now] + 1])
            new_bound, new_peak = self._bounds(new_lo, new_hi, times)
            lo, hi, first, bound, peak = (np.concatenate([x[later], y]) for x, y in (
                (lo, new_lo), (hi, new_hi), (first, new_first), (bound, new_bound), (peak, new_peak)))


def term_weight(n_docs: int, n_holding: int) -> int:
    """Weight of a term that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def impacts(weight: np.ndarray, times: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score: more if it is rare and repeated, less in a long document."""
    length = 75 + (25 * n_terms * n_docs) // max(all_terms, 1)
    return weight * ((1_000_000_000 * times) // (1000 * times + 12 * length))


def _query_passes(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Ids and term hashes of the different queries, in lists of at most ``PASS_QUERIES``."""
    found: list[tuple[int, np.ndarray]] = []
    for query_id, text in queries.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        terms = hashed_terms([text])[1]
        if len(terms):
            found.append((query_id, terms))
        if len(found) == PASS_QUERIES:
            yield found
            found = []
    if found:
        yield found


def _rank_pass(docs: DataFrame, queries: list[tuple[int, np.ndarray]], top: int) -> DataFrame:
    spark = docs.sparkSession
    folder = new_output_dir(spark, "lexical_search")
    wanted = np.unique(np.concatenate([terms for _, terms in queries]))
    posting_blocks(docs, wanted).write.parquet(folder)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def count(batches):  # documents of each term, documents with a term, all terms
        for batch in pieces(batches, 1):
            sizes, lengths = (np.frombuffer(batch[c][0].as_py(), np.int32) for c in ("sizes", "n_terms"))
            vector = np.array([*sizes, np.count_nonzero(lengths), lengths.sum(dtype=np.int64)], np.int64)
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array([0], pa.int32()), pa.array([vector.tobytes()], pa.binary())],
                                             ["part", "slot", "vector"])

    totals = sum_vectors(blocks.select("block", "sizes", "n_terms").mapInArrow(count, "part long, slot int, vector binary")).first()
    *holding, n_docs, all_terms = np.frombuffer(totals["vector"], np.int64).tolist() if totals else [0] * (len(wanted) + 2)
    weights = np.array([term_weight(n_docs, n) for n in holding], np.int64)
    shared = spark.sparkContext.broadcast(  # at most PASS_QUERIES queries
        (weights, [(i, *np.unique(np.searchsorted(wanted, terms), return_counts=True)) for i, (_, terms) in enumerate(queries)]))

    def search(batches):
        weight, asked = shared.value
        for batch in pieces(batches, 1):
            ids = np.frombuffer(batch["doc_ids"][0].as_py(), np.int64)
            lengths, sizes, numbers, times = (np.frombuffer(batch[c][0].as_py(), np.int32).astype(np.int64)
                                              for c in ("n_terms", "sizes", "docs", "times"))
            if not len(numbers):
                continue
            lists = PostingLists(sizes, numbers, impacts(np.repeat(weight, sizes), times, lengths[numbers], n_docs, all_terms))
            for number, terms, repeats in asked:
                found, scores = lists.search(terms, repeats, top)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number), pa.int64()), pa.array(ids[found]),
                                                      pa.array(scores)], ["query", "doc_id", "score"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a block is few bytes but much work
    found = blocks.repartition(tasks, "block").mapInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(queries)], "query long, item_id long")
    return (found.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query the ``top`` best of ``docs`` (doc_id, text) with a score above 0.

    ``queries`` (item_id, text) is a set to be answered at once; each different
    row of it is a query.  A query without terms, or a null one, has no rows.  Equal scores
    rank by ascending doc_id, a missing one first.  Every row of ``docs`` counts
    as a document, repeated ones too; a null text holds no term.  Other columns are ignored.
    """
    found = None
    for part in _query_passes(queries):
        ranked = _rank_pass(docs, part, top)
        found = ranked if found is None else found.unionByName(ranked)
    return found if found is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
