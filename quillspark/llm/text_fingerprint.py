"""Fingerprints of documents that show whether two texts are equal, how alike they are, and where they differ.

A text is cut into pieces of a few words, pieces form paragraphs, paragraphs form
sections, and so on up to the root: a Merkle tree, in which the digest of a node
is the digest of its children's digests.  Equal roots mean equal texts.  Where
two roots differ, only the differing branches need a look.

Where a node ends is decided by the few bytes before the cut, not by its
place, and a line end closes at least a paragraph.  So an edit changes the nodes
around it and their parents, and all others stay as they are.

A fingerprint holds the root and the levels below it, down to the finest with at
most ``MAX_NODES`` nodes; a digest is cut to 32 bits there.  It stays below
a kilobyte, however long the text is.  Short texts list their words too.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import pieces

#: A node of each level holds this power of two of the next finer nodes on average.
LEVEL_BITS = 2
#: A level with more nodes is left out of the fingerprint.
MAX_NODES = 64
#: Pieces without a place to cut end after so many bytes.
LONGEST_PIECE = 1024
#: A node ends after so many children.
MOST_CHILDREN = 16
#: A line end counts as so many more bits, enough to end a paragraph (level 2).
LINE_END_BITS = 6
#: The number under which a short text's words are listed, finer than any level of the tree.
WORDS = -1
#: Stands for a missing doc_id, which sorts before all others.
NO_ID = -(1 << 63)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def _no_gaps(places: np.ndarray, levels: np.ndarray, end: int, longest: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The cuts before ``end`` with further ones of ``level``, so that none is farther than ``longest`` from the one before."""
    starts, gaps = np.concatenate([[0], places]), np.diff(places, prepend=0, append=end)
    if gaps.max() <= longest:
        return places, levels
    extra = np.concatenate([np.arange(s + longest, s + g, longest) for s, g in zip(starts, gaps) if g > longest])
    places, levels = np.concatenate([places, extra]), np.concatenate([levels, np.full(len(extra), level, levels.dtype)])
    order = np.argsort(places)
    return places[order], levels[order]


def _cuts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all pieces of a text's bytes, and the highest level that also ends there."""
    # A cut may follow white space, or stand before a character of three bytes or more, as in scripts without spaces.
    places = np.flatnonzero(_SPACES[data[:-1]] | (data[1:] >= 0xE3)) + 1
    before = np.zeros(len(places), np.uint64)
    for back in range(1, 9):
        before = (before << np.uint64(8)) | np.where(places >= back, data[np.maximum(places - back, 0)], 0).astype(np.uint64)
    mixed = (before ^ (before >> np.uint64(29))) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    zeros = 63 - np.frexp((mixed >> np.uint64(1)).astype(np.float64))[1]  # leading zero bits
    levels = (zeros + LINE_END_BITS * (data[places - 1] == 10)) // LEVEL_BITS - 1
    places, levels = places[levels >= 0], levels[levels >= 0]
    return _no_gaps(places, levels, len(data), LONGEST_PIECE, 0)


def tree(text: str) -> list[tuple[list[bytes], list[int]]]:
    """The levels of a text's tree from the finest to the root: the nodes' digests, and where each ends in the UTF-8 text."""
    raw = text.encode("utf-8", "replace")
    places, levels = _cuts(np.frombuffer(raw, np.uint8)) if len(raw) > 1 else (np.zeros(0, int), np.zeros(0, int))
    ends = [*places.tolist(), len(raw)]
    digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip([0, *ends], ends)]
    found, level = [(digests, ends)], 0
    while len(digests) > 1:
        level += 1
        cuts = np.flatnonzero(levels >= level) + 1
        # Repeated text may be cut everywhere or nowhere; then nodes still hold two children at least and some at most.
        run_starts = np.flatnonzero(np.diff(cuts, prepend=-1) > 1)
        in_run = np.arange(len(cuts)) - np.repeat(run_starts, np.diff(run_starts, append=len(cuts)))
        cuts = cuts[in_run % 2 == 0]
        cuts, levels = _no_gaps(cuts, levels[cuts - 1], len(digests), MOST_CHILDREN, level)
        cuts = [*cuts.tolist(), len(digests)]
        digests = [xxhash.xxh3_128_digest(b"".join(digests[a:b])) for a, b in zip([0, *cuts], cuts)]
        ends = [ends[c - 1] for c in cuts]
        found.append((digests, ends))
    return found


def fingerprint(text: str) -> str:
    """The root in hexadecimal digits, then ``level:nodes`` from the coarsest level to the finest that is kept."""
    levels = tree(text)
    kept = [f"{number}:{base64.b64encode(b''.join(d[:4] for d in digests)).decode()}"
            for number, (digests, _) in enumerate(levels[:-1] or levels) if len(digests) <= MAX_NODES]
    words = text.encode("utf-8", "replace").split()
    if len(words) <= MAX_NODES:
        kept.insert(0, f"{WORDS}:{base64.b64encode(b''.join(xxhash.xxh3_128_digest(w)[:4] for w in words)).decode()}")
    # The root also stands for the number of levels, as a tree of one node has its piece's digest.
    root = hashlib.blake2b(levels[-1][0][0], digest_size=16, salt=len(levels).to_bytes(4, "little")).hexdigest()
    return ",".join([root, *kept[::-1]])


def _nodes(mark: str) -> tuple[str, dict[int, Counter]]:
    root, *levels = mark.split(",")
    found = {}
    for level in levels:
        number, _, nodes = level.partition(":")
        raw = base64.b64decode(nodes)
        found[int(number)] = Counter(raw[i:i + 4] for i in range(0, len(raw), 4))
    return root, found


def likeness(a: str, b: str) -> float:
    """How alike two texts are by their fingerprints: 1 for equal ones, else the share of nodes that both have.

    Nodes of the finest level that both fingerprints hold are compared.
    """
    (root_a, levels_a), (root_b, levels_b) = _nodes(a), _nodes(b)
    if root_a == root_b:
        return 1.0
    shared = levels_a.keys() & levels_b.keys()
    if not shared:
        return 0.0
    nodes_a, nodes_b = levels_a[min(shared)], levels_b[min(shared)]
    return 2 * (nodes_a & nodes_b).total() / max(nodes_a.total() + nodes_b.total(), 1)


def edited_spans(text: str, other: str) -> list[str]:
    """The stretches of ``text`` that the text with the fingerprint ``other`` does not have, in order.

    Goes down from the root and opens only branches that differ.
    """
    root, known = _nodes(other)
    if fingerprint(text).split(",")[0] == root:
        return []
    levels, raw = tree(text), text.encode("utf-8", "replace")
    spans = [(0, len(raw))]
    for number in sorted(known, reverse=True):
        if not 0 <= number < len(levels):
            continue
        digests, ends = levels[number]
        left, found = known[number].copy(), []
        for lo, hi in spans:
            for i in range(bisect_right(ends, lo), bisect_right(ends, hi)):
                if left[digests[i][:4]] > 0:
                    left[digests[i][:4]] -= 1
                elif found and found[-1][1] == (ends[i - 1] if i else 0):
                    found[-1] = (found[-1][0], ends[i])
                else:
                    found.append((ends[i - 1] if i else 0, ends[i]))
        spans = found
    return [raw[a:b].decode("utf-8", "replace") for a, b in spans]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs`` (doc_id, text; other columns are ignored); null texts are empty."""
    def run(batches):
        for batch in pieces(batches):
            marks = [fingerprint(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.string())], ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _dealt_in_order(docs: DataFrame) -> DataFrame:
    """``docs`` in ascending doc_id order over all tasks, each task's rows followed by the first of the next task.

    ``visitor`` marks the rows that follow; behind the last task's rows are the first of all.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # said outright, as ids alone would fit into one task
    starts = np.array(sorted(r[0] for r in keyed.select("key").repartitionByRange(tasks, "key").groupBy(F.spark_partition_id())
                             .agg(F.min("key")).select("min(key)").collect()), np.int64)  # one number for each task

    @F.pandas_udf("array<int>")
    def tasks_of(key: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, key, "right") - 1
        return pd.Series([[o, (o - 1) % len(starts)] if starts[o] == k else [o] for o, k in zip(own.tolist(), key.tolist())])

    return (keyed.select("key", "text", F.posexplode(tasks_of("key")).alias("copy", "task"))
            .repartitionById(max(len(starts), 1), F.col("task"))
            .select("key", "text", (F.col("copy") > 0).alias("visitor")).sortWithinPartitions("visitor", "key", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it and the text that follows, and say how alike they are.

    One row for every row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.  In the edited form, the later half of the characters is replaced by
    as many from the start of the next text, or all if it is shorter.  Texts follow
    each other by ascending doc_id, equal ids by text, and the first follows the last.  A
    missing doc_id counts as the lowest, a null text as an empty one.
    """
    def compare(own, after):
        (key, text, mark), (_, next_text, next_mark) = own, after
        half = len(text) // 2
        edited = text[:len(text) - half] + next_text[:half]
        edited_mark = mark if edited == text else fingerprint(edited)
        return (None if key == NO_ID else key, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark))

    def run(batches):
        last = None
        for batch in pieces(batches):
            rows = []
            for key, text, visitor in zip(*(batch[c].to_pylist() for c in ("key", "text", "visitor"))):
                if visitor and last is None:
                    continue  # a further row with the same doc_id
                row = (key, text or "", fingerprint(text or ""))
                if last is not None:
                    rows.append(compare(last, row))
                last = None if visitor else row
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return _dealt_in_order(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                 "edited_fingerprint string, near_edited double, near_next double")
