"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its
word shingles.  Two documents link when their fingerprints differ in at most
``max_bits`` bits.  To find the links without comparing all documents, the 64
bits are cut into so few segments (``max_bits // 2 + 1``) that two linked
fingerprints must differ by at most one bit in one of them.  Every segment is
indexed once for each of its bits with that bit left out, so such a pair
shares at least one of 64 keys: an equality join finds it, and the bit
distance is then checked.

Copies share a fingerprint, so the search runs over distinct fingerprints.
Within a key, every fingerprint is first compared with the lowest and the
highest one; what these stars connect is not compared again.  Only
fingerprints of different groups under one key are then joined, so a large
group of near copies gives links in proportion to its size, not all pairs.

Every joined table here grows with the documents, so all joins are merges: a
broadcast would pass through Spark's driver.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, texts_of
from quillspark.operators.graph import connected_components
from quillspark.session import shared_root

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text, as an unsigned number.

    A-Z count as a-z; words are runs without ASCII white space.  A text with
    fewer words than a shingle has one shingle of all its words; one without
    words has fingerprint zero.
    """
    joined = b" ".join(text.encode("utf-8", "replace").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    extra = min(shingle_words, len(starts)) - 1
    starts, ends = starts[:len(starts) - extra], ends[extra:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = map(slice, starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)),
                             np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id long, row_hash long, fp long`` for every row of ``docs`` (doc_id, text).

    ``row_hash`` tells rows with the same or no doc_id apart by their text;
    ``fp`` is the fingerprint's 64 bits as a signed number.  A null text is an
    empty one.
    """
    def run(batch):
        fps = np.array([fingerprint(t, shingle_words) for t in texts_of(batch["text"])], np.uint64)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_hash"], pa.array(fps.view(np.int64))], ["doc_id", "row_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_hash"), "text")
    return map_batches(rows, run, "doc_id long, row_hash long, fp long")


def _keys(max_bits: int):
    """The 64 index keys of ``fp``: a segment's bits without one of them, and which bit it was."""
    n = max_bits // 2 + 1
    cuts = [round(i * BITS / n) for i in range(n + 1)]
    keys = []
    for lo, hi in zip(cuts, cuts[1:]):
        segment = F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1))
        for bit in range(lo, hi):
            rest = segment.bitwiseAND(F.lit(~(1 << (bit - lo)) if bit - lo < 63 else (1 << 63) - 1))
            keys.append(F.xxhash64(rest, F.lit(bit)) if hi - lo > 56 else F.shiftleft(rest, 6).bitwiseOR(F.lit(bit)))
    return F.explode(F.array(*keys))


def _near(a: str, b: str, max_bits: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def fingerprint_groups(fps: DataFrame, max_bits: int) -> DataFrame:
    """``fp, grp``: distinct fingerprints with the lowest one reachable by links."""
    # Every fingerprint becomes 64 rows, so the few bytes that they are now are dealt out first.
    dealt = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    keyed = dealt.select("fp", _keys(max_bits).alias("key"))
    spans = (keyed.groupBy("key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"), F.count("fp").alias("n"))
             .where(F.col("lo") < F.col("hi")).checkpoint(eager=True))
    # The keys may be 64 times as many as the fingerprints, but Spark takes them for as small and
    # would broadcast them through its driver; so all joins of keys are merges.
    crowded = (keyed.join(spans.where("n > 2").select("key", "lo", "hi").hint("merge"), "key").checkpoint(eager=True))
    stars = (spans.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
             .unionByName(crowded.select(F.col("lo").alias("a"), F.col("fp").alias("b")))
             .unionByName(crowded.select(F.col("fp").alias("a"), F.col("hi").alias("b")))
             .where((F.col("a") != F.col("b")) & _near("a", "b", max_bits)))
    groups = connected_components(fps.select(F.col("fp").alias("node")), stars)
    groups = groups.select(F.col("node").alias("fp"), F.col("component").alias("grp")).checkpoint(eager=True)

    placed = crowded.select("key", "fp").join(groups.hint("merge"), "fp")
    left, right = (placed.select("key", F.col("fp").alias(f"fp_{s}"), F.col("grp").alias(f"grp_{s}")) for s in "ab")
    rest = (left.join(right.hint("merge"), (left["key"] == right["key"]) & (F.col("grp_a") < F.col("grp_b"))
                      & _near("fp_a", "fp_b", max_bits))
            .select(F.col("grp_a").alias("a"), F.col("grp_b").alias("b")).distinct().checkpoint(eager=True))
    if rest.isEmpty():
        return groups
    merged = connected_components(groups.select(F.col("grp").alias("node")), rest)
    return (groups.join(merged.hint("merge"), groups["grp"] == merged["node"])
            .select("fp", F.col("component").alias("grp")))


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, row_hash, fp, component_id`` for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included; it is null only if no row of the group has a doc_id.  Texts
    without words share fingerprint zero and link like any others.  An empty
    table gives an empty result.
    """
    shared_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint(eager=True)
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    groups = fingerprint_groups(firsts.select("fp"), max_bits).join(firsts.hint("merge"), "fp")
    ids = groups.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    labels = groups.join(ids.hint("merge"), "grp").select("fp", "component_id").checkpoint(eager=True)
    return rows.join(labels.hint("merge"), "fp").select("doc_id", "row_hash", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest doc_id, and of its rows the smallest text hash.

    All columns are kept as they are.  A row without doc_id stays only if its
    group has no row with one.
    """
    found = simhash_components(docs, shingle_words, max_bits)
    # The lowest fingerprint stands for groups in which no row has an id.
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fp"), F.col("fp").cast("string")))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash"))
    kept = found.groupBy(group.alias("grp")).agg(best.alias("best")).select("best.no_id", "best.doc_id", "best.row_hash")
    kept = kept.select(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "no_id", "row_hash").alias("_kept_row"))
    text_hash = F.xxhash64(docs["text"])
    doc_id = docs["doc_id"].cast("long")
    named = docs.withColumn("_row", F.struct(F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id"),
                                             text_hash.alias("row_hash")))
    return (named.join(kept.hint("merge"), named["_row"] == kept["_kept_row"]).drop("_kept_row")
            .dropDuplicates(["_row"]).drop("_row"))
