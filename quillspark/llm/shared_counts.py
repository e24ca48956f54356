"""Sums over all documents for keys that are too many for one place.

Documents are worked on in groups.  A group sends each of its different keys once,
with what it adds to the key's sum, and gets the sums of its own keys back.  So a
key that every document holds travels once for each group, not once for each document.

Keys are 64-bit numbers spread evenly.  Their range is cut into shares, each summed
by one task.  A group's keys for one share are a single row of sorted numbers; a
row is never empty, so there are at most as many rows as keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import pieces

_PACKER, _UNPACKER = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed as their lowest bytes, then the next ones, and so on: in small numbers most are zero."""
    return _PACKER.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes())


def unpack(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_UNPACKER.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Ascending numbers as their distances."""
    return pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpack_sorted(raw: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(raw, kind), dtype=kind)


def n_shares(docs: DataFrame, chars: int) -> int:
    """Shares for the texts of ``docs``: one for each so many characters, at least one for each task."""
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // chars))


def share_rows(keys: np.ndarray, adds: np.ndarray, shares: int) -> list[tuple[int, bytes, bytes]]:
    """``share, keys, adds`` for each share that any of the ascending ``keys`` (uint64) fall into; ``adds`` are packed as they are."""
    share = ((keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(share, prepend=-1))
    return [(int(share[a]), pack_sorted(keys[a:b]), pack(adds[a:b])) for a, b in zip(cuts, [*cuts[1:], len(keys)])]


def sums_of_share(rows: list[tuple[bytes, bytes]], kind: type) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different keys of one share, the sums of their adds (numbers of ``kind``), and for each row the places of its keys among them."""
    keys = [unpack_sorted(k, np.uint64) for k, _ in rows]
    different, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, np.concatenate([unpack(a, kind) for _, a in rows]), len(different))
    return different, sums, np.split(places, np.cumsum([len(k) for k in keys])[:-1])


def by_group(batches, rows: int = 64):
    """For rows that come sorted by ``grp``: each group's number and its rows, a few at a time, as (number, slice, is_first)."""
    last = None
    for batch in pieces(batches, rows):
        groups = batch["grp"].to_numpy()
        cuts = np.flatnonzero(np.diff(groups)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(groups)]):
            yield int(groups[lo]), batch.slice(lo, hi - lo), groups[lo] != last
            last = groups[lo]


def binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())
