"""Hashed tokens of texts, computed for many texts at once.

A token is a run of letters, digits and non-ASCII characters, or a run of
other signs; white space only separates.  Each token becomes the upper bits of
a 64-bit polynomial hash of its UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

_SPACE, _WORD, _SIGN, _EDGE = range(4)
_BETWEEN = b"\n\x00\n"
#: Bytes that are hashed at once; a longer run without white space is cut there.
BLOCK = 1 << 20


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _SIGN, np.int8)
    kinds[[i for i in range(256) if i >= 128 or chr(i).isalnum()]] = _WORD
    kinds[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = _SPACE
    kinds[0] = _EDGE
    return kinds


_KINDS = _byte_classes()
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK + 1, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and kind of each token of a stretch of bytes."""
    kinds = _KINDS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=np.int8(-1)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    hashes = np.diff(sums[np.append(starts, len(data))]) * _INVERSES[starts]
    token = kinds[starts] != _SPACE
    # Multiplying again spreads the last bytes over the upper bits.
    mixed = hashes[token]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed, kinds[starts][token]


def hashed_tokens(texts: list[str], bits: int) -> list[np.ndarray]:
    """For each text its tokens, in order, as numbers below ``2 ** bits``."""
    if not texts:
        return []
    raw = _BETWEEN.join([b"", *(t.encode("utf-8", "replace").replace(b"\x00", b" ") for t in texts), b""])
    data, hashes, kinds, at = np.frombuffer(raw, np.uint8), [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):  # cut behind white space
            end = max(raw.rfind(b" ", at, end), raw.rfind(b"\n", at, end)) + 1 or end
        found = _hash_block(data[at:end])
        hashes.append((found[0] >> np.uint64(64 - bits)).astype(np.int64))
        kinds.append(found[1])
        at = end
    hashes, edges = np.concatenate(hashes), np.flatnonzero(np.concatenate(kinds) == _EDGE)
    return [hashes[a + 1:b] for a, b in zip(edges, edges[1:])]
