"""SentencePiece encoding and decoding with an own segmenter.

The vocabulary comes from a SentencePiece model file: pieces, scores, byte
pieces and the text normaliser.  An Aho-Corasick automaton over the pieces
reads a text once; at every position its output links give all pieces that end
there, and each relaxes the best score of that position (Viterbi).

For a unigram model the best path is the segmentation with the highest sum of
scores.  For a BPE model the scores are merge ranks and say nothing by their
sum.  There a piece may only follow the last piece of a prefix if merging the
two pieces' text would give the same two pieces again.  So one piece at most fits
the end of each prefix, and the path through them is the one that merging gives.
A character that no piece covers becomes its UTF-8 bytes.

No piece crosses from a word to the space before the next one, so a text is
segmented word by word, and a task keeps the ids of words it has seen.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, texts_of

SPACE = "▁"
#: Words whose ids a task keeps at most; then it starts anew.
CACHED_WORDS = 400_000
#: Pairs of pieces whose neighbourhood a task remembers at most.
CACHED_PAIRS = 1_000_000
#: How much worse than the worst piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0


class PieceCodec(dict):
    """Encodes and decodes texts; as a mapping, the little-endian 32-bit ids of a stretch of normalised text."""

    def __init__(self, model: bytes, kind: str = "bpe"):
        super().__init__()
        if kind not in ("bpe", "unigram"):
            raise ValueError(f"unknown kind of model: {kind}")
        self.apart: dict[int, bool] | None = {} if kind == "bpe" else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, n = self.library, self.library.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(n)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(n) if lib.is_byte(i)}
        self.spelling = pa.array([bytes([int(p[3:5], 16)]) if lib.is_byte(i) else b"" if lib.is_control(i) else p.encode()
                                  for i, p in enumerate(self.pieces)], pa.binary())
        self.lead = int(lib.normalize("a") != "a")  # whether the normaliser puts a space before the text
        plain = [i for i in range(n) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.lengths = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.pieces[i], (i, len(self.pieces[i]), lib.get_score(i)))
        self.automaton.make_automaton()
        self.scores = {self.pieces[i]: lib.get_score(i) for i in plain}
        self.borders: dict[int, tuple[list[str], list[str]] | None] = {}
        self.unknown_score = min(map(lib.get_score, plain)) - UNKNOWN_PENALTY
        # Stretches that no piece crosses; with other vocabularies the whole text is one stretch.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", self.pieces[i], re.DOTALL) for i in plain)
        self.stretches = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n", re.DOTALL)

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of normalised text; at equal scores the longer last piece wins."""
        tails = self._by_score(text) if self.apart is None else self._by_merges(text)
        ids, at = [], len(text)
        while at:
            piece = tails[at]
            if piece is None:
                ids.extend(self._spelled(text[at - 1])[::-1])
                at -= 1
            else:
                ids.append(piece)
                at -= self.lengths[piece]
        return ids[::-1]

    def _by_score(self, text: str) -> list[int | None]:
        """The last piece of every prefix, by the highest sum of scores; None for an uncovered character."""
        ends = [[] for _ in range(len(text) + 1)]
        for last, match in self.automaton.iter(text):  # follows the output links, longest piece first
            ends[last + 1].append(match)
        score, tails = [0.0], [None]
        for end, char in enumerate(text, 1):
            best, tail = float("-inf"), None
            for piece, length, value in ends[end]:
                if score[end - length] + value > best:
                    best, tail = score[end - length] + value, piece
            if char not in self.automaton and score[end - 1] + self.unknown_score > best:
                best, tail = score[end - 1] + self.unknown_score, None
            score.append(best)
            tails.append(tail)
        return tails

    def _by_merges(self, text: str) -> list[int | None]:
        """The same by the one piece that merging leaves apart from what is before it."""
        tails, apart, n, found = [None] * (len(text) + 1), self.apart, len(self.pieces), -1
        for last, (piece, length, _) in self.automaton.iter(text):
            if last == found:
                continue
            if length > 1:
                before = tails[last + 1 - length]
                if before is None:
                    fits = self._borders(piece) is not None
                else:
                    fits = apart.get(before * n + piece)
                    if fits is None:
                        fits = self._stay_apart(before, piece)
                if not fits:
                    continue
            tails[last + 1], found = piece, last
        return tails

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging the text of two pieces gives these two again.

        Their ends grow by merges, the highest score first and the leftmost at a
        tie.  They stay apart if the two parts at the border never merge.
        """
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        known, none = self.scores, float("-inf")
        left, right = self._borders(before), self._borders(piece)
        fits, i, j = left is not None and right is not None, 0, 0
        while fits:
            across = known.get(left[1][i] + right[0][j], none)
            grow_left = known[left[1][i + 1]] if i + 1 < len(left[1]) else none
            grow_right = known[right[0][j + 1]] if j + 1 < len(right[0]) else none
            if across > grow_left and across >= grow_right:
                fits = False
            elif grow_left == grow_right == none:
                break
            elif grow_left >= grow_right:
                i += 1
            else:
                j += 1
        self.apart[before * len(self.pieces) + piece] = fits
        return fits

    def _borders(self, piece: int) -> tuple[list[str], list[str]] | None:
        """The parts that a piece starts with while it is merged, and those that it ends with; None if merging never gives it."""
        if piece not in self.borders:
            parts, none = [([c], [c]) for c in self.pieces[piece]], float("-inf")
            while len(parts) > 1:
                score, at = max((self.scores.get(a[0][-1] + b[0][-1], none), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == none:
                    break
                a, b = parts[-at:2 - at]
                whole = a[0][-1] + b[0][-1]
                parts[-at:2 - at] = [([*a[0], whole], [*b[1], whole])]
            self.borders[piece] = parts[0] if len(parts) == 1 else None
        return self.borders[piece]

    def _spelled(self, char: str) -> list[int]:
        """An uncovered character: its byte pieces, or the unknown piece if the vocabulary has none."""
        if len(self.byte_ids) < 256:
            return [self.library.unk_id()]
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.segment(stretch)
        ids = self[stretch] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.stretches.findall(self.library.normalize(text))))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; as with any such model, what its normaliser changed stays changed."""
        spelled = self.spelling.take(pa.array(np.frombuffer(ids, "<u4")))
        text = b"".join(spelled.buffers()[2:]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[self.lead:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(model: bytes, kind: str) -> PieceCodec:
    """The codec of a model file's content; a Python worker builds it once."""
    return PieceCodec(model, kind)


def encode_documents(docs: DataFrame, model: bytes, kind: str = "bpe") -> DataFrame:
    """``doc_id, n_ids, ids, same_text`` for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``model`` is the content of a model file of the given ``kind``, bpe or
    unigram.  ``ids`` are the piece ids of the whole text; a null or empty text has
    none.  ``same_text`` says whether decoding them gives the text back, which
    fails only where the normaliser changes it or the text itself holds the
    piece vocabulary's space mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the size of the model file

    def run(batch):
        pieces, texts = codec(shared.value, kind), texts_of(batch["text"])
        encoded = [pieces.encode(t) for t in texts]
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        same = [pieces.decode(e) == t for e, t in zip(encoded, texts)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(ends), pa.int64()), ids, pa.array(same)],
            ["doc_id", "n_ids", "ids", "same_text"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, n_ids long, ids array<int>, same_text boolean")
