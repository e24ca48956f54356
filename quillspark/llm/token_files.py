"""Token ids of documents in compressed binary files with random access.

A file holds the documents of one range of doc_ids in ascending order.  Every
document is a Zstandard frame of its own: its ids as little-endian unsigned
32-bit integers, with the frame's content checksum.  Two skippable frames
follow, which Zstandard readers pass over:

* the document index: how many leading documents have no doc_id, then all
  doc_ids as signed 64-bit integers;
* the seek table of Zstandard's seekable format: compressed and uncompressed
  size and a checksum (low half of XXH64) of each frame, their number, a
  descriptor byte and a closing magic number.

So ``zstd -d`` gives all ids of a file, and a reader that wants some documents
reads the end of the file and then only their frames.

Tasks write files under names of their own and report them in a manifest that
Spark commits; files of failed attempts are in no manifest and are never read.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quillspark.llm.batches import pieces, texts_of

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Words whose ids a task keeps at most; then it starts anew.
CACHED_WORDS = 2_000_000
#: Signs that the tokenizer always separates from a letter before them.
CLOSING_SIGNS = ".,;:!?|&%$#*"
#: The place between a word's letters and its closing signs.
BEFORE_SIGNS = re.compile(f"(?<=[^ {CLOSING_SIGNS}])(?=[{CLOSING_SIGNS}])")
MANIFEST_SCHEMA = "path string, first_id long, has_id boolean, n_docs long, n_tokens long"


class WordEncoder(dict):
    """Encodes texts with a tokenizer that never joins text across a space or line end.

    As a mapping: the little-endian 32-bit ids of a word.  New words go to the
    tokenizer together, as one text, if their ids can be told apart: letters
    and closing signs each end in an id that marks the end of a word.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer, self.splitter = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.ignores_case = self._ids(self.tokenizer, "ABC") == self._ids(self.tokenizer, "abc")
        # The same model for text that is normalized already and has spaces between all its parts.
        self.splitter.normalizer = None
        self.splitter.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.can_split = self._ids(self.splitter, "un été , abc ...") == self._ids(self.tokenizer, "un été, abc...")

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _folded(self, text: str) -> str:
        """The text in lower case if that changes no id.

        It might where the text may hold special tokens, which keep their
        case, or a capital sigma, whose small form depends on its place.
        """
        return text.lower() if self.ignores_case and "<|" not in text and "Σ" not in text else text

    def _learn(self, words: list[str]) -> None:
        """Encode each word by itself."""
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def _learn_together(self, words: list[str]) -> None:
        """Encode words of letters and closing signs as one text."""
        text = " ".join(words)
        if self.can_split and text.islower() and unicodedata.is_normalized("NFC", text):
            ids = np.array(self._ids(self.splitter, BEFORE_SIGNS.sub(" ", text)), "<u4")
        else:
            ids = np.array(self._ids(self.tokenizer, text), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        last = np.cumsum([1 + (word[-1] in CLOSING_SIGNS) for word in words])
        if not len(words) or len(ends) != last[-1]:  # a letter that the tokenizer takes apart
            return self._learn(words)
        cuts, raw = (4 * ends[last - 1]).tolist(), ids.tobytes()
        self.update(zip(words, map(raw.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        lines = pa.array([self._folded(t).replace("\n", " ") for t in texts], pa.large_string())
        words = pc.split_pattern(lines, " ")
        used = words.values.dictionary_encode()
        distinct = used.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = list(map(self.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        plain, other = [], []
        for i in new:
            (plain if distinct[i].rstrip(CLOSING_SIGNS).isalpha() else other).append(distinct[i])
        self._learn_together(plain)
        self._learn(other)
        for i in new:
            found[i] = self[distinct[i]]
        ids = pa.array(found, pa.large_binary()).take(used.indices)
        _, starts, content = ids.buffers()
        bounds = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        content = bytes(content or b"")
        return [content[lo:hi] for lo, hi in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class TokenFileWriter:
    """Writes one file; documents come in ascending order of doc_id, those without one first."""

    def __init__(self, path: str):
        filesystem, name = fs.FileSystem.from_uri(path)
        filesystem.create_dir(os.path.dirname(name), recursive=True)
        self.out = filesystem.open_output_stream(name, compression=None)
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.doc_ids, self.frames, self.n_null = [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.n_null += doc_id is None
        self.doc_ids.append(doc_id or 0)
        self.frames.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        index = struct.pack("<I", self.n_null) + np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        for content in (index, table):
            self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(content)) + content)
        self.out.close()


class TokenFileReader:
    """Reads the documents of one file; checks every frame that it opens."""

    def __init__(self, path: str):
        filesystem, name = fs.FileSystem.from_uri(path)
        self.file = filesystem.open_input_file(name)
        size = self.file.size()
        count, descriptor, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or descriptor != HAS_CHECKSUMS:
            raise ValueError(f"{path} does not end with a seek table")
        table_at = size - 9 - 12 * count
        self.sizes = np.frombuffer(self.file.read_at(12 * count, table_at), "<u4").reshape(-1, 3).astype(np.int64)
        index_at = table_at - 8 - (4 + 8 * count)
        index = self.file.read_at(4 + 8 * count, index_at)
        self.n_null, = struct.unpack("<I", index[:4])
        self.doc_ids = np.frombuffer(index[4:], "<i8")
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, number: int) -> bytes:
        """The ids of the file's document ``number``, from its frame alone."""
        packed, length, checksum = self.sizes[number].tolist()
        ids = self.decompressor.decompress(self.file.read_at(packed, int(self.starts[number])), max_output_size=length)
        if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {number} of the file is damaged")
        return ids

    def find(self, doc_id: int) -> Iterator[bytes]:
        """The ids of all documents with this doc_id."""
        known = self.doc_ids[self.n_null:]
        for number in range(*np.searchsorted(known, [doc_id, doc_id + 1]).tolist()):
            yield self.ids(number + self.n_null)

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) into files below ``folder``; returns their manifest.

    ``tokenizer_json`` is the content of a tokenizers file.  ``end_id`` closes
    every document; a null text is an empty one.  Documents lie in ascending
    order of doc_id over all files (rows without one first, equal ones by
    text).  ``folder`` must be one that all executors reach.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # the size of the tokenizer file
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        writer, total, first = None, 0, None
        for batch in pieces(batches):
            if writer is None:
                path, first = f"{folder}/{uuid.uuid4().hex}.ids.zst", batch["doc_id"][0].as_py()
                writer = TokenFileWriter(path)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _encoder(shared.value).encode_all(texts_of(batch["text"]))):
                writer.add(doc_id, ids + end)
                total += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_id": first, "has_id": first is not None,
                                               "n_docs": len(writer.doc_ids), "n_tokens": total}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` in order, one row each, with the number of ids in all earlier files."""
    earlier = Window.orderBy("has_id", "first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def token_index(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it.
    """
    def run(batches):
        for batch in pieces(batches, 1):
            reader, start = TokenFileReader(batch["path"][0].as_py()), batch["start"][0].as_py()
            lengths = reader.sizes[:, 1] // 4
            crcs = [zlib.crc32(reader.ids(i)) for i in range(len(reader))]
            reader.close()
            missing = np.arange(len(lengths)) < reader.n_null
            yield pa.RecordBatch.from_arrays(
                [pa.array(reader.doc_ids, pa.int64(), mask=missing), pa.array(start + np.cumsum(lengths) - lengths),
                 pa.array(lengths), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A file is a few bytes here but much work, so the number of tasks must not follow the size.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(tasks, "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
