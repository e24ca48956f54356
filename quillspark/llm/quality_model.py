"""A quality score for documents, learned from labelled ones.

Words get vectors by random indexing.  Every token falls into one of 2^15
buckets by its hash; a bucket has a fixed sparse random index vector, and its
word vector is the sum of the index vectors of all its neighbours in all
documents.  The vectors have a fixed size however many words the corpus has.
A document is the mean of its tokens' vectors and its length, which a network
of two layers turns into a probability; a temperature fitted on rows that the
network has not seen makes the probabilities fit the labels' frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, pieces, sum_vectors, texts_of
from quillspark.llm.tokens import hashed_tokens

BUCKET_BITS, DIM, NONZEROS = 15, 32, 2
BUCKETS = 1 << BUCKET_BITS
#: Stands for the start and end of a text among its words' neighbours.
EDGE = 0
#: Rows of the word-vector matrix that are added up together.
SLOT_ROWS = 1024
#: Labelled documents that the network learns from at most.
MAX_TRAINING_ROWS = 12_000
HIDDEN, EPOCHS, LEARNING_RATE, DECAY = 48, 400, 0.01, 1e-4
#: Tokens whose vectors are added at once.
BLOCK = 1 << 14
#: Numbers that describe a text: its mean word vector, how alike neighbours are, and its length.
FEATURES = DIM + 2


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of each bucket's index vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIM, (BUCKETS, NONZEROS)), rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))


def context_sums(texts: list[str], index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What the texts add to the word vectors; a text's ends count as a neighbour of their own."""
    stream = np.concatenate([[EDGE], *(x for t in hashed_tokens(texts, BUCKET_BITS) for x in (t, [EDGE]))]).astype(np.int64)
    where, sign = index
    total = np.zeros(BUCKETS * DIM)
    for word, other in ((stream[:-1], stream[1:]), (stream[1:], stream[:-1])):
        for i in range(NONZEROS):
            total += np.bincount(word * DIM + where[other, i], sign[other, i], BUCKETS * DIM)
    return total.astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors (buckets by dimensions) from every text of ``docs``."""
    def run(batches):
        from pyspark import TaskContext
        index, total = index_vectors(), np.zeros(BUCKETS * DIM, np.int64)
        for batch in pieces(batches):
            total += context_sums(texts_of(batch["text"]), index)
        part, slots = TaskContext.get().partitionId(), total.reshape(-1, SLOT_ROWS * DIM)
        for slot, vector in enumerate(slots):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([slot], pa.int32()),
                                              pa.array([vector.tobytes()], pa.binary())], ["part", "slot", "vector"])

    sums = np.zeros((BUCKETS * DIM // (SLOT_ROWS * DIM), SLOT_ROWS * DIM))
    for slot, vector in sum_vectors(docs.select("text").mapInArrow(run, "part long, slot int, vector binary")).collect():
        sums[slot] = np.frombuffer(vector, np.int64)
    sums = sums.reshape(BUCKETS, DIM)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Features of each text: the mean of its tokens' vectors, the mean cosine of neighbours, the logarithm of its length."""
    features = np.zeros((len(texts), FEATURES))
    for row, buckets in zip(features, hashed_tokens(texts, BUCKET_BITS)):
        for at in range(0, len(buckets), BLOCK):
            found = vectors.take(buckets[at:at + BLOCK + 1], axis=0)
            row[DIM] += np.einsum("ij,ij->", found[1:], found[:-1])
            row[:DIM] += found[:BLOCK].sum(axis=0)
        row[:DIM + 1] /= max(1, len(buckets))
        row[DIM + 1] = np.log1p(len(buckets))
    return features


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return _sigmoid(self.logits(pooled(texts, self.vectors)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the others.

    Without labelled rows every text scores one half.
    """
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(labels):
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), layers, 1.0)
    model = QualityModel(vectors, features.mean(axis=0), features.std(axis=0) + 1e-6, layers, 1.0)
    layers[2][:] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    held = np.arange(len(labels)) % 5 == 4
    x, y = (features[~held] - model.mean) / model.scale, labels[~held]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, EPOCHS + 1):
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x @ w1 + b1)
        error = (_sigmoid(hidden @ w2 + b2[0]) - y) / len(y)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        for i, gradient in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
            gradient = gradient + DECAY * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
            layers[i] -= LEARNING_RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        logits = model.logits(features[held])
        model.temperature = min(np.geomspace(0.5, 8, 60), key=lambda t: _loss(logits / t, labels[held]))
    return model


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Word vectors come from all documents.  The network learns from at most
    ``MAX_TRAINING_ROWS`` labelled rows, those with the smallest doc_id hashes;
    rows without doc_id or label teach nothing.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # 4 MB
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "label").limit(MAX_TRAINING_ROWS))

    def run(batch):
        features = pooled(texts_of(batch["text"]), shared.value)
        return pa.RecordBatch.from_arrays([batch["_id"], batch["label"], pa.array(features.tolist(), pa.list_(pa.float64()))],
                                          ["_id", "label", "features"])

    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select(F.col("_id").cast("long"), "label", "text")
    found = map_batches(rows, run, "_id long, label double, features array<double>").toPandas()
    found = found.assign(key=found["features"].map(tuple)).sort_values(["_id", "label", "key"])
    order = np.random.default_rng(3).permutation(len(found))
    features = np.array(found["features"].tolist()).reshape(-1, FEATURES)
    return train(vectors, features[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text; other columns are ignored); a null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB

    def run(batch):
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(texts_of(batch["text"])))],
                                          ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least_score: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB

    def run(batch):
        return batch.filter(pa.array(shared.value.scores(texts_of(batch["text"])) >= least_score))

    return map_batches(docs, run, docs.schema)
