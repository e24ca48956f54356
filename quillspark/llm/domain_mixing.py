"""Mix documents so that domains get the token shares that are asked for.

A classifier learned from labelled documents gives every document a soft
membership: the share of its tokens in each domain.  Each document then gets a
rate, the expected number of times that it appears in the mixture.  The rates
are the nonnegative least-squares fit of the domains' expected token totals to
their targets, starting from one appearance each, by projected gradient steps.

A step changes a document's rate along its membership only, so all rates
follow from one number per domain: ``max(0, 1 + membership . weights)``.  Each
step is one aggregation over the memberships; nothing per document reaches the
Spark driver.  The mixture is as large as needed for no document to be dropped,
unless a domain is not wanted or only dropping some can meet the targets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, sample_texts, texts_of
from quillspark.llm.tokens import hashed_tokens
from quillspark.session import new_output_dir

BUCKET_BITS = 14
#: Tokens that are taken to be of one domain.
PASSAGE_TOKENS = 40
MAX_STEPS, TOLERANCE = 60, 1e-6


@dataclass
class DomainClassifier:
    """Log-likelihood of each token bucket under each domain."""

    domains: list[str]
    log_likelihood: np.ndarray

    def memberships(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the share of them in each domain; equal shares without tokens."""
        sizes, shares = np.zeros(len(texts), np.int64), np.full((len(texts), len(self.domains)), 1 / len(self.domains))
        for i, tokens in enumerate(hashed_tokens(texts, BUCKET_BITS)):
            sizes[i] = len(tokens)
            if len(tokens):
                cuts = np.arange(0, len(tokens), PASSAGE_TOKENS)
                scores = np.add.reduceat(self.log_likelihood.take(tokens, axis=0), cuts, axis=0)
                posterior = np.exp(scores - scores.max(axis=1, keepdims=True))
                posterior /= posterior.sum(axis=1, keepdims=True)
                shares[i] = np.diff(np.append(cuts, len(tokens))) @ posterior / len(tokens)
        return sizes, shares


def train(samples: dict[str, list[str]]) -> DomainClassifier:
    """Classifier from sample texts by domain; domains in the order given."""
    counts = np.full((1 << BUCKET_BITS, len(samples)), 0.5)
    for i, texts in enumerate(samples.values()):
        for tokens in hashed_tokens(texts, BUCKET_BITS):
            counts[:, i] += np.bincount(tokens, minlength=1 << BUCKET_BITS)
    return DomainClassifier(list(samples), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def fit_classifier(labelled: DataFrame, domains: list[str], docs_per_domain: int = 400) -> DomainClassifier:
    """Learn from ``labelled`` (text, domain): up to ``docs_per_domain`` different whole texts each."""
    usable = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    samples = sample_texts(usable, "domain", docs_per_domain)
    return train({d: samples.get(d, []) for d in domains})


def add_memberships(docs: DataFrame, classifier: DomainClassifier, columns: list[str]) -> DataFrame:
    """The given columns of ``docs`` with ``_mix``: number of tokens, share of each domain, a fixed random number."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # 64 KB for each domain

    def run(batch):
        sizes, shares = shared.value.memberships(texts_of(batch["text"]))
        mix = pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(shares.tolist(), pa.list_(pa.float64())), batch["_draw"]], ["n_tokens", "shares", "draw"])
        return pa.RecordBatch.from_arrays([*(batch[c] for c in columns), mix], [*columns, "_mix"])

    mix = F.lit(None).cast("struct<n_tokens: bigint, shares: array<double>, draw: double>").alias("_mix")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    rows = docs.select(*dict.fromkeys([*columns, "text"]), draw.alias("_draw"))
    return map_batches(rows, run, docs.select(*columns, mix).schema)


def _rate(weights: np.ndarray):
    shares = F.col("_mix.shares")
    return F.greatest(F.lit(0.0), sum((shares[i] * float(w) for i, w in enumerate(weights)), F.lit(1.0)))


def fit_rates(mixed: DataFrame, targets: np.ndarray) -> np.ndarray:
    """One weight per domain, from which every document's rate follows.

    ``targets`` are the wanted shares of tokens.  A domain without tokens
    cannot reach its target; the others then keep their proportions.
    """
    n, shares, count = F.col("_mix.n_tokens"), F.col("_mix.shares"), len(targets)

    def totals(factor, columns):
        found = mixed.agg(*(F.sum(n * factor * c) for c in columns)).first()
        return np.array([x or 0.0 for x in found])

    pairs = totals(F.lit(1.0), [shares[i] * shares[j] for i in range(count) for j in range(count)]).reshape(count, count)
    natural = pairs.sum(axis=1)
    reachable = (natural > 0) & (targets > 0)
    if not reachable.any():
        return np.zeros(count)
    wanted = np.where(natural > 0, targets, 0.0) * max(natural[reachable] / targets[reachable])
    # The curvature with all rates above zero bounds the true one, so whole steps never overshoot.
    step, weights = np.linalg.pinv(pairs, rcond=1e-9, hermitian=True), np.zeros(count)
    if (targets[natural > 0] > 0).all():
        # Without a limit at zero, rates grow in proportion to the wanted totals.
        smallest = mixed.agg(F.min(sum(shares[i] * float(w) for i, w in enumerate(step @ wanted)))).first()[0]
        if 0 < smallest < 1 + TOLERANCE:
            wanted *= (1 + TOLERANCE) / smallest
    for _ in range(MAX_STEPS):
        missing = wanted - totals(_rate(weights), [shares[i] for i in range(count)])
        if np.abs(missing).max() <= TOLERANCE * wanted.sum():
            break
        weights += step @ missing
    return weights


def _mixture(docs: DataFrame, classifier: DomainClassifier, targets: dict[str, float], columns: list[str]) -> DataFrame:
    """Memberships are written once, as each gradient step reads them."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "domain_mixing")
    add_memberships(docs, classifier, columns).write.parquet(folder)
    mixed = spark.read.parquet(folder)
    wanted = np.array([targets[d] for d in classifier.domains], float)
    rate = _rate(fit_rates(mixed, wanted / wanted.sum()))
    return (mixed.withColumn("_rate", rate)
            .withColumn("_copies", F.floor(F.col("_rate") + F.col("_mix.draw")).cast("long")))


def document_rates(docs: DataFrame, classifier: DomainClassifier, targets: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens, membership, rate, copies`` for every row of ``docs`` (doc_id, text).

    ``copies`` is the rate rounded up or down by a random number fixed by the
    row's doc_id and text, so on average the rate is met.
    """
    found = _mixture(docs, classifier, targets, ["doc_id"])
    names = F.array(*map(F.lit, classifier.domains))
    return found.select("doc_id", "_mix.n_tokens", F.map_from_arrays(names, "_mix.shares").alias("membership"),
                        F.col("_rate").alias("rate"), F.col("_copies").alias("copies"))


def mix(docs: DataFrame, classifier: DomainClassifier, targets: dict[str, float]) -> DataFrame:
    """The mixture: each row of ``docs`` as many times as it is drawn, with all its columns."""
    found = _mixture(docs, classifier, targets, docs.columns)
    return (found.withColumn("_copy", F.explode(F.expr("array_repeat(0, cast(_copies as int))")))
            .select(*docs.columns))
