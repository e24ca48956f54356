"""Rules that reject documents: too short, repetitive, or unusual for their language.

Besides plain counts of words, symbols and repeats, a document is judged by its
perplexity under a character n-gram model of its language.  Spark counts the
n-grams of all documents; modified Kneser-Ney smoothing turns the counts into
probabilities.  Very low perplexity means repeated text, very high perplexity
text that is not prose of that language, so each language has a lower and an
upper bound, taken from the distribution over all its different texts that
pass the plain counts.  Letters do not tell nonsense made of ordinary words from
prose, so the code length of neighbouring words, known from the pairs of words
in all other texts, has an upper bound for each language too.

Characters are folded to 32 classes (a-z without case and accents, space, line
end, digit, other letter, punctuation, other sign).  A language therefore has
at most 2^20 different n-grams of four, and its model, sorted arrays of n-gram
keys with log probabilities and back-off weights, stays below 18 MB however
large the corpus is.  Documents without a language form a group of their own.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, pieces, texts_of
from quillspark.llm.word_pairs import pair_bits
from quillspark.session import new_output_dir

ORDER, CLASS_BITS = 4, 5  # gram_codes joins two pairs of characters
GRAMS = 1 << (ORDER * CLASS_BITS)
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Characters at its language's usual rate that are added to a document, so that few characters decide little.
PRIOR_CHARS = 600
#: Characters that are coded under one language, and how many languages with most text any passage may be in.
PASSAGE_CHARS, COMMON_LANGUAGES = 80, 4
#: The bounds lie this many times the distance from the median to the quartile beyond the lower and upper quartile.
BELOW, ABOVE = 6.0, 14.0
#: That distance counts as so many bits per character at least, so that few or very similar texts leave room for others.
LEAST_SPREAD = 0.002
#: The same for pairs of words, which have no lower bound: common phrases are no fault.
PRIOR_PAIRS, PAIRS_ABOVE, LEAST_PAIR_SPREAD = 100, 6.0, 0.05


def _char_classes() -> np.ndarray:
    """Class of each character of the basic plane."""
    def of(char: str) -> int:
        base = unicodedata.normalize("NFD", char)[0].lower()
        if "a" <= base <= "z":
            return ord(base) - 96
        if char == "\n":
            return 27
        if char.isspace():
            return 0
        kind = unicodedata.category(char)[0]
        return {"N": 28, "L": 29, "M": 29, "P": 30}.get(kind, 31) if char not in SYMBOLS else 31

    return np.array([of(chr(i)) for i in range(1 << 16)], np.uint8)


_CLASSES: list[np.ndarray] = []


def gram_codes(text: str) -> np.ndarray:
    """The n-gram that ends at each character; three spaces stand before the text."""
    if not _CLASSES:
        _CLASSES.append(_char_classes())
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = np.zeros(len(points) + ORDER - 1, np.int32)
    classes[ORDER - 1:] = _CLASSES[0][np.minimum(points, 0xFFFF)]
    pairs = (classes[:-1] << CLASS_BITS) | classes[1:]
    return ((pairs[:-2] << (2 * CLASS_BITS)) | pairs[2:]).astype(np.intp)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more; usual values where too few n-grams are rare."""
    n = [np.count_nonzero(counts == i) for i in range(1, 5)]
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
        if all(0 < d < i for i, d in enumerate(found, 1)):
            return np.array([0.0, *found])
    return np.array([0.0, 0.5, 1.0, 1.5])


@dataclass
class NgramModel:
    """``keys`` are language, order and n-gram in one number, ascending; the other arrays go with them.

    ``common`` are the numbers of the languages with most text.
    """

    languages: list[str | None]
    common: list[int]
    keys: np.ndarray
    log_prob: np.ndarray  # of the n-gram's last character, in bits
    back_off: np.ndarray  # weight of shorter n-grams after this one as a context, in bits

    @staticmethod
    def key(language: int, order: int, grams: np.ndarray) -> np.ndarray:
        return (np.int64(language * (ORDER + 1) + order) << 32) + grams

    def _find(self, language: int, order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = self.key(language, order, grams)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted

    def bits(self, language: int, grams: np.ndarray) -> np.ndarray:
        """Code length of the last character of each n-gram of full order."""
        total, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            left = grams[open_] & ((1 << (order * CLASS_BITS)) - 1)
            at, seen = self._find(language, order, left)
            total[open_[seen]] -= self.log_prob[at[seen]]
            open_, left = open_[~seen], left[~seen]
            if order > 1:
                at, seen = self._find(language, order - 1, left >> CLASS_BITS)
                total[open_[seen]] -= self.back_off[at[seen]]
        return total


    def table(self, language: int) -> np.ndarray:
        """Code lengths of all n-grams under a language, looked up once in each Python worker."""
        tables = self.__dict__.setdefault("_tables", {})
        if language not in tables:
            tables[language] = self.bits(language, np.arange(GRAMS)).astype(np.float32)
        return tables[language]

    def text_bits(self, text: str, language: str | None) -> float:
        """Code length of a text.

        Passages are coded under the text's language or, if that is shorter,
        under a common one, so a quotation in another language does not make a
        text look odd.  Where that holds for half of the passages or more, the
        text is in another language, and all are coded under its own.
        """
        if not text:
            return 0.0
        codes, cuts = gram_codes(text), np.arange(0, len(text), PASSAGE_CHARS)
        number = self.languages.index(language)
        own, *others = (np.add.reduceat(self.table(i).take(codes), cuts) for i in [number, *(c for c in self.common if c != number)])
        best = np.min([own, *others], axis=0)
        return float((best if 2 * np.count_nonzero(best < own) < len(cuts) else own).sum(dtype=float))


def estimate(counts: dict[str | None, tuple[np.ndarray, np.ndarray]]) -> NgramModel:
    """Modified Kneser-Ney model from each language's n-grams of full order and their counts."""
    languages = sorted(counts, key=lambda x: (x is not None, x))
    rows = []
    for number, language in enumerate(languages):
        grams, n = counts[language]
        full = np.zeros(GRAMS)
        full[grams] = n
        by_order = {ORDER: full}
        for order in range(ORDER - 1, 0, -1):  # in how many ways each shorter n-gram is continued to the left
            by_order[order] = (by_order[order + 1].reshape(1 << CLASS_BITS, -1) > 0).sum(axis=0).astype(float)
        prob = np.full(1, 2.0 ** -CLASS_BITS)
        for order in range(1, ORDER + 1):
            count = by_order[order].reshape(-1, 1 << CLASS_BITS)
            discount = _discounts(count)[np.minimum(count, 3).astype(int)]
            total = count.sum(axis=1, keepdims=True)
            with np.errstate(invalid="ignore", divide="ignore"):
                own = np.where(total > 0, (count - discount) / total, 0.0)
                rest = np.where(total > 0, discount.sum(axis=1, keepdims=True) / total, 1.0)
            if order > 1:
                rows[-1][3][:] = np.log2(rest[rows[-1][1], 0])
            prob = (own + rest * np.tile(prob, 1 << CLASS_BITS).reshape(count.shape)).ravel()
            listed = by_order[order] > 0
            if order == 1:
                listed[:] = True
            if order < ORDER:
                listed |= by_order[order + 1].reshape(-1, 1 << CLASS_BITS).any(axis=1)
            seen = np.flatnonzero(listed)
            rows.append(((number, order), seen, np.log2(prob[seen]), np.zeros(len(seen))))
    sizes = [counts[x][1].sum() for x in languages]
    common = sorted(np.argsort(sizes, kind="stable")[::-1][:COMMON_LANGUAGES].tolist())
    return NgramModel(languages, common, *(np.concatenate(x) if rows else np.zeros(0) for x in (
        [NgramModel.key(*r[0], r[1]) for r in rows], [r[2] for r in rows], [r[3] for r in rows])))


def text_hash():
    """Hash of the columns ``text`` and ``lang``; a null text counts as the empty one."""
    return F.xxhash64(F.coalesce("text", F.lit("")), F.col("lang").isNull(), F.col("lang"))


def share_weight(docs: DataFrame) -> DataFrame:
    """``text, lang, text_hash, weight`` of every row of ``docs`` (text, lang); copies of a text share the weight of one."""
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "text_copies")
    rows = docs.select("text", "lang", text_hash().alias("text_hash"))
    # Written first, so that Spark knows the size and sends a small table to the texts, not the texts to it.
    rows.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1").write.parquet(folder)
    return (rows.join(spark.read.parquet(folder), "text_hash", "left")
            .select("text", "lang", "text_hash", (1 / F.coalesce("copies", F.lit(1))).alias("weight")))


def count_grams(weighted: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all characters of ``weighted`` (text, lang, weight)."""
    def run(batches):
        found: dict[str | None, np.ndarray] = {}
        for batch in pieces(batches):
            texts, langs = texts_of(batch["text"]), batch["lang"].to_pylist()
            for lang in set(langs):
                codes = [gram_codes(t) for t, x in zip(texts, langs) if x == lang]
                weights = np.repeat([w for w, x in zip(batch["weight"].to_pylist(), langs) if x == lang], list(map(len, codes)))
                found[lang] = found.get(lang, 0) + np.bincount(np.concatenate(codes), weights, GRAMS)
        for lang, counts in found.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                                              pa.array(counts[grams], pa.float64())], ["lang", "gram", "n"])

    # Shares of copies add up to whole numbers, but for rounding.
    return (weighted.select("text", "lang", "weight").mapInArrow(run, "lang string, gram int, n double")
            .groupBy("lang", "gram").agg(F.round(F.sum("n")).cast("long").alias("n")))


def fit_language_model(weighted: DataFrame) -> NgramModel:
    """The n-gram models of all languages, counted over all texts of ``weighted`` (text, lang, weight)."""
    table = count_grams(weighted).toPandas()  # at most 2^20 rows for each language
    return estimate({None if lang != lang else lang: (rows["gram"].to_numpy(), rows["n"].to_numpy())
                     for lang, rows in table.groupby("lang", dropna=False)})


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text.

    Words are runs without ASCII white space.  A repeated line is one with a
    word that equals an earlier line.  Repeated words lie in a window of five
    words that the text holds twice or more, the first time included.
    """
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    repeated = 0
    if len(words) > WINDOW:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(windows) + i]
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.isin(windows, twice)
            covered = np.zeros(len(words), bool)
            for i in range(WINDOW):
                covered[i:i + len(starts)] |= starts
            repeated = int(np.count_nonzero(covered))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_findings(docs: DataFrame, model: NgramModel, columns: list[str]) -> DataFrame:
    """The given columns of ``docs`` and what the rules need, as the struct ``_found``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # below 18 MB for each language

    def run(batch):
        texts, langs = texts_of(batch["text"]), batch["lang"].to_pylist()
        counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        found = {name: pa.array(counts[:, i]) for i, name in enumerate(COUNTS)}
        found |= {"lang": batch["lang"].cast(pa.string()), "text_hash": batch["_hash"], "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                  "bits": pa.array([shared.value.text_bits(t, x) for t, x in zip(texts, langs)], pa.float64())}
        return pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.StructArray.from_arrays(
            list(found.values()), list(found))], [*columns, "_found"])

    fields = ", ".join(f"{c}: bigint" for c in COUNTS) + ", lang: string, text_hash: bigint, n_chars: bigint, bits: double"
    schema = docs.select(*columns, F.lit(None).cast(f"struct<{fields}>").alias("_found")).schema
    return map_batches(docs.select(*dict.fromkeys([*columns, "text", "lang"]), text_hash().alias("_hash")), run, schema)


def _rate(bits: str, n: str, usual: str, prior: int):
    """Code length of one character or pair, with ``prior`` usual ones added."""
    return (F.col(bits) + prior * F.col(usual)) / (F.col(n) + prior)


def add_verdict(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """``found`` with ``_found`` extended by base_failed, the rates of characters and pairs, their bounds, and kept.

    ``pairs`` are the code lengths of word pairs by text hash.
    """
    base_failed = (F.col("_found.n_words") < MIN_WORDS) | (
        100 * F.col("_found.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_found.n_words"))
    sums = pairs.select(F.struct("text_hash", "pair_bits", "n_pairs").alias("_pairs"))
    found = (found.join(sums, F.col("_found.text_hash") == F.col("_pairs.text_hash"), "left")
             .withColumn("_found", F.struct("_found.*", F.coalesce("_pairs.pair_bits", F.lit(0.0)).alias("pair_bits"),
                                            F.coalesce("_pairs.n_pairs", F.lit(0)).alias("n_pairs"), base_failed.alias("base_failed")))
             .drop("_pairs"))
    rows = found.select("_found.*").withColumn("good", ~F.col("base_failed")).dropDuplicates(["lang", "text_hash"])

    def usual(bits, n):
        good, every = (F.sum(F.when(which, F.col(bits))) / F.greatest(F.sum(F.when(which, F.col(n))), F.lit(1))
                       for which in (F.col("good"), F.lit(True)))
        return F.coalesce(good, every)

    def quarters(rate):
        return F.percentile_approx(F.when(F.col("good"), rate), [0.25, 0.5, 0.75], 10_000)

    named = rows.groupBy(F.col("lang").alias("_lang")).agg(usual("bits", "n_chars").alias("usual"),
                                                           usual("pair_bits", "n_pairs").alias("usual_pair"))
    spread = (rows.join(F.broadcast(named), F.col("lang").eqNullSafe(F.col("_lang")))  # one row for each language
              .groupBy("lang").agg(F.first("usual").alias("usual"), F.first("usual_pair").alias("usual_pair"),
                                   quarters(_rate("bits", "n_chars", "usual", PRIOR_CHARS)).alias("q"),
                                   quarters(_rate("pair_bits", "n_pairs", "usual_pair", PRIOR_PAIRS)).alias("p")))
    q, p, least = F.col("q"), F.col("p"), F.lit(LEAST_SPREAD)
    bands = spread.select(
        F.struct("usual", "usual_pair", (q[0] - BELOW * F.greatest(q[1] - q[0], least)).alias("lower"),
                 (q[2] + ABOVE * F.greatest(q[2] - q[1], least)).alias("upper"),
                 (p[2] + PAIRS_ABOVE * F.greatest(p[2] - p[1], F.lit(LEAST_PAIR_SPREAD))).alias("pair_upper")).alias("_band"),
        F.col("lang").alias("_lang"))
    own = _rate("_found.bits", "_found.n_chars", "_band.usual", PRIOR_CHARS)
    own_pair = _rate("_found.pair_bits", "_found.n_pairs", "_band.usual_pair", PRIOR_PAIRS)
    inside = own.between(F.col("_band.lower"), F.col("_band.upper")) & (own_pair <= F.col("_band.pair_upper"))
    return (found.join(F.broadcast(bands), F.col("_found.lang").eqNullSafe(F.col("_lang")))
            .withColumn("_found", F.struct("_found.*", own.alias("bits_per_char"), F.col("_band.lower").alias("lower"),
                                           F.col("_band.upper").alias("upper"), own_pair.alias("bits_per_pair"),
                                           F.col("_band.pair_upper").alias("pair_upper"),
                                           (~F.col("_found.base_failed") & inside).alias("kept")))
            .drop("_lang", "_band"))


def _judged(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Findings are written once, as their distribution sets the bounds that they are then held against."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "quality_rules")
    weighted = share_weight(docs)
    add_findings(docs, fit_language_model(weighted), columns).write.parquet(f"{folder}/found")
    pair_bits(weighted).write.parquet(f"{folder}/pairs")
    return add_verdict(spark.read.parquet(f"{folder}/found"), spark.read.parquet(f"{folder}/pairs"))


def judge(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    Columns: doc_id; the counts of ``text_counts``; base_failed (fewer than 10
    words, or over 20 % repeated words); bits_per_char with the lower and upper
    bound of its language, and bits_per_pair with its upper bound, pair_upper;
    kept (neither base_failed nor outside the bounds).  Bounds are null if all
    texts of a language are base_failed.
    A null text counts as an empty one and fails.  An empty table gives an
    empty result.
    """
    return _judged(docs, ["doc_id"]).select("doc_id", "_found.*").drop("lang", "text_hash", "n_chars", "bits", "pair_bits", "n_pairs")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return _judged(docs, docs.columns).where("_found.kept").drop("_found")
