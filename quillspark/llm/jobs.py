"""Jobs over the document, page and vector tables: functions of ``(spark, folder)`` that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import (domain_mixing, embedding_dedup, language_id, lexical_search, piece_encoding, quality_model,
                            quality_rules, simhash_dedup, text_fingerprint, token_alignment, token_files, url_filter)
from quillspark.session import new_output_dir
from quillspark.sources.tables import read_table

#: Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.3
#: Wanted shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.56, "fr": 0.16, "de": 0.16, "es": 0.12}
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4
LEAST_COSINE = 0.9
#: Documents listed for each query text.
BEST_MATCHES = 20
#: Closes every document in token files.
END_ID = 1
WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Host, path and verdict of each URL rule.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _crc32_of_id():
    return F.crc32(F.col("doc_id").cast("string"))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality_model.fit(docs, labels.where(_crc32_of_id() % 5 != 0))
    return (quality_model.score(docs, model)
            .select("doc_id", (_crc32_of_id() % 5 == 0).alias("held_out"), "score",
                    (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, groups and kept representatives of all embedding vectors."""
    return embedding_dedup.vector_links(read_table(spark, sf_dir, "embeddings"), LEAST_COSINE)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    with open(_tokenizer_file(PIECE_MODEL, tokenizer_dir), "rb") as file:
        return piece_encoding.encode_documents(read_table(spark, sf_dir, "documents"), file.read())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _crc32_of_id() % 4 == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.url_verdicts(read_table(spark, sf_dir, "pages"), rules)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it is in."""
    found = simhash_dedup.simhash_components(read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents"))


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document appears in a mixture with the wanted language shares."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = domain_mixing.fit_classifier(docs.withColumnRenamed("lang", "domain"), list(LANGUAGE_SHARES))
    return domain_mixing.document_rates(docs, classifier, LANGUAGE_SHARES)


def document_token_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compressed files; place, number and checksum as read back from them."""
    with open(_tokenizer_file(WORD_TOKENIZER, tokenizer_dir), encoding="utf-8") as file:
        definition = file.read()
    folder = new_output_dir(spark, "token_files")
    return token_files.token_index(
        token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, definition, END_ID))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike an edited form of it and the next document are by theirs."""
    return text_fingerprint.compare_with_edits(read_table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                                         BEST_MATCHES)


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model overlap in every document."""
    with (open(_tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), encoding="utf-8") as first,
          open(_tokenizer_file(PIECE_MODEL, tokenizer_dir), "rb") as second):
        return token_alignment.align_documents(read_table(spark, sf_dir, "documents"), first.read(), second.read())
