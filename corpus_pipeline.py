"""From raw documents to encoded training text in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``.  Its result is written
as Parquet below the shared folder and read again as the next one's ``docs``,
so a lost executor costs at most the stage at hand.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quillspark.llm import domain_mixing, jobs, piece_encoding, quality_model, quality_rules, simhash_dedup
from quillspark.session import new_output_dir
from quillspark.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from all labelled documents, takes for bad."""
    model = quality_model.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.keep_good(docs, model, jobs.LEAST_QUALITY)


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and odd documents."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint."""
    return simhash_dedup.keep_one_per_group(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the languages have the wanted shares of tokens."""
    classifier = domain_mixing.fit_classifier(docs.withColumnRenamed("lang", "domain"), list(jobs.LANGUAGE_SHARES))
    return domain_mixing.mix(docs, classifier, jobs.LANGUAGE_SHARES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL), "rb") as file:
        return piece_encoding.encode_documents(docs, file.read())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("quality rules", reject_by_rules),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_languages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
