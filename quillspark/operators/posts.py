"""Operators over post records: per-stage tokenizer views and keyword rows.

Each stage of the keyword rule can be inspected as its own table, with
positions: words (``pos``), fragments inside a word (``frag_no``) and the
pieces of a plain fragment (``part_no``).  All are narrow transformations
(``posexplode`` of built-in array expressions), so they run in the scan's
stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions import text as tx

POST_KEYS = ("post_id", "user_id", "shard")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition an input with fewer splits than the cluster has cores.

    Tokenizing is CPU-bound, so a file read by one task would leave the
    cluster idle.  Inputs that already have enough splits are left alone,
    which means no extra shuffle at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def post_words(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """One row per white-space separated word: ``*keys, pos, word``."""
    exploded = posts.select(*keys, F.posexplode(tx.words(text)).alias("_p", "word"))
    return exploded.select(*keys, (F.col("_p") + 1).cast("int").alias("pos"), "word")


def content_words(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Words without the retweet marker and links, keeping their positions."""
    return post_words(posts, keys, text).where(tx.is_content_word(F.col("word")))


def post_links(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Words that the link filter drops: ``*keys, pos, link, scheme``."""
    w = post_words(posts, keys, text)
    return (w.where(tx.is_link(F.col("word")))
            .select(*keys, "pos", F.col("word").alias("link"),
                    tx.link_scheme(F.col("word")).alias("scheme")))


def post_fragments(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Fragments of content words: ``*keys, pos, frag_no, fragment``."""
    w = content_words(posts, keys, text)
    exploded = w.select(*keys, "pos", F.posexplode(tx.fragments(F.col("word"))).alias("_f", "fragment"))
    return exploded.select(*keys, "pos", (F.col("_f") + 1).cast("int").alias("frag_no"), "fragment")


def post_hashtags(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Hashtag keywords: ``*keys, pos, frag_no, hashtag`` (every '#' removed)."""
    f = post_fragments(posts, keys, text)
    tags = f.where(tx.is_hashtag(F.col("fragment"))).select(
        *keys, "pos", "frag_no", tx.hashtag_keyword(F.col("fragment")).alias("hashtag"))
    return tags.where(F.col("hashtag") != "")


def post_mentions(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Mentions: fragments starting with '@', without it: ``*keys, pos, frag_no, mention``."""
    f = post_fragments(posts, keys, text)
    return f.where(tx.is_mention(F.col("fragment"))).select(
        *keys, "pos", "frag_no", tx.mention_handle(F.col("fragment")).alias("mention"))


def split_compounds(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """Plain keywords: ``*keys, pos, frag_no, part_no, keyword``."""
    f = post_fragments(posts, keys, text)
    plain = f.where(~tx.is_hashtag(F.col("fragment")) & ~tx.is_mention(F.col("fragment")))
    exploded = plain.select(*keys, "pos", "frag_no",
                            F.posexplode(tx.compound_parts(F.col("fragment"))).alias("_q", "keyword"))
    return exploded.select(*keys, "pos", "frag_no", (F.col("_q") + 1).cast("int").alias("part_no"),
                           "keyword")


def hashtag_list(text: str = "text"):
    """ARRAY of the hashtag keywords of a post text, in order, repeats kept."""
    frags = F.flatten(F.transform(
        F.filter(tx.words(text), tx.is_content_word),
        lambda w: F.filter(tx.fragments(w), tx.is_hashtag)))
    return F.filter(F.transform(frags, tx.hashtag_keyword), lambda h: h != "")


def hashtag_tokens(posts: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """One row per hashtag occurrence with the ``keep`` columns, without positions."""
    return posts.select(*keep, F.explode(hashtag_list(text)).alias("hashtag"))


def mention_tokens(posts: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """One row per mention occurrence with the ``keep`` columns, without positions."""
    frags = F.flatten(F.transform(
        F.filter(tx.words(text), tx.is_content_word),
        lambda w: F.filter(tx.fragments(w), tx.is_mention)))
    return posts.select(*keep, F.explode(F.transform(frags, tx.mention_handle)).alias("mention"))


def extract_keywords(posts: DataFrame, keys: Sequence[str] = POST_KEYS, text: str = "text") -> DataFrame:
    """One row per post record: ``*keys, keywords`` ('' when the post gives none)."""
    return posts.select(*keys, tx.keyword_string(text).alias("keywords"))


def post_keyword_tokens(posts: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """One row per keyword occurrence of each post, straight from the text."""
    return posts.select(*keep, F.explode(tx.keyword_array(text)).alias("keyword"))
