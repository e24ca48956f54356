"""Column functions for turning post text into keywords.

The keyword rule, applied in this order:

1. split the text into words at runs of white space (the characters
   Python's ``str.split()`` splits on);
2. drop words equal to ``RT`` and words starting with a link prefix;
3. split each remaining word into fragments at runs of characters other
   than ASCII letters, digits, ``@``, ``#``, ``_``, ``/``, apostrophe and
   backtick;
4. a fragment starting with ``#`` is a hashtag and yields itself with every
   ``#`` removed; any other fragment starting with ``@`` is a mention and is
   dropped; the rest are split at runs of ``_`` and ``/``;
5. empty pieces are dropped.

Nothing is re-tested after a split, so ``#@x`` gives ``@x`` and ``x/#z``
gives ``x`` and ``#z``.

Two equivalent forms are provided.  ``keyword_array`` works on the whole
string with five regex passes per post and is the one the pipelines use.
The step functions (``words``, ``is_content_word``, ``fragments`` ...) expose
each stage with positions for the per-stage reports.  All of them are
built-in Spark expressions, so they stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHAR = (
    r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WHITESPACE = WHITESPACE_CHAR + "+"

# Link prefixes, tested case-sensitively at the start of a word.
LINK = r"^(https?:|ftp:|mailto:|www\.)"

# Runs of characters that separate fragments inside a word: everything but
# ASCII letters, digits, @ # _ / apostrophe and backtick.
PUNCTUATION = r"[^a-zA-Z0-9@#_/\x27\x60]+"

# Runs that split plain fragments into keywords.
COMPOUND = r"[_/]+"

RETWEET_MARKER = "RT"

# Whole-string form.  After white space is normalised to single spaces, a
# word boundary is "start of string or a space".
_DROP_WORDS = r"(?<![^ ])(?:RT(?![^ ])|(?:https?:|ftp:|mailto:|www\.)[^ ]*)"
_DROP_MENTIONS = r"(?<![^ ])@[^ ]*"
_PIECES = r" #[^ ]*|[^ _/]+"


def keyword_array(text: Column | str) -> Column:
    """ARRAY<STRING> of keywords of a post text; NULL text gives an empty array."""
    t = F.coalesce(_col(text), F.lit(""))
    t = F.regexp_replace(t, WHITESPACE, " ")
    t = F.regexp_replace(t, _DROP_WORDS, "")
    t = F.regexp_replace(t, PUNCTUATION, " ")
    t = F.regexp_replace(t, _DROP_MENTIONS, "")
    pieces = F.regexp_extract_all(F.concat(F.lit(" "), t), F.lit(_PIECES), 0)
    pieces = F.transform(
        pieces,
        lambda p: F.when(p.startswith(" "), F.translate(p, " #", "")).otherwise(p),
    )
    return F.filter(pieces, lambda p: p != "")


def keyword_string(text: Column | str) -> Column:
    """Keywords joined with single spaces, '' when the post gives none."""
    return F.array_join(keyword_array(text), " ")


# ---------------------------------------------------------------- step form


def words(text: Column | str) -> Column:
    """Non-empty white-space separated words of a text (NULL gives [])."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE, -1)
    return F.filter(parts, lambda w: w != "")


def is_link(word: Column) -> Column:
    return word.rlike(LINK)


def link_scheme(word: Column) -> Column:
    """'http', 'https', 'ftp', 'mailto' or 'www' for a link word."""
    return F.regexp_extract(word, r"^(https?|ftp|mailto|www)[:.]", 1)


def is_content_word(word: Column) -> Column:
    """True for words that are neither the retweet marker nor a link."""
    return (word != F.lit(RETWEET_MARKER)) & ~is_link(word)


def fragments(word: Column) -> Column:
    """Non-empty fragments of a word split at punctuation."""
    return F.filter(F.split(word, PUNCTUATION, -1), lambda f: f != "")


def is_hashtag(fragment: Column) -> Column:
    return fragment.startswith("#")


def is_mention(fragment: Column) -> Column:
    return fragment.startswith("@")


def hashtag_keyword(fragment: Column) -> Column:
    """A hashtag fragment with every '#' removed."""
    return F.translate(fragment, "#", "")


def mention_handle(fragment: Column) -> Column:
    """A mention fragment without its leading '@'."""
    return F.substring(fragment, 2, 1 << 30)


def compound_parts(fragment: Column) -> Column:
    """Non-empty pieces of a plain fragment split at runs of '_' and '/'."""
    return F.filter(F.split(fragment, COMPOUND, -1), lambda p: p != "")


def starts_with_retweet_marker(text: Column | str) -> Column:
    """True when the first white-space separated word is exactly 'RT'."""
    pattern = "^" + WHITESPACE_CHAR + "*RT(" + WHITESPACE_CHAR + "|$)"
    return F.coalesce(_col(text), F.lit("")).rlike(pattern)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
