"""Rendering profiles as text: ``[('a', 2), ("don't", 1)]``.

Each pair is ``(`` + quoted keyword + ``, `` + count + ``)``.  A keyword is
quoted with single quotes, or with double quotes when it holds a single
quote and no double quote.  Inside, a backslash and the enclosing quote get
a backslash, tab, newline and carriage return are written ``\\t``, ``\\n``,
``\\r``, and other non-printable characters (Unicode separators and
"other" categories, except the ASCII space) as ``\\x``, ``\\u`` or ``\\U``
escapes with 2, 4 or 8 lower-case hex digits.

Everything is a Spark expression; the per-character pass runs on code
points (Java regex ``.`` keeps surrogate pairs together).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.isprintable() rejects: categories C* and Z*,
# except the ASCII space.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"


def _hex_escape(c: Column) -> Column:
    cp = F.ascii(c)
    h = F.lower(F.hex(cp))
    return (F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(h, 2, "0")))
            .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(h, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(h, 8, "0"))))


def quoted_keyword(keyword: Column) -> Column:
    """A keyword as a quoted, escaped string literal."""
    use_double = keyword.contains("'") & ~keyword.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    chars = F.regexp_extract_all(keyword, F.lit("(?s)."), 0)

    def esc(c: Column) -> Column:
        return (F.when(c == "\\", F.lit("\\\\"))
                .when((c == "'") & ~use_double, F.lit("\\'"))
                .when(c == "\t", F.lit("\\t"))
                .when(c == "\n", F.lit("\\n"))
                .when(c == "\r", F.lit("\\r"))
                .when(c.rlike(NON_PRINTABLE), _hex_escape(c))
                .otherwise(c))

    return F.concat(quote, F.array_join(F.transform(chars, esc), ""), quote)


def rendered_pair(keyword: Column, cnt: Column) -> Column:
    return F.concat(F.lit("("), quoted_keyword(keyword), F.lit(", "), cnt.cast("string"), F.lit(")"))


def render_profiles(profiles: DataFrame) -> DataFrame:
    """``user_id, profile`` from profile rows ``user_id, keyword, cnt, rnk``.

    Each user contributes at most k rows, so the per-user list is small.
    """
    pairs = profiles.select("user_id", "rnk", rendered_pair(F.col("keyword"), F.col("cnt")).alias("p"))
    grouped = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rnk", "p"))).alias("ps"))
    text = F.concat(F.lit("["), F.array_join(F.transform("ps", lambda e: e["p"]), ", "), F.lit("]"))
    return grouped.select("user_id", text.alias("profile"))
