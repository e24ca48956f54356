"""Parsing raw CSV post records held one per row.

Shards that are not yet parsed arrive as rows ``file_name, line_no, record``
where ``record`` is one CSV record ``post_id,user_id,text``.  The record is
parsed with the common CSV rules:

* fields are separated by commas;
* a field that opens with ``"`` runs to its closing quote; ``""`` inside it
  stands for one quote; commas, CR and LF inside it are data;
* characters after the closing quote up to the next comma are appended, and
  a quote inside an unquoted field is literal; backslash is ordinary.

A record is accepted when every quote it opens is closed, it has at least
three fields (extra fields are ignored) and field 1 is an optional ``-``
followed by decimal digits that fits a 64-bit integer.  Empty fields become
NULL.  Everything is done with built-in expressions on each row, so parsing
is a narrow stage at any size and a long text cannot overflow the regex
engine: the field pattern uses possessive runs, so it never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field with its leading comma: a quoted field with an optional
# unquoted tail, or an unquoted field, or nothing.  The record is searched
# with a comma put in front, so no match is ever empty (an empty match would
# make the search skip the next character).
FIELD = r',(?:"(?:[^"]++|"")*+"(?:[^,"][^,]*+)?|[^",][^,]*+)?'
_QUOTED = r'\A"((?:[^"]++|"")*+)"([\s\S]*)\z'
USER_ID = r"\A-?[0-9]+\z"
SHARD_OF_FILE = r"tweet_text_([0-9]+)"

# Reasons given to rejected records.
UNTERMINATED = "unterminated quote"
TOO_FEW_FIELDS = "fewer than 3 fields"
BAD_USER_ID = "user id is not a 64-bit integer"


def record_fields(record: Column) -> Column:
    """ARRAY of raw field matches, each with its leading comma (not yet decoded)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 0)


def is_complete(record: Column, fields: Column) -> Column:
    """True when the field matches cover the whole record (no quote left open)."""
    covered = F.aggregate(fields, F.lit(0), lambda acc, f: acc + F.length(f))
    return covered == F.length(record) + 1


def field_value(fields: Column, i: int) -> Column:
    """Decoded value of field ``i`` (0-based); empty gives NULL."""
    raw = F.substring(F.try_element_at(fields, F.lit(i + 1)), 2, 1 << 30)
    quoted = F.concat(F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(raw, _QUOTED, 2))
    value = F.when(raw.startswith('"'), quoted).otherwise(raw)
    return F.when(value != "", value)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parsed view of raw records: keys, fields and ``reason`` (NULL when accepted)."""
    fields = record_fields(F.col("record"))
    staged = lines.select("file_name", "line_no", "record", fields.alias("_f"))
    uid = field_value(F.col("_f"), 1)
    uid_ok = F.coalesce(uid.rlike(USER_ID), F.lit(False)) & uid.try_cast("bigint").isNotNull()
    reason = (F.when(~is_complete(F.col("record"), F.col("_f")), F.lit(UNTERMINATED))
              .when(F.size("_f") < 3, F.lit(TOO_FEW_FIELDS))
              .when(~uid_ok, F.lit(BAD_USER_ID)))
    return staged.select(
        "file_name", "line_no", "record",
        F.regexp_extract("file_name", SHARD_OF_FILE, 1).try_cast("int").alias("shard"),
        field_value(F.col("_f"), 0).alias("post_id"),
        uid.try_cast("bigint").alias("user_id"),
        field_value(F.col("_f"), 2).alias("text"),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted records: file_name, line_no, shard, post_id, user_id, text."""
    return (parsed.where(F.col("reason").isNull())
            .select("file_name", "line_no", "shard", "post_id", "user_id", "text"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected records with the raw record and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "record", "reason")
