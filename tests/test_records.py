"""Parsing raw CSV records against Python's csv module, and the quarantine."""

from __future__ import annotations

import csv
import io
import random
import re

from pyspark.sql import functions as F

from quillspark.plans import raw_records as rr
from quillspark.sources import records


def split_fields(record: str):
    """Fields of a record, character by character, or None if a quote stays open.

    The usual CSV states, except that line breaks are data everywhere.
    """
    fields, cur, state = [], [], "start"
    for c in record:
        if state == "start":
            if c == '"':
                state = "quoted"
            elif c == ",":
                fields.append("")
            else:
                cur.append(c)
                state = "plain"
        elif state == "plain":
            if c == ",":
                fields.append("".join(cur))
                cur, state = [], "start"
            else:
                cur.append(c)
        elif state == "quoted":
            if c == '"':
                state = "quote_in_quoted"
            else:
                cur.append(c)
        else:
            if c == '"':
                cur.append('"')
                state = "quoted"
            elif c == ",":
                fields.append("".join(cur))
                cur, state = [], "start"
            else:
                cur.append(c)
                state = "plain"
    if state == "quoted":
        return None
    fields.append("".join(cur))
    return fields


def python_parse(record: str):
    """(post_id, user_id, text) of an accepted record, or None."""
    f = split_fields(record)
    if f is None or len(f) < 3:
        return None
    if not re.fullmatch(r"-?[0-9]+", f[1]) or not -2**63 <= int(f[1]) < 2**63:
        return None
    return (f[0] or None, int(f[1]), f[2] or None)


def test_state_machine_agrees_with_csv_module_without_line_breaks():
    for r in RECORDS:
        if "\n" in r or "\r" in r or not r:
            continue
        try:
            want = next(csv.reader([r], strict=True))
        except csv.Error:
            continue
        assert split_fields(r) == want, r


# Made-up records covering quoting, line breaks, extra and missing fields
# and ids that do not parse.
RECORDS = [
    '1,7,"a, ""b""\nc"',
    "2,8,x\\y,extra",
    "3,9,",
    "4,9",
    "5,zz,t",
    ",10,empty post id",
    "id,user_id,text",
    '6,11,"open quote',
    '7,12,"closed"tail,more',
    '8,-13,a"b"c',
    "9, 14,space in id",
    "10,1.5e9,float id",
    "11,99999999999999999999,too big",
    "12,-9223372036854775808,smallest",
    '13,15,"line\r\nbreak"',
    '"14",16,quoted id',
    "",
    ",,,",
    '15,17,""',
    '16,18,"a""',
    '17,19,"a"""',
]


def test_made_up_records_match_python_csv(spark):
    lines = spark.createDataFrame([("tweet_text_25/chunk-0.csv", i + 1, r) for i, r in enumerate(RECORDS)],
                                  "file_name string, line_no bigint, record string")
    got = {r["line_no"]: (r["post_id"], r["user_id"], r["text"])
           for r in records.accepted(records.parse_records(lines)).collect()}
    want = {i + 1: python_parse(r) for i, r in enumerate(RECORDS) if python_parse(r) is not None}
    assert got == want


def test_random_records_match_python_csv(spark):
    rnd = random.Random(3)
    parts = ["a", ",", '"', '""', "\n", "\r\n", "1", "-", " ", "\\", "x y", "#t"]
    recs = []
    for _ in range(3000):
        body = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 8)))
        uid = rnd.choice(["42", "-7", "", "x", '"5"', "1 2"])
        recs.append(rnd.choice(["9", "", '"9"']) + "," + uid + "," + body)
    lines = spark.createDataFrame([("f", i, r) for i, r in enumerate(recs)],
                                  "file_name string, line_no bigint, record string")
    got = {r["line_no"]: (r["post_id"], r["user_id"], r["text"])
           for r in records.accepted(records.parse_records(lines)).collect()}
    want = {i: python_parse(r) for i, r in enumerate(recs) if python_parse(r) is not None}
    assert got == want


def test_quarantine_holds_every_rejected_record(spark, sf01, scratch):
    good = rr.ingest_post_records(spark, sf01, out=scratch)
    bad = spark.read.parquet(f"{scratch}/parsed").where(F.col("status") == rr.QUARANTINE)
    total = spark.read.parquet(f"{sf01}/tweet_lines.parquet").count()
    assert good.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull() | F.col("record").isNull()).count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {records.UNTERMINATED, records.TOO_FEW_FIELDS, records.BAD_USER_ID}


def test_raw_shard_keywords_writes_one_output_per_shard(spark, sf01, scratch):
    rows = rr.raw_shard_keywords(spark, sf01, out=scratch)
    shards = {r[0] for r in rows.select("shard").distinct().collect()}
    back = spark.read.schema("user_id bigint, keywords string").csv(f"{scratch}/keyword_files")
    assert {r[0] for r in back.select("shard").distinct().collect()} == shards
    assert back.count() == rows.count()
