"""The id-range predicates of the JDBC reader select exactly the rows of
users inside the stored interval lines, each row once.  The predicates are
plain SQL, so they are checked on the Parquet table; no database runs here."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from quillspark.operators.ranges import range_matches
from quillspark.sources import jdbc, tables


def test_predicates_select_rows_in_stored_lines_once(spark, sf01):
    rows = tables.users_keywords(spark, sf01)
    lines = tables.id_ranges(spark, sf01)
    # Spark SQL quotes identifiers with backticks; databases use double quotes.
    preds = jdbc.range_predicates(lines, quote="`")
    parts = [rows.where(F.expr(p)) for p in preds]
    got = sorted(reduce(lambda a, b: a.unionByName(b), parts).select("load_seq").collect())
    want = sorted(range_matches(rows, lines.where("min_id IS NOT NULL"), "user_id", how="left_semi")
                  .select("load_seq").collect())
    assert got == want


def test_predicates_of_made_up_lines(spark):
    lines = spark.createDataFrame([(1, 5, 9), (2, 5, 9), (3, None, None), (4, 8, 12), (5, 20, 20)],
                                  "line_no long, min_id long, max_id long")
    assert jdbc.range_predicates(lines) == ['"user_id" BETWEEN 5 AND 12', '"user_id" BETWEEN 20 AND 20']
