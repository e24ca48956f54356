"""Reading the keyword table from a relational database over JDBC.

``read_query`` lets the database run a filter or aggregate query.
``read_id_ranges`` reads one bounded range of user ids per Spark partition:
the stored interval lines are first merged into disjoint ranges (repeated
or overlapping lines would otherwise read rows twice), and each merged range
becomes one ``predicates`` entry, so each task issues one indexed range
query.  ``lowerBound``/``upperBound`` are not used because they only shape
partitions and do not filter rows.

The merged ranges are brought to the Spark driver to build the predicates;
there is one per merged interval line, so their number is that of the
interval file, not of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.intervals import merge_ranges


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Rows of ``query`` run by the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def quote_identifier(name: str, quote: str = '"') -> str:
    return quote + name.replace(quote, quote * 2) + quote


def range_predicates(lines: DataFrame, column: str = "user_id", quote: str = '"') -> list[str]:
    """One ``lo <= column <= hi`` predicate per merged, disjoint id range of the lines."""
    col = quote_identifier(column, quote)
    merged = merge_ranges(lines).orderBy("min_id").select("min_id", "max_id").collect()
    return [f"{col} BETWEEN {int(r['min_id'])} AND {int(r['max_id'])}" for r in merged]


def read_id_ranges(spark: SparkSession, url: str, table: str, lines: DataFrame,
                   properties: dict[str, str], column: str = "user_id") -> DataFrame:
    """Rows of ``table`` whose ``column`` lies in a stored interval line, each row once."""
    predicates = range_predicates(lines, column)
    if not predicates:
        return spark.read.jdbc(url, table, properties=properties).where(F.lit(False))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
