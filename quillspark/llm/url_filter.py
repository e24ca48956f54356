"""Allow or block pages by rules on their URLs.

A rule has a host and a path; it fits URLs of that host and its subdomains
whose path starts with the rule's.  Each distinct URL is expanded into the
expressions that could be a rule: every suffix of its host with every prefix
of its path that is as long as some rule's.  Expressions and rules meet in an
equality join on four bytes of their SHA-256 digests, the whole digest confirms
a match, and the longest rule wins.  All of it is plain DataFrame work, and its
cost for a URL does not depend on the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of a digest that expressions and rules are joined on.
KEY_DIGITS = 8

#: The same verdicts in DuckDB SQL, over views ``pages`` and ``rules`` (host, path, verdict).
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT page_id, p.host, p.path, max_by(r.host || r.path, (length(r.host || r.path), r.verdict)) AS rule,
       coalesce(max_by(r.verdict, (length(r.host || r.path), r.verdict)), 'allow') AS verdict
FROM (SELECT *, row_number() OVER () AS row_no FROM parts) p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY row_no, page_id, p.host, p.path
"""


def host_and_path(url) -> tuple:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url; other columns are ignored).

    ``rules`` has host, path (with its leading slash) and verdict, ``allow`` or
    ``block``.  ``rule`` is the winning rule's host and path, null if none
    fits; the verdict is then ``allow``.  Of two equally long rules, block wins.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    rule = F.concat("host", "path")
    listed = (rules.select(rule.alias("rule"), "verdict", F.length("path").alias("path_length"))
              .groupBy("rule").agg(F.max("verdict").alias("verdict"), F.max("path_length").alias("path_length"))
              .withColumn("rule_digest", F.sha2("rule", 256)))
    # As many numbers as rules' paths have different lengths, at most the length of the longest.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)))
    if not lengths:
        prefixes = F.array().cast("array<string>")
    expressions = (urls.select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("url", "suffix", F.explode("prefixes").alias("prefix"))
                   .select("url", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")))
    matches = (expressions.withColumn("key", F.substring("digest", 1, KEY_DIGITS))
               .join(listed.withColumn("key", F.substring("rule_digest", 1, KEY_DIGITS)), "key")
               .where(F.col("digest") == F.col("rule_digest")))
    best = matches.groupBy(F.col("url").alias("_url")).agg(
        F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
    return (pages.select("page_id", "url").join(best, F.col("url") == F.col("_url"), "left")
            .select("page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
