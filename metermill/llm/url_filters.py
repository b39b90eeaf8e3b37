"""Verdicts on URLs by a list of host and path rules.

A rule names a host and a path. It fits the URLs of that host and its subdomains
whose path starts with the rule's. Of several that fit, the longest decides.

Every distinct place (host and path) is expanded into the host suffixes and
path prefixes that a rule could name: only those with as many labels and as
long a path as some rule has. These expressions meet the rules in an
equi-join on the first 32 bits of their SHA-256 digest, the full digests confirm
a match, and the best rule of each place is joined back to the URLs.
The work grows with the places and the different shapes of rules, not with
the number of rules. A URL on most rows is judged once, and a rule that fits
most places is joined with rows that adaptive execution can split.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares first.
SHORT_DIGITS = 8


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z); then up to ``?``, ``#`` or the end.

    Both are empty for a null and for a text without ``://``.
    """
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _prepared(rules: DataFrame) -> DataFrame:
    """Rules with their digest and shape; those without a host or an action are left out."""
    named = rules.select(_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "action")
    return named.where("rule_host <> '' AND action IS NOT NULL").select(
        "action",
        F.concat("rule_host", "rule_path").alias("rule"),
        F.length("rule_host").alias("host_length"),
        F.size(F.split("rule_host", r"\.")).alias("labels"),
        F.length("rule_path").alias("path_length"),
    ).withColumn("digest", F.sha2("rule", 256))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has the columns host, path and action. rule is the host and path of
    the longest fitting rule and verdict its action. If none fits, rule is null and
    verdict ``default``. Of equally long rules that with the longer host decides, then
    the action that comes last by name, so that ``block`` outdoes ``allow``.
    A URL that is null or has no ``://`` has an empty host and path, which no rule fits.
    Rows that repeat are judged each.
    """
    rules = _prepared(rules)
    shapes = [F.struct(F.lit(labels).alias("labels"), F.lit(path).alias("path")) for labels, path in rules.select("labels", "path_length").distinct().collect()]
    host, path = host_and_path("url")
    urls = pages.select("page_id", F.col("url").cast("string")).select("page_id", host.alias("host"), path.alias("path"))
    places = urls.where("host <> ''").select("host", "path").distinct()
    expressions = F.expr(
        r"""transform(
            filter(shapes, s -> s.labels <= size(split(host, '\\.')) AND s.path <= length(path)),
            s -> concat(substring_index(host, '.', -s.labels), left(path, s.path)))"""
    )
    candidates = (
        places.withColumn("shapes", F.array(*shapes).cast("array<struct<labels:int,path:int>>"))
        .select("host", "path", F.explode(expressions).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("full"))
    )
    same = F.left("full", F.lit(SHORT_DIGITS)) == F.left("digest", F.lit(SHORT_DIGITS))
    fitting = candidates.join(rules, same & (F.col("full") == F.col("digest")))
    order = F.struct(F.length("rule"), "host_length", "action")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action"), order).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict")
    )
