"""URL filtering against large rule lists by hashed host and path expressions.

A URL is expanded into every (host suffix, path prefix) expression a rule could
be written as. Expressions and rules meet in an equi-join on the first bytes of
their digests, and the full digests confirm the match, so the cost follows the
number of URLs and rules, never their product, and the join key stays four
bytes wide however long the rules are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import look_up

# Hex digits of the digest that the join compares before the full digest.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # Hosts hold no slash and paths begin with one, so the joined text is unambiguous.
    return F.sha2(F.concat(host, path), 256)


def _suffixes(host: Column, longest: int) -> Column:
    """The host and its parent domains, those no longer than the longest rule host."""
    tail = F.substring(host, -longest - 1, longest + 1)
    labels = F.split(tail, r"\.", -1)
    whole = F.length(host) <= longest
    ends = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    return F.when(whole, ends).otherwise(F.slice(ends, 2, F.size(ends)))


def _prefixes(path: Column, longest: int) -> Column:
    """The path's folders, each ending in a slash, and the path itself, within the longest rule path."""
    head = F.substring(path, 1, longest)
    parts = F.split(head, "/", -1)
    folders = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    folders = F.when(F.size(parts) > 1, folders).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.when(F.length(path) <= longest, F.array_append(folders, path)).otherwise(folders))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Give every URL the verdict of the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains. A rule path ending in ``/`` covers everything below that
    folder; any other rule path must equal the URL's path. The longest rule (host
    plus path) wins, on equal length the first in text order, and of repeated
    rules the smallest verdict in text order.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule``
    (host and path without its first slash; null if none fits) and ``verdict``
    (``default`` if none fits). A null URL or one without ``://`` has an empty
    host and path and fits no rule.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    longest = rules.agg(F.max(F.length("host")), F.max(F.length("path"))).first()
    wide_host, wide_path = longest[0] or 0, longest[1] or 0
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))

    # Repeated URLs are judged once; a very common host then has one row per distinct path.
    seen = parts.where("host <> ''").select("host", "path").distinct()
    expressions = seen.select(
        "host", "path", F.explode(_suffixes(F.col("host"), wide_host)).alias("h"), _prefixes(F.col("path"), wide_path).alias("ps")
    ).select("host", "path", "h", F.explode("ps").alias("p"))
    digest = _digest(F.col("h"), F.col("p"))
    expressions = expressions.select("host", "path", digest.alias("digest")).select(
        "*", F.substring("digest", 1, PREFIX_DIGITS).alias("short")
    )
    hashed = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.concat("host", F.lit("/"), F.expr("substring(path, 2)")).alias("rule"),
        "verdict",
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    fits = expressions.join(hashed, "short").where("digest = rule_digest")
    order = F.struct((-F.length("rule")).alias("length"), F.col("rule"), F.col("verdict"))
    best = fits.groupBy("host", "path").agg(F.min(order).alias("best"))
    return look_up(parts, best, ["host", "path"], id_col).select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
