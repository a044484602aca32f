"""URL filter: pattern rules found through their rarest literal token.

A URL is cut into tokens (runs of letters and digits). Each rule is filed under
the one of its own literal tokens that occurs in the fewest URLs, so a URL fetches
only the rules filed under its tokens, and only those run their regular
expression. Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A rule on ``host`` + everything after it.

    ``tokens`` are lower-case words that every matching URL holds as whole tokens;
    with none, every URL tries the rule. ``is_prefix`` marks host and path rules,
    which win over pattern rules; among rules of one kind the longest name wins.
    """

    name: str
    regex: str
    tokens: tuple[str, ...]
    verdict: str
    is_prefix: bool = False


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Rule for a host, its subdomains and all paths that start with ``path``."""
    text = host + path
    tokens = re.findall(r"[a-z0-9]+", text.lower())
    if tokens and re.search(r"[A-Za-z0-9]$", text):
        tokens.pop()  # the URL's own token may go on
    return UrlRule(text, r"^(?:[^/?#]*\.)?" + re.escape(text), tuple(tokens), verdict, True)


#: Addresses that hold no article of their own: campaign copies, sessions, forms, downloads.
PAGE_PATTERNS = (
    UrlRule("campaign copy", r"[?&]utm_source=", ("utm", "source"), "block"),
    UrlRule("session copy", r"(?i)[?&;](?:phpsessid|jsessionid)=", (), "block"),
    UrlRule("login form", r"(?i)/(?:user/)?login(?:[/?#]|$)", ("login",), "block"),
    UrlRule("shopping cart", r"(?i)/cart(?:[/?#]|$)", ("cart",), "block"),
    UrlRule("archive download", r"(?i)\.(?:zip|exe|iso)(?:[?#]|$)", (), "block"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*([^?#]*)", 1)


def _rule_table(spark, rules: Sequence[UrlRule]) -> DataFrame:
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.regex).alias("regex"), F.lit(r.verdict).alias("verdict"),
                     F.lit(r.is_prefix).alias("is_prefix"),
                     F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("literals")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every row.

    ``rule`` names the longest matching host and path rule, ``pattern`` the longest
    matching pattern rule; the verdict is the first one's, else the second one's,
    else ``default``. Every row comes back once, repeated rows included. A URL that
    is null or has no ``://`` has an empty host and path, matches nothing and gets
    ``default``. Columns of those five names in the input are replaced.
    """
    pages = pages.drop(*({"host", "path", "rule", "pattern", "verdict"} - {url}))
    out = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not rules:
        return out.withColumns({"rule": F.lit(None).cast("string"), "pattern": F.lit(None).cast("string"),
                                "verdict": F.lit(default)})
    rest = _after_scheme(F.col("judged"))
    urls = pages.select(F.col(url).alias("judged")).where("judged is not null").distinct().select(
        "judged", F.concat(url_host(F.col("judged")), F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)", 1)).alias("subject"))
    words = F.split(F.lower("subject"), "[^a-z0-9]+")
    tokens = urls.select("judged", "subject", F.explode(F.array_distinct(F.concat(words, F.array(F.lit(""))))).alias("token"))

    table = _rule_table(pages.sparkSession, rules)
    literals = table.select("rule", F.explode("literals").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = (literals.join(seen, "token", "left").groupBy("rule")
              .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    index = table.drop("literals").join(rarest, "rule", "left").fillna("", "token")

    best = lambda kind, value: F.max_by(F.when(kind, F.col(value)), F.when(kind, F.struct(F.length("rule"), "rule")))
    site, pattern = F.col("is_prefix"), ~F.col("is_prefix")
    found = (tokens.join(index, "token").where("subject rlike regex").groupBy("judged")
             .agg(best(site, "rule").alias("rule"), best(pattern, "rule").alias("pattern"),
                  best(site, "verdict").alias("of_rule"), best(pattern, "verdict").alias("of_pattern")))
    return (out.join(found, out[url] == found.judged, "left")
            .withColumn("verdict", F.coalesce("of_rule", "of_pattern", F.lit(default)))
            .drop("judged", "of_rule", "of_pattern"))
