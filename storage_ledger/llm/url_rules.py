"""Judge URLs by host and path rules, looked up by their rarest token.

Each rule becomes a regular expression and is filed under the one of its literal
tokens that the fewest URLs hold. A URL's tokens fetch the rules to try, so the
work follows the rules that could match, not the length of the list. A rule without
a token is tried on every URL. All of it is DataFrame expressions and joins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains and a path prefix.

    ``text`` is the host followed by the path, which starts with its slash.
    """

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        """A regular expression for a URL's host and path."""
        host, slash, path = self.text.partition("/")
        literal = re.sub(r"([^A-Za-z0-9_/])", r"\\\1", host + slash + path)
        return r"^(?:[^/]*\.)?" + literal + ("" if slash else "(?:/|$)")

    @property
    def tokens(self) -> list[str]:
        """Tokens that every matching URL holds; one cut off by the end may go on."""
        closed = self.text if "/" in self.text else self.text + "/"
        return re.findall(_TOKEN + "(?=[^A-Za-z0-9])", closed)


def url_host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict.

    Returns page_id, host, path, rule and verdict, one row for each page. Where no
    rule fits, rule is null and the verdict is ``default``; that holds for null
    URLs and those without ``://`` too. Of equally long rules the last in
    alphabetical order wins. Other columns are ignored.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    plain = parts.select("page_id", "host", "path")
    if not rules:
        return plain.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    listed = F.array(
        *[
            F.struct(
                F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"),
                F.lit(rule.pattern).alias("pattern"),
                F.array(*map(F.lit, rule.tokens or [""])).alias("tokens"),
            )
            for rule in rules
        ]
    )
    table = pages.sparkSession.range(1).select(F.inline(listed))
    filed = table.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_TOKEN})")))
    if not all(rule.tokens for rule in rules):
        tokens = F.array_append(tokens, "")
    keys = parts.select("page_id", "host", "path", F.explode(tokens).alias("token"))
    counts = (
        keys.join(filed.select("token").distinct(), "token", "left_semi")
        .groupBy("token").agg(F.count("*").alias("urls"))
    )
    index = (
        filed.join(counts, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    fitting = keys.join(index, "token").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    # By page too: pages without a URL are alike in host and path.
    page = ["page_id", "host", "path"]
    best = fitting.groupBy(*page).agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    )
    return plain.join(best, page, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
