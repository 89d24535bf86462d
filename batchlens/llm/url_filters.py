"""Allow or block URLs by many pattern rules.

A URL can only match a rule whose literal tokens it holds. Rules are indexed
by the one of their tokens that is rarest among the URLs, so a URL meets the
few rules that its own tokens fetch, and only those run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.line_dedup import LOWER, UPPER
from batchlens.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched anywhere in the host (lower case) and path. Every
    match must hold all ``tokens``, whole runs of a-z and 0-9 in lower case.
    Of the rules that match a URL, the highest ``rank`` decides, then ``name``."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()
    rank: int = 0


def tokens_of(text: str) -> tuple[str, ...]:
    return tuple(sorted(set(re.findall("[a-z0-9]+", text.lower()))))


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, below a path. Longer rules
    win over shorter ones, and over all rules for words."""
    site = host + path
    # the last token of a path may go on in the URL, so only whole parts count
    whole = host + path[:path.rfind("/") + 1]
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(site)}", tokens_of(whole), 1 + len(site))


def word_rule(word: str) -> UrlRule:
    """Blocks hosts that have a word among the parts of their name."""
    return UrlRule(f"word:{word}", "block", rf"^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", tokens_of(word))


#: Words in host names of sites that hold nothing to learn from.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "escort", "gambling", "pills", "poker", "porn",
            "sex", "spam", "track", "tracker", "viagra", "xxx")


#: Rules that are sent to every task at most, about 100 MB.
MOST_RULES = 1_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for a null URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``; without a
    matching rule, ``rule`` is null and ``verdict`` the default.

    Each distinct host and path is judged once, however many rows have it.
    A null URL, or one without ``://``, has an empty host and path and
    matches like any other. Null ids and repeated rows are kept. Every task
    gets all rules; more than MOST_RULES are refused with a ValueError.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task (at most {MOST_RULES})")
    split = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    sites = materialize(split.groupBy("host", "path").agg(F.lit(1).alias("one")).drop("one"), "sites")
    parts = F.array_distinct(F.regexp_extract_all(
        F.translate(F.concat("host", "path"), UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0)))
    if not all(r.tokens for r in rules):
        parts = F.concat(F.array(F.lit("")), parts)  # the empty token fetches rules that have none
    tokens = sites.select("host", "path", F.explode(parts).alias("token"))
    listed = pages.sparkSession.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules],
        "rule string, verdict string, pattern string, tokens array<string>, rank int")
    asked = listed.select("rule", F.explode_outer("tokens").alias("token")).fillna("", ["token"])
    # tokens that no rule asks for are dropped where they are read
    seen = tokens.join(F.broadcast(asked.select("token").distinct()), "token", "left_semi").groupBy("token").count()
    rarest = asked.join(seen, "token", "left").fillna(0, ["count"]).groupBy("rule").agg(
        F.min(F.struct("count", "token"))["token"].alias("token"))
    indexed = listed.drop("tokens").join(rarest, "rule")
    matched = tokens.join(F.broadcast(indexed), "token").where(
        F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = matched.groupBy("host", "path").agg(
        F.max(F.struct("rank", "rule", "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return split.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
