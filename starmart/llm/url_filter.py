"""URL filtering: listed rules first, then association rules mined from labelled URLs.

Frequent combinations of URL tokens are found by FP-growth over labelled URLs; those that go with
blocked URLs often and surely enough become rules. A URL is matched through an inverted index
from each rule's rarest token to the rule, so only rules with a chance of fitting are tried.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
BLOCKED = "=blocked"


@dataclass(frozen=True)
class ListedRule:
    """Blocks or allows a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


#: Words in a host name that speak for themselves: URLs with one count as blocked when rules are
#: mined, unless a listed rule says otherwise.
PLAIN_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "spam",
    "tracker", "viagra", "warez", "xxx",
)

LISTED = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A to Z in lower case) and ``path`` of ``url``; both are empty
    for a null url or one without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substr(F.col("url"), at + 3))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return pages.withColumns(
        {
            "host": F.coalesce(host, F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")),
        }
    )


def with_listed_rule(pages: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Adds ``rule``, the longest listed rule that fits ``host`` and ``path``, and ``listed``,
    its verdict; both null if none fits."""
    rule = listed = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.name).otherwise(rule)
        listed = F.when(fits, r.verdict).otherwise(listed)
    return pages.withColumns({"rule": rule, "listed": listed})


def url_tokens() -> Column:
    """The distinct words of ``host`` and parts of ``path``, each marked with where it stood.
    Parts that hold a digit name single pages and are left out."""
    labels = F.transform(F.split("host", "[.-]"), lambda x: F.concat(F.lit("host "), x))
    parts = F.filter(F.split("path", "/"), lambda x: (x != "") & ~x.rlike("[0-9]"))
    parts = F.transform(parts, lambda x: F.concat(F.lit("path "), x))
    return F.array_distinct(F.concat(labels, parts))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9, most_tokens: int = 3
) -> list[tuple[frozenset[str], str]]:
    """Token combinations that mark blocked URLs, each with its rarest token.

    ``labelled`` has ``tokens`` and ``blocked``. A rule has up to ``most_tokens`` tokens, occurs
    with ``blocked`` in at least ``min_support`` of all rows, and at least ``min_confidence`` of
    the rows with its tokens are blocked. Combinations that contain a shorter rule are left out.
    The support bounds the number of rules whatever the number of rows: URLs with k tokens
    have at most k^3 combinations each, so at most k^3 / min_support can be frequent."""
    items = F.when(F.col("blocked"), F.array_append("tokens", BLOCKED)).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(items.alias("items"))
    )
    found = (
        model.associationRules.where(F.array_contains("consequent", BLOCKED))
        .where(F.size("antecedent") <= most_tokens)
        .select("antecedent")
        .collect()
    )
    single = model.freqItemsets.where(F.size("items") == 1)
    counts = {r["items"][0]: r["freq"] for r in single.collect()}
    rules: list[tuple[frozenset[str], str]] = []
    for tokens in sorted({frozenset(r["antecedent"]) for r in found}, key=lambda t: (len(t), sorted(t))):
        if not any(known <= tokens for known, _ in rules):
            rules.append((tokens, min(tokens, key=lambda t: (counts[t], t))))
    return rules


def matches(rules: list[tuple[frozenset[str], str]], tokens: Column) -> Column:
    """Whether any rule's tokens are all among ``tokens``."""
    index: dict[str, list[frozenset[str]]] = defaultdict(list)
    for rule, rarest in rules:
        index[rarest].append(rule)

    @F.pandas_udf("boolean")
    def match(urls: pd.Series) -> pd.Series:
        return pd.Series(
            [any(r <= set(url) for t in url for r in index.get(t, ())) for url in urls], dtype=bool
        )

    return match(tokens)


def judge_urls(
    pages: DataFrame,
    listed: Sequence[ListedRule] = LISTED,
    plain_words: Sequence[str] = PLAIN_WORDS,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest listed rule that fits decides. Its verdicts label the URLs for mining; where none
    fits, a URL counts as blocked if its host holds one of ``plain_words``. The mined rules decide the
    URLs without a listed rule, whatever their label: block if one matches, which may be a word that
    keeps company with blocked URLs, else allow. Equal or null urls get equal verdicts; an empty
    table gives an empty result."""
    pages = pages.select("page_id", "url")
    parts = with_listed_rule(with_url_parts(pages), listed).withColumn("tokens", url_tokens())
    plain = F.arrays_overlap("tokens", F.array(*(F.lit(f"host {w}") for w in plain_words)).cast("array<string>"))
    labelled = parts.select("tokens", F.coalesce(F.col("listed") == BLOCK, plain).alias("blocked"))
    mined = F.when(matches(mine_rules(labelled), F.col("tokens")), BLOCK).otherwise(ALLOW)
    return parts.withColumn("mined", mined).select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined").alias("verdict")
    )
