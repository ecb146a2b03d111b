"""URL filtering by fixed rules and, where none fits, by the reputation of the host.

A host's share of bad pages is estimated by empirical Bayes. Its own labelled outcomes are shrunk towards the
registered domain's estimate, that towards the suffix's, and that towards the overall share. How strongly each
level holds on to the one above is read from the data: the more alike the hosts of a domain, the more.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")


class Rule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host``, with A to Z in lower case, and ``path`` of ``url``; both are empty without a ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _rule(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        chosen = F.when(fits, value(rule)).otherwise(chosen)
    return chosen


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule``, like ``example.net/en/``, and its ``verdict`` to pages with an address; null if none fits."""
    return pages.withColumns({"rule": _rule(rules, lambda r: F.lit(r.host + r.path)), "verdict": _rule(rules, lambda r: F.lit(r.verdict))})


def _named(level: str) -> Column:
    """The suffix is a host's last label, its registered domain the last two."""
    return F.col("host") if level == "host" else F.substring_index("host", ".", -1 - LEVELS.index(level))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, n, mean, deviation`` of the share of bad pages, from ``outcomes (host, bad)`` with bad 0 or 1.

    ``overall`` is the share among all pages, the same in every row.

    Hosts whose ``bad`` is null in every row have no outcomes and get the estimate of the levels above. Null
    hosts are left out.
    """
    counts = outcomes.where("host is not null").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("k"))
    counts = counts.withColumns({level: _named(level) for level in LEVELS[:-1]})
    total = counts.agg(F.sum("n"), F.sum("k")).first()
    above = overall = F.lit(((total[1] or 0) + 0.5) / ((total[0] or 0) + 1))
    estimates = counts.select(*LEVELS, "n", "k")
    for level in LEVELS:
        groups = counts.groupBy(level).agg(F.sum("n").alias("_n"), F.sum("k").alias("_k")) if level != "host" else counts.select("host", F.col("n").alias("_n"), F.col("k").alias("_k"))
        estimates = estimates.withColumn("_above", above).join(groups, level)
        hold = _hold(estimates.select(level, "_above", "_n", "_k").distinct())
        a, b = F.col("_k") + F.col("_above") * hold, F.col("_n") - F.col("_k") + (1 - F.col("_above")) * hold
        spread = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
        estimates = estimates.withColumns({"mean": a / (a + b), "deviation": spread}).drop("_above", "_n", "_k")
        above = F.col("mean")
    return estimates.select("host", "n", "mean", "deviation", overall.alias("overall"))


def _hold(groups: DataFrame) -> float:
    """Outcomes that the level above is worth, from how far the groups' counts scatter around it."""
    m, n, k = F.col("_above"), F.col("_n"), F.col("_k")
    scatter, pairs = groups.agg(F.sum((k - n * m) ** 2 - n * m * (1 - m)), F.sum(n * (n - 1) * m * (1 - m))).first()
    alike = min(max((scatter or 0) / pairs, 0.001), 0.99) if pairs else 0.5
    return (1 - alike) / alike


def judged(pages: DataFrame, rules: list[Rule], limit: float = 0.5, deviations: float = 1.64, worse: float = 2.0) -> DataFrame:
    """``pages (url, bad, ...)`` with ``host, path, rule, verdict``; the columns are replaced where they exist.

    Pages that a rule fits get its verdict. The others are blocked if their host's share of bad pages lies by
    ``deviations`` standard deviations above ``limit``, or above the share at which the odds of a bad page are
    ``worse`` times those of all pages, and else allowed. So hosts that stand out are blocked where bad pages
    are rare, too. ``bad`` is a page's labelled outcome, 0 or 1, or null where it has none. Null and malformed
    urls have an empty host, which has a reputation like any other.
    """
    ruled = with_rule(with_address(pages), rules)
    hosts = host_reputation(ruled.select("host", "bad"))
    usual = worse * F.col("overall") / (1 + (worse - 1) * F.col("overall"))
    hosts = hosts.select("host", F.when(F.col("mean") - deviations * F.col("deviation") > F.least(F.lit(limit), usual), "block").otherwise("allow").alias("_own"))
    return ruled.join(hosts, "host", "left").withColumn("verdict", F.coalesce("verdict", "_own")).drop("_own")
