"""URL filtering by rules and by the reputation of hosts.

A host's reputation is its share of bad pages among the labelled ones,
shrunk towards its registered domain, which is shrunk towards its suffix,
which is shrunk towards all pages. How strongly is estimated from how much
siblings differ (empirical Bayes). Hosts are blocked only when the lower
bound of that share is too high, so little evidence never blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none fits.

    A rule is (host and path, verdict), such as ``("example.org/es/", "block")``.
    It fits its host and all subdomains where the path starts with the rule's.
    """
    found = verdict = F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def shrink(groups: DataFrame, level: str, parent: str) -> DataFrame:
    """Add ``mean`` and ``strength`` of the level's beta posterior to ``groups`` (level, parent, pages, bad, prior).

    The prior has the parent's mean. Its strength, in pages, comes from the
    siblings' spread beyond what chance explains, by the method of moments.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2))
    beyond = (spread - F.sum(chance)) / F.greatest(F.sum("pages") - F.sum(F.col("pages") * F.col("pages")) / F.sum("pages"), F.lit(1.0))
    spreads = groups.agg(F.least(F.lit(1000.0), F.greatest(F.lit(2.0), F.avg(chance) / F.greatest(beyond, F.lit(1e-9)) - 1)).alias("k"))
    total = F.col("pages") + F.col("k")
    shrunk = groups.withColumn("k", spreads.scalar())
    return shrunk.select(level, parent, ((F.col("bad") + F.col("k") * F.col("prior")) / total).alias("mean"), total.alias("strength"))


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Posterior share of bad pages per host, from (host, bad), one row per labelled page.

    ``bad`` is boolean; rows with null are not labelled. ``lower`` lies
    ``deviations`` standard deviations of the posterior below the mean.
    Pages are summed per host before anything is shuffled.
    Returns (host, bad_share, lower).
    """
    hosts = outcomes.where(F.col("bad").isNotNull() & (F.col("host") != "")).groupBy("host").agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("int")).alias("bad"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("pages") + 1)).alias("prior"))
    level = shrink(suffixes.withColumns({"all": F.lit(""), "prior": overall.scalar()}), "suffix", "all")
    level = shrink(domains.join(level.select("suffix", F.col("mean").alias("prior")), "suffix"), "domain", "suffix")
    level = shrink(hosts.join(level.select("domain", F.col("mean").alias("prior")), "domain"), "host", "domain")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return level.select("host", F.col("mean").alias("bad_share"), F.greatest(F.lit(0.0), F.col("mean") - deviations * deviation).alias("lower"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], most_bad: float = 0.5, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to every page.

    A fitting rule decides; otherwise a page is blocked if its host's share
    of bad pages is surely above ``most_bad``. ``outcomes`` (url, bad) are
    labelled pages. Hosts without labelled pages, and pages without a host,
    are allowed. Repeated pages are judged alike.
    """
    host, path = host_and_path(F.col(url))
    rated = outcomes.select(host_and_path(F.col("url"))[0].alias("host"), "bad")
    reputation = host_reputation(rated).withColumnRenamed("host", "rated_host")
    parts = pages.drop("host", "path", "rule", "verdict", "bad_share").withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    judged = parts.join(reputation, F.col("host") == F.col("rated_host"), "left")
    by_host = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_host)}).drop("rated_host", "lower")
