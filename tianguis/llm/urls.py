"""Filter urls by host rules and, where no rule fits, by the reputation of the host.

Known outcomes of pages (good or bad) are counted per host.  A host with few of them borrows from
its registered domain (one label and its suffix), which borrows from the suffix, and that from all
pages: each level's share of bad pages is the prior mean of the level below, in a beta-binomial
model whose prior strength is estimated from how much hosts differ.  A suffix is the last label, or
the last two where a country keeps labels such as ``co`` under its own.  A host is blocked when even
the lower bound of its posterior share of bad pages is well above the usual share, so hosts that
nothing is known about stay allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.llm.tables import small
from tianguis.session import stored

# Host, path and verdict.  A rule holds for its host and all subdomains; the longest one wins.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Labels that some countries keep between their own and the registered domain, as in example.co.uk.
SHARED_LABELS = ["ac", "co", "com", "edu", "gob", "gov", "net", "org"]
ODDS = 2.0  # odds of a bad page, as a multiple of the usual odds, from which a host is blocked
DEVIATIONS = 1.645  # the bound lies so many standard deviations below the mean


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or for a url without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[
        F.when(((host == at) | host.endswith("." + at)) & path.startswith(under),
               F.struct(F.lit(at + under).alias("rule"), F.lit(verdict).alias("verdict")))
        for at, under, verdict in ordered])


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Posterior mean and lower bound of the share of bad pages, per host.

    ``hosts`` has one row per host with ``n`` known outcomes, ``bad`` of them bad.
    """
    labels = F.split("host", r"\.")
    under_country = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(SHARED_LABELS) & (F.size(labels) > 2)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    parts = F.when(under_country, 2).otherwise(1)
    hosts = hosts.withColumn("domain", last(parts + 1)).withColumn("suffix", last(parts))
    n, bad, count, squares, spread = hosts.filter("n > 0").agg(
        F.sum("n"), F.sum("bad"), F.count("*"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    mean, strength = (bad + 1) / (n + 2) if n else 0.5, 2.0
    if n and n > squares / n + count - 1:
        between = (spread - bad * bad / n) / (mean * (1 - mean)) - (count - 1)
        alike = between / (n - squares / n - (count - 1))
        strength = min(max(1 / alike - 1, 1.0), 1000.0) if alike > 0 else 1000.0

    def level(name: str, above: Column) -> Column:
        return (F.col(f"{name}_bad") + strength * above) / (F.col(f"{name}_n") + strength)

    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("domain_n"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"))
    priors = domains.join(suffixes, "suffix").select("domain", level("domain", level("suffix", F.lit(mean))).alias("prior"))
    a, b = F.col("bad") + strength * F.col("prior"), F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
    posterior = hosts.join(priors, "domain").select("host", "n", (a / (a + b)).alias("bad_share"), (a + b).alias("weight"))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("weight") + 1))
    return posterior.select("host", F.col("n").alias("known_pages"), "bad_share",
                            F.greatest(F.col("bad_share") - DEVIATIONS * deviation, F.lit(0.0)).alias("bad_bound"),
                            F.lit(float(mean)).alias("usual_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               odds: float = ODDS) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation.

    ``outcomes`` has ``page_id`` and ``bad`` (boolean) for the pages whose outcome is known.  A host is
    blocked if its pages are bad with at least ``odds`` times the usual odds.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.filter("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = parsed.select("page_id", "host").join(known, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    reputation = stored(host_reputation(stored(hosts, "hosts")), "reputation")
    fitted = parsed.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules or RULES))
    return fitted.join(small(reputation, 100_000), "host").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("bad_bound") * (1 - F.col("usual_share"))
                                         > odds * F.col("usual_share") * (1 - F.col("bad_bound")), "block").otherwise("allow")).alias("verdict"),
        "known_pages", "bad_share", "bad_bound")
