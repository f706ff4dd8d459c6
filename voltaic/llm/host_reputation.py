"""Filtering URLs by listed rules and by the reputation of their hosts.

A host's share of bad pages is estimated from the labelled pages that it has.
Few labels say little, so the estimate is drawn towards that of the registered
domain, which is drawn towards that of its suffix, and that towards the share of
all pages.  How strongly is read off the data at each level: from how much more
the groups differ than chance would make them.  A host is blocked only if even
the lower bound of its share is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Labels that, before a two-letter country, belong to the suffix: example.co.uk is a registered domain.
SECOND_LEVEL = "ac|co|com|edu|gov|net|or|org"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), *LETTERS)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it.  A host without one stands for itself."""
    return F.regexp_extract(host, rf"([^.]+\.(?:(?:{SECOND_LEVEL})\.[a-z]{{2}}|[^.:]+)|[^.:]*)(?::\d*)?$", 1)


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and the beginning of a path.  It fits the host and all its
    subdomains.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def shrink(groups: DataFrame, key: str) -> DataFrame:
    """Estimate each group's share of bad pages from its own counts and its parent's estimate.

    ``groups`` has ``key``, ``n`` labelled and ``bad`` pages, and the parent's
    ``prior``.  Adds ``weight``, the number of pages that the prior counts for,
    and ``share``.  The weight follows from the intraclass correlation that makes
    the squared differences from the prior as large as they are.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = (F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / noise - F.col("n")).alias("excess")
    pairs = (F.col("n") * (F.col("n") - 1)).cast("double")
    fitted = groups.agg((F.sum(excess) / F.nullif(F.sum(pairs), F.lit(0.0))).alias("correlation"))
    # At least one page and at most a thousand, so that a level with few groups can't claim certainty.
    fitted = fitted.select((1 / F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce("correlation", F.lit(0.001))))).alias("weight"))
    share = (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight"))
    return groups.join(fitted).withColumn("share", share)


def host_reputation(pages: DataFrame, deviations: float = 2.0) -> DataFrame:
    """The estimated share of bad pages of every host in ``pages`` (``host``, ``bad``: boolean or null).

    Returns (``host``, ``n``, ``bad``, ``share``, ``lower``), ``lower`` being
    ``deviations`` posterior standard deviations under the share.  A host
    without labelled pages has its domain's estimate.  Pages are counted by host
    first; all else works on the counts.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    hosts = hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain")))
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    # Half a bad and half a good page keep the overall share off 0 and 1.
    overall = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).alias("prior"))
    suffixes = shrink(hosts.groupBy("suffix").agg(*counts).join(overall), "suffix")
    priors = suffixes.select("suffix", F.col("share").alias("prior"))
    domains = shrink(hosts.groupBy("domain", "suffix").agg(*counts).join(priors, "suffix"), "domain")
    priors = domains.select("domain", F.col("share").alias("prior"))
    judged = shrink(hosts.join(priors, "domain"), "host")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return judged.select("host", "n", "bad", "share", (F.col("share") - deviations * spread).alias("lower"))


def filter_urls(pages: DataFrame, rules: dict[str, str], most_bad: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``bad``: boolean or null).

    Returns (``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``share``,
    ``lower``).  The longest of the ``rules`` (``host/path`` to ``allow`` or
    ``block``) that fits decides; without one, a page is blocked if the lower
    bound of its host's share of bad pages exceeds ``most_bad``.  A null URL, or
    one without ``://``, has an empty host, which is judged like any other.
    """
    located = pages.select("page_id", "bad", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = host_reputation(located.select("host", "bad")).select("host", "share", "lower")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = located.join(reputation, "host").withColumn("found", rule)
    by_host = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "share", "lower"
    )
