"""URL filtering by rules and by the reputation of hosts.

Pages that a rule decides are labelled outcomes.  A host's share of blocked
pages is shrunk towards its registered domain's, the domain's towards its
suffix's, and the suffix's towards that of all pages, each by a beta-binomial
prior whose strength the data themselves show.  Pages without a rule are blocked
where even a low estimate of their host's share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.commands import materialize

ALLOW, BLOCK = "allow", "block"
#: Labels under which countries register domains, as in example.co.uk.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A host is blocked if its blocked share is above MAX_SHARE by Z standard deviations.
MAX_SHARE, Z = 0.5, 1.645
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path.  Both are empty for a null url or
    one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (page_id, host, path) with the longest fitting ``rule`` of
    ``rules`` (rule, verdict) and its verdict as ``outcome``, null without one.

    A rule such as ``example.com/en/`` fits its host and all subdomains if the
    path starts with its own.  Rules are looked up once for each host, under
    every ending of its name."""
    parted = rules.select(
        "rule",
        F.col("verdict").alias("outcome"),
        F.substring_index("rule", "/", 1).alias("ending"),
        F.substring(F.col("rule"), F.locate("/", F.col("rule")), F.length("rule")).alias("prefix"),
    )
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = (
        pages.select("host").distinct()
        .select("host", F.explode(endings).alias("ending"))
        .join(parted, "ending")
        .groupBy("host")
        .agg(F.collect_list(F.struct(F.length("rule").alias("size"), F.length("ending").alias("name"), "rule", "prefix", "outcome")).alias("rules"))
    )
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["prefix"])))
    return pages.join(by_host, "host", "left").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.outcome").alias("outcome")
    )


def registered_domain(host: Column) -> Column:
    """The name its owner registered: the last two labels of ``host``, or three
    under a country's second level."""
    labels = F.split(host, r"\.")
    country = (F.length(F.try_element_at(labels, F.lit(-1))) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVELS)
    return F.when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _strength(groups: DataFrame, share: float) -> float:
    """How many outcomes the prior weighs as much as, by the method of moments:
    little if the groups' shares differ much from ``share``, much if they don't."""
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - share, 2))
    row = groups.where("n > 0").agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"), spread.alias("s")).first()
    noise = share * (1 - share)
    if row["k"] < 2 or noise <= 0:
        return 1.0
    between = row["n"] - row["nn"] / row["n"] - (row["k"] - 1)
    alike = (row["s"] / noise - (row["k"] - 1)) / between if between > 0 else 0.0
    return min(max(1 / max(alike, 1e-6) - 1, 0.1), 1e4)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, share, deviation): posterior mean and standard deviation of every
    host's share of blocked pages.  ``outcomes`` holds host and outcome; a null
    outcome is a page without a label, and a host without any label gets its
    domain's estimate."""
    labelled = F.count("outcome").alias("n")
    bad = F.count_if(F.col("outcome") == BLOCK).alias("bad")
    hosts = outcomes.groupBy("host").agg(labelled, bad)
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    hosts = materialize(hosts.withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)")))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = total["bad"] / total["n"] if total["n"] else 0.0
    known = hosts
    prior: Column = F.lit(mean)
    for level in ("suffix", "domain"):
        groups = materialize(hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
        strength = F.lit(_strength(groups, mean))
        known = known.join(groups.select(level, F.col("n").alias(f"{level}_n"), F.col("bad").alias(f"{level}_bad")), level)
        prior = (F.col(f"{level}_bad") + strength * prior) / (F.col(f"{level}_n") + strength)
    strength = F.lit(_strength(hosts, mean))
    weight = F.col("n") + strength
    share = (F.col("bad") + strength * prior) / weight
    return known.select("host", share.alias("share"), F.sqrt(share * (1 - share) / (weight + 1)).alias("deviation"))


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, share) of every row of ``pages``
    (page_id, url): the longest fitting rule's verdict, else the host
    reputation's.  share is the host's estimated share of blocked pages."""
    host, path = url_host_and_path(F.col("url"))
    judged = materialize(matching_rule(pages.select("page_id", host.alias("host"), path.alias("path")), rules))
    bad = F.col("share") - Z * F.col("deviation") > MAX_SHARE
    verdict = F.coalesce("outcome", F.when(bad, BLOCK).otherwise(ALLOW))
    return judged.join(host_reputation(judged), "host").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "share")
