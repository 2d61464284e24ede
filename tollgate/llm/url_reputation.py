"""URL filtering by host reputation.

The labelled pages of a host tell how likely its other pages are to be bad, but most hosts have few. So the
rate of each host is shrunk towards that of its registered domain, the domain's towards its suffix, and the
suffix's towards all pages, by beta-binomial priors whose strength is estimated from how much the rates at
that level really differ. A page is blocked if the host's rate is high even at the lower end of what its
labels allow. Listed rules for hosts and paths come before the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tollgate.llm.common import materialise

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Suffixes of two labels under which names are registered, by country: the common ones of the Public Suffix List.
SHARED_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "br": "com edu gov net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "eg": "com edu gov net org", "es": "com edu gob nom org",
    "gr": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac co go or sch web",
    "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org",
    "ng": "com edu gov net org", "nz": "ac co geek govt net org school", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov net org", "pt": "com edu gov org", "sa": "com edu gov net org",
    "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "bel com edu gen gov net org web",
    "tw": "com edu gov idv net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc police",
    "vn": "com edu gov net org", "za": "ac co gov net org web"}.items() for kind in kinds.split())
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(name: Column) -> Column:
    """The last two labels of a host name, or three if two form one of SHARED_SUFFIXES."""
    last = F.substring_index(name, ".", -2)
    return F.when(last.isin(*SHARED_SUFFIXES), F.substring_index(name, ".", -3)).otherwise(last)


def host_bad_rates(outcomes: DataFrame, confidence: float = 1.645) -> DataFrame:
    """``host``, ``rate`` and ``least_rate`` (the rate less ``confidence`` standard deviations) for each host.

    ``outcomes`` has ``host`` and ``bad`` (1, 0 or null for pages without a label). Hosts without labels
    get the rate of their domain.
    """
    level = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    level = materialise(level.withColumns({"domain": registered_domain(F.col("host")), "suffix": F.substring_index("host", ".", -1)}))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = level.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    suffixes = _shrunk(suffixes.withColumn("prior", overall.scalar())).select("suffix", F.col("rate").alias("prior"))
    domains = _shrunk(domains.join(suffixes, "suffix")).select("domain", F.col("rate").alias("prior"))
    hosts = _shrunk(level.join(domains, "domain"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", "rate", (F.col("rate") - confidence * spread).alias("least_rate"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds the posterior mean ``rate`` of each group under a beta prior with mean ``prior``.

    The prior's ``strength`` (in labelled pages) fits the spread of the rates around their priors: no more than
    chance gives makes it large, real differences make it small.
    """
    n, prior = F.col("n"), F.col("prior")
    off = n * F.pow(F.col("bad") / n - prior, 2) / (prior * (1 - prior))
    alike = (F.sum(off) - F.count("*")) / F.greatest(F.sum(n - 1), F.lit(1))
    fitted = groups.where("n > 0").agg(F.least(F.greatest(F.coalesce(alike, F.lit(0.5)), F.lit(0.001)), F.lit(0.999))
                                       .alias("alike"))
    fitted = fitted.select((1 - F.col("alike")) / F.col("alike"))
    return groups.withColumn("strength", fitted.scalar()).withColumn(
        "rate", (F.col("strength") * prior + F.col("bad")) / (F.col("strength") + n))


def matching_rule(name: Column, place: Column, rules: tuple = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits a host and path; null if none does.

    A rule fits its host and all subdomains, for paths that begin with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((name == own_host) | name.endswith("." + own_host)) & place.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple = RULES, most: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and ``bad`` (0 or 1) for some of them. A page that
    no rule fits is blocked if its host's bad rate is surely above ``most``. Null urls and those without ``://`` have
    an empty host and path, and are judged together as one host.
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    known = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    rates = host_bad_rates(parsed.join(known, "page_id", "left"))
    judged = parsed.join(rates, "host").withColumn("listed", matching_rule(F.col("host"), F.col("path"), rules))
    estimate = F.when(F.col("least_rate") > most, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                         F.coalesce("listed.verdict", estimate).alias("verdict"), F.col("rate").alias("bad_rate"))
