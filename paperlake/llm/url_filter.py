"""URL filter: rules for hosts and paths, and trust that spreads over links between hosts.

Rules settle the pages they fit. For the others, trust starts from hosts with
allowed pages and follows the links; distrust starts from hosts with blocked
pages and follows the links backwards, to those who link there. Both are
personalised PageRanks over host edges. A host with more distrust than trust is
blocked. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import durable

DAMPING = 0.85
ROUNDS = 10
# Names directly below a domain up to which they count as one site.
SITE_NAMES = 4
_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.", -1)
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels) - i), "."))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (host, path and others) with ``rule`` and ``ruled``, the verdict of the longest fitting rule.

    ``rules`` has the columns host, path and verdict. A rule fits its host and
    all subdomains where the page's path starts with the rule's. Among equally
    long rules, the one with the longer host wins.
    """
    by_host = (
        pages.select("host").distinct()
        .select("host", F.explode(_domains(F.col("host"))).alias("domain"))
        .join(rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict"), "domain")
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (F.char_length("domain") + F.char_length("start")).alias("length"),
                        F.char_length("domain").alias("host_length"),
                        "start",
                        F.concat("domain", "start").alias("rule"),
                        "verdict",
                    )
                ),
                asc=False,
            ).alias("_rules")
        )
    )
    best = F.get(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    return pages.join(by_host, "host", "left").withColumns({"rule": best["rule"], "ruled": best["verdict"]}).drop("_rules")


def host_ways(pages: DataFrame) -> DataFrame:
    """Ways that trust and distrust take between hosts: kind, host, to and weight, the number of links.

    Trust follows links, distrust goes against them. Both also pass from a
    domain to the hosts below it, so that what is known of a site reaches its
    subdomains even without links. They pass upwards, and so on to its other
    subdomains, only if the domain has at most ``SITE_NAMES`` names directly
    below it: with more, these may be unrelated sites that share a provider.
    """
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("to"))
    links = (
        linked.groupBy(F.col("host").alias("source"), F.translate("to", _UPPER, _LOWER).alias("target"))
        .agg(F.count("*").alias("weight"))
        .where("source != '' AND target != '' AND source != target")
    )
    above = pages.select("host").distinct().select(F.explode(_domains(F.col("host"))).alias("lower"))
    above = above.select("lower", F.regexp_extract("lower", r"^[^.]*\.(.*\..*)$", 1).alias("upper")).where("upper != ''").distinct()
    sites = above.groupBy("upper").count().where(F.col("count") <= SITE_NAMES).select("upper")
    family = above.select(F.col("upper").alias("host"), F.col("lower").alias("to")).union(
        above.join(sites, "upper", "left_semi").select("lower", "upper")
    )
    kinds = F.explode(F.array(F.lit("trust"), F.lit("distrust"))).alias("kind")
    return (
        links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
        .union(links.select(F.lit("distrust"), "target", "source", "weight"))
        .union(family.select(kinds, "host", "to", F.lit(1)))
    )


def spread(ways: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Trust and distrust of every host that either reaches: host, trust, distrust.

    ``seeds`` has host, trust and distrust: where each starts. Both are shares
    of one total, so that a seed counts the same whichever kind it is.
    """
    total = ways.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    ways = durable(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("total")).alias("share")))
    start = durable(
        seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, rank)")).where("rank > 0")
    )
    sums = start.agg(F.sum("rank").alias("sum"))
    start = start.crossJoin(F.broadcast(sums)).select("kind", "host", ((1 - DAMPING) * F.col("rank") / F.col("sum")).alias("rank"))
    rank = start
    for i in range(rounds):
        moved = rank.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        rank = start.union(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % 5 == 4:
            rank = durable(rank)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict, trust, distrust.

    ``verdict`` is ``allow`` or ``block``. Where no rule fits (``rule`` is null),
    it depends on the host: blocked if its distrust exceeds its trust. A url that
    is null or has no ``://`` has an empty host and path and is allowed. Repeated
    rows come back as often as they occur.
    """
    read = pages.select(
        F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
        F.col(html_col).alias("html"),
    )
    ruled = match_rules(read.drop("html"), rules)
    share = lambda verdict: F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    found = durable(spread(host_ways(read), seeds))
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    return ruled.join(found, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(zero("distrust") > zero("trust"), "block").otherwise("allow")).alias("verdict"),
        zero("trust").alias("trust"), zero("distrust").alias("distrust"),
    )
