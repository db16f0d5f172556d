"""Allowing or blocking pages by rules, and by trust that spreads over links between hosts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import store

STEPS = 12
DAMPING = 0.85
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'<>\s]+)"""


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    start = F.expr(f"if(instr(`{url}`, '://') > 0, substring(`{url}`, instr(`{url}`, '://') + 3), '')")
    host = F.translate(F.regexp_extract(start, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(start, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the columns ``host`` and ``path``, or null."""
    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)

    longest_first = sorted(set(rules), key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links ``source``, ``target``, ``weight`` between different hosts.

    A page links its host with the hosts in its absolute links, by the
    number of pages that do so.  A host is also linked with the host one
    level above it and back, as sites link their own subdomains.
    """
    found = pages.select(F.col("host").alias("source"),
                         F.explode(F.array_distinct(F.regexp_extract_all(F.lower(html), F.lit(LINK), 1))).alias("target"))
    links = found.where("source != target and source != ''").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").union(links.select("target")).where("host != ''").distinct()
    above = (hosts.select("host", F.expr("substring(host, instr(host, '.') + 1)").alias("site"))
             .where("instr(host, '.') > 0 and instr(site, '.') > 0"))
    return store(links.union(above.select("host", "site", F.lit(1.0))).union(above.select("site", "host", F.lit(1.0)))
                 .groupBy("source", "target").agg(F.sum("weight").alias("weight")), "host-links")


def spread(links: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` by personalised PageRank from ``seeds``.

    ``seeds`` has ``kind`` (``trust`` or ``distrust``), ``host`` and
    ``mass``.  Trust follows links from source to target; distrust goes from
    target to source, as who links to a bad host is suspect.  Each sums to 1,
    so what hosts without links would pass on goes to all alike.
    """
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight"))
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    moves = store(both.join(out, ["kind", "source"])
                  .select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("all")).alias("part")), "moves")
    total = seeds.groupBy("kind").agg(F.sum("mass").alias("all"))
    start = store(seeds.groupBy("kind", "host").agg(F.sum("mass").alias("mass")).join(total, "kind")
                  .select("kind", "host", (F.col("mass") / F.col("all")).alias("rank")), "seeds")
    restart = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = start
    for step in range(steps):
        moved = ranks.join(moves, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank"))
        ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 3:
            ranks = store(ranks, "ranks")
    ranks = store(ranks, "ranks")
    sums = {r["kind"]: r["all"] for r in ranks.groupBy("kind").agg(F.sum("rank").alias("all")).collect()}
    return store(ranks.groupBy("host").agg(*[
        (F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)) / sums.get(k, 1.0)).alias(k)
        for k in ("trust", "distrust")]), "trust")


def judge(pages: DataFrame, allow: list[str], block: list[str], threshold: float = 1.0, url: str = "url", html: str = "html",
          **spreading) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict``.

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest fitting rule decides.  The hosts of pages that rules
    decide are the seeds, weighted by pages.  A page without a rule is
    blocked if its host's distrust exceeds ``threshold`` times its trust and
    an even share of all hosts; so a host that neither reaches is allowed, as
    is a page without a host.
    Columns named like the added ones are replaced; repeated rows stay.
    """
    added = ["host", "path", "rule", "trust", "distrust", "verdict"]
    host, path = url_parts(url)
    kept = [c for c in pages.columns if c not in added]
    marked = (pages.select(*kept, host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule([*allow, *block])))
    seeds = (marked.where("rule is not null and host != ''")
             .select(F.when(F.col("rule").isin(allow), "trust").otherwise("distrust").alias("kind"), "host")
             .groupBy("kind", "host").agg(F.count("*").cast("double").alias("mass")))
    ranks = spread(host_links(marked, html), seeds, **spreading)
    trust, distrust = (F.coalesce(k, F.lit(0.0)) for k in ("trust", "distrust"))
    even = 1 / max(1, ranks.count())
    by_method = F.when(distrust > threshold * (trust + even), "block").otherwise("allow")
    return marked.join(ranks, "host", "left").select(
        *kept, "host", "path", "rule", trust.alias("trust"), distrust.alias("distrust"),
        F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block").otherwise(by_method).alias("verdict"))
