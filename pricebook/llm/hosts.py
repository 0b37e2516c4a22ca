"""Allowing and blocking pages by URL: listed rules first, then trust that spreads along links between hosts.

A rule names a host and the start of a path; it fits the host, its subdomains
and every path that starts so, and the longest fitting rule decides.  Hosts
without a rule are judged by the link graph.  Trust is a personalised PageRank
that starts at hosts with an allowing rule and follows the links; distrust
starts at blocked hosts, also those that are only linked to, and follows the links
backwards: a host takes it from those it links to, in proportion to their share of
its links to other hosts.  A host is blocked if its distrust exceeds its trust by the
given factor and is at least LEAST_DISTRUST of a blocked host's, so a few bad links
among many good ones block nothing.

A URL that is null or holds no ``://`` has an empty host and path, fits no rule
and is allowed, as is a host that no trust or distrust reaches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.session import reliable_checkpoint

DAMPING = 0.85
#: Scores have settled when a round changes none by more than this part of what a seed starts with.
SETTLED = 1e-3
#: Rounds between two written copies of the scores.
ROUNDS_PER_CHECKPOINT = 5
#: A host is blocked if its distrust is more than this many times its trust.
DISTRUST_FACTOR = 1.0
#: ... and at least this part of a blocked host's: three fifths of its links lead to such hosts, or all do within four steps.
LEAST_DISTRUST = 0.5
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def ruling(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict), or null."""
    fitting = [F.when(r.fits(host, path), F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(nothing, nothing, *fitting)


def host_links(pages: DataFrame, content: str = "html") -> DataFrame:
    """Links between different hosts (``source``, ``target``) and how many there are, ``links``."""
    links = pages.filter("host != ''").select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.col(content), F.lit(LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", F.translate("target", CAPITALS, SMALL)).filter("source != target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(steps: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Settled scores (``host``, ``score``) that start at ``seeds`` (``host``, ``start``) and pass ``share`` of themselves from ``host`` to ``next``."""
    start = seeds.select("host", (F.col("start") * (1 - damping)).alias("score"))
    steps = reliable_checkpoint(steps)
    if steps.isEmpty():
        return start
    scores, rounds = start, 0
    while True:
        passed = scores.join(steps, "host").select(F.col("next").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        now = start.unionByName(passed).withColumn("before", F.lit(0.0))
        before = scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        rounds += 1
        if rounds % ROUNDS_PER_CHECKPOINT:
            scores = now.groupBy("host").agg(F.sum("score").alias("score"))
            continue
        both = reliable_checkpoint(now.unionByName(before).groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        scores = both.select("host", "score")
        if both.filter(F.abs(F.col("score") - F.col("before")) > SETTLED * (1 - damping)).isEmpty():
            return scores


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", content: str = "html", factor: float = DISTRUST_FACTOR) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` to the pages; ``content`` is dropped."""
    host, path = host_and_path(F.col(url))
    named = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    ruled = named.drop(content).withColumn("ruling", ruling(rules, F.col("host"), F.col("path")))
    # A rule for some paths says nothing against the rest of a host, so only rules for whole hosts start distrust.
    whole = ruling([r for r in rules if r.path in ("", "/")], F.col("host"), F.lit("/"))
    links = reliable_checkpoint(host_links(named, content))
    allowed = F.when(F.col("ruling.verdict") == "allow", 1.0).otherwise(0.0)
    # Most hosts that are linked to have no page here, but may be blocked all the same.
    known = ruled.filter("host != ''").select("host", allowed.alias("allow")).unionByName(links.select(F.col("target").alias("host"), F.lit(None).cast("double").alias("allow")))
    seeds = known.groupBy("host").agg(F.avg("allow").alias("allow"))
    seeds = reliable_checkpoint(seeds.withColumn("block", F.when(whole["verdict"] == "block", 1.0).otherwise(0.0)))
    trusted, distrusted = (seeds.select("host", F.col(c).alias("start")).filter("start > 0") for c in ("allow", "block"))
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))
    trust = spread(shares.select(F.col("source").alias("host"), F.col("target").alias("next"), "share"), trusted).withColumnRenamed("score", "trust")
    # Blocked hosts take no distrust from each other, so all of them count the same.
    others = shares.join(distrusted.select(F.col("host").alias("source")), "source", "left_anti")
    distrust = spread(others.select(F.col("target").alias("host"), F.col("source").alias("next"), "share"), distrusted).withColumnRenamed("score", "distrust")
    enough = (F.col("distrust") > factor * F.coalesce("trust", F.lit(0.0))) & (F.col("distrust") >= LEAST_DISTRUST * (1 - DAMPING))
    blocked = distrust.join(trust, "host", "left").filter(enough).select("host", F.lit("block").alias("spread"))
    return ruled.join(blocked, "host", "left").select(
        *[c for c in ruled.columns if c not in ("ruling", "host", "path")], "host", "path", F.col("ruling.rule").alias("rule"), F.coalesce("ruling.verdict", "spread", F.lit("allow")).alias("verdict"))
