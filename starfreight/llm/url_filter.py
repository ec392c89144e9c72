"""URL verdicts from rules, and from trust that flows along links between hosts.

Trust starts at hosts that an allow rule covers and follows links.  Distrust starts
at hosts that a block rule covers and runs against the links, to those who point
there.  A host that rules cover in part starts with the share of its pages that they
cover.  Both are personalised PageRanks over the same host graph.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from starfreight.llm.components import keep
from starfreight.llm.page_text import host_of

DAMPING = 0.85
# After so many steps less than 8 % of the flow is still under way.
STEPS = 16
# A host is blocked when its distrust is above this and above its trust.
LEAST_DISTRUST = 0.05


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains below a path."""

    verdict: str
    host: str
    path: str


def path_of(url: Column) -> Column:
    """The path of a URL, up to its query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _flow(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score): what the seeds (kind, host, score) pass on along edges (kind, a, b, share)."""
    score = seeds
    for step in range(1, STEPS + 1):
        passed = edges.join(score.withColumnRenamed("host", "a"), ["kind", "a"]).select(
            "kind", F.col("b").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score"))
        score = seeds.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            score = keep(score)
    return score


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, trust and distrust.

    The longest rule (host and path together) that fits decides; ``rule`` names it as
    host followed by path.  Where none fits, the host is blocked if distrust reaches
    it and outweighs its trust, and allowed otherwise.  A host whose every path a rule
    covers is a full seed; otherwise the share of its pages that allow rules decide
    seeds trust, and the share that block rules decide seeds distrust.  Blocked pages
    of a host alone do not block its other pages.  Links are the absolute ones in
    ``html``; links within a host do not count.

    A null URL or one without ``://`` has an empty host and path, fits no rule and is
    allowed.  One row for each row of ``pages``, repeated rows included.
    """
    url = F.col("url").cast("string")
    seen = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    links = pages.select(host_of(url).alias("a"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(https?://[^/?#\"'>\s]+)"), F.lit(1)),
        host_of))).alias("b")).where("a <> '' and b <> '' and a <> b")
    links = keep(links.groupBy("a", "b").agg(F.count("*").alias("n")))

    def covers(rule: Rule) -> Column:
        return (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)

    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [covers(r) & F.col("path").startswith(r.path) for r in ordered]
    rule = F.coalesce(*[F.when(f, r.host + r.path) for f, r in zip(fits, ordered)], F.lit(None).cast("string"))
    given = F.coalesce(*[F.when(f, r.verdict) for f, r in zip(fits, ordered)], F.lit(None).cast("string"))
    # Hosts that are only linked to have no pages and so no shares.
    hosts = seen.select("host", given.alias("given"), F.lit(1).alias("page")).union(
        links.select(F.explode(F.array("a", "b")), F.lit(None), F.lit(0))).where("host <> ''").groupBy("host").agg(*[
            F.coalesce(F.try_divide(F.count_if(F.col("given") == v), F.sum("page")), F.lit(0.0)).alias(v) for v in ("allow", "block")])
    whole = F.coalesce(*[F.when(covers(r), r.verdict) for r in ordered if r.path in ("", "/")], F.lit(None).cast("string"))
    # "own" is distrust from some of the host's pages; no edges carry it on.
    seeds = keep(hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), F.when(whole == "allow", 1.0).otherwise(F.col("allow")),
        F.lit("distrust"), F.when(whole == "block", 1.0).otherwise(F.col("block")),
        F.lit("own"), F.when(whole == "block", 0.0).otherwise(F.col("block")))).alias("kind", "score"))
        .where("score > 0").select("kind", "host", "score"))
    out = links.groupBy("a").agg(F.sum("n").alias("all"))
    into = links.groupBy("b").agg(F.sum("n").alias("all"))
    edges = keep(links.join(out, "a").select(F.lit("trust").alias("kind"), "a", "b", (F.col("n") / F.col("all")).alias("share"))
                 .union(links.join(into, "b").select(F.lit("distrust"), F.col("b"), F.col("a"), F.col("n") / F.col("all"))))
    scores = _flow(edges, seeds).groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust", "own")])
    reached = F.col("distrust") - F.col("own")
    flowed = F.when((reached > LEAST_DISTRUST) & (reached > F.col("trust")), "block").otherwise("allow")
    return seen.join(scores, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(given, flowed).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
