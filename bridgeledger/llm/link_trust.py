"""Verdicts on web pages from host rules and from the links between hosts.

A rule allows or blocks a host with its subdomains, from a path on; the longest rule that fits a page decides.
Pages without a rule are judged by their host.  Trust starts at hosts whose pages the rules allow and follows
their links, since good sites link to good ones.  Distrust starts at hosts whose pages the rules block and runs
against the links, to those who link there.  Both are personalised PageRanks over host edges: a host
hands on a fixed part of its score, in proportion to its links, and keeps returning to the seeds with the rest.

Scores are not scaled to add up to one.  A host's seed is the share of its pages that the rules allow or block, and
a host that links to itself only keeps its seed as its score, so one threshold suits graphs of every size.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.storage import stored

#: Part of a host's score that follows its links.
DAMPING = 0.85
#: Rounds end once no host's score changes by more.
TOLERANCE = 1e-3
#: A host is blocked if its distrust exceeds its trust by more than this.
MARGIN = 0.5
#: Links in attributes; the group is the host of an absolute one and empty for a relative one.
LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:(?:https?:)?//([^/?#"'\s>]*))?"""


def lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` of a URL up to ``/``, ``?`` or ``#``; empty for a null or other text."""
    return F.coalesce(lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` (host, path, ...) with rule and ruling, those of the longest rule that fits, or nulls.

    Rules meet the distinct hosts first, by each ending of the host, so pages join one row per host."""
    split = rules.where("rule is not null").select(
        lower(F.substring_index("rule", "/", 1)).alias("ending"), F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("path"), "rule", "verdict")
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (addresses.select("host").distinct().select("host", F.explode(endings).alias("ending")).join(split, "ending")
               .groupBy("host").agg(F.collect_set(F.struct(F.length("rule").alias("length"), "rule", "verdict", "path")).alias("rules")))
    longest = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    return (addresses.join(fitting, "host", "left").withColumn("found", longest)
            .select(*addresses.columns, F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruling")))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, links): how often pages of one host link to another, or to their own."""
    found = pages.select(host_of(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), 1)).alias("target"))
    return (found.withColumn("target", F.when(F.col("target") == "", F.col("source")).otherwise(lower(F.col("target"))))
            .where("source <> ''").groupBy("source", "target").agg(F.count("*").alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) for every host of ``seeds`` (host, trust, distrust), which must list all of ``links``.

    A host without links to follow keeps what it would hand on.  Both scores advance in one job per round; a round
    shrinks what is left to change by ``damping``, so their number depends on the tolerance, not on the graph."""
    ways = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "links")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "links")))
    starts = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    totals = ways.groupBy("kind", "host").agg(F.sum("links").alias("of"))
    ending = starts.join(totals, ["kind", "host"], "left_anti").select("kind", "host", F.col("host").alias("target"), F.lit(1.0).alias("share"))
    edges = stored(ways.join(totals, ["kind", "host"]).select("kind", "host", "target", (F.col("links") / F.col("of")).alias("share"))
                   .unionByName(ending), "host-links")
    scores = stored(starts.withColumn("score", F.col("seed")), "host-scores")
    while True:
        handed = (edges.join(scores.where("score > 0"), ["kind", "host"])
                  .groupBy("kind", F.col("target").alias("host")).agg(F.sum(F.col("share") * F.col("score")).alias("handed")))
        new = (1 - damping) * F.col("seed") + damping * F.coalesce("handed", F.lit(0.0))
        scores = stored(scores.join(handed, ["kind", "host"], "left")
                        .select("kind", "host", "seed", new.alias("score"), F.abs(new - F.col("score")).alias("change")), "host-scores")
        if (scores.agg(F.max("change")).first()[0] or 0) <= tolerance:
            break
    score = {kind: F.max(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in ("trust", "distrust")}
    return scores.groupBy("host").agg(score["trust"], score["distrust"])


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
          margin: float = MARGIN) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages``.

    ``rules`` holds rule (a host and a path, as ``example.org/shop/``) and verdict (``allow`` or ``block``).  A null URL,
    or one without ``://``, has an empty host and path, no rule and no links, and is allowed, like any page of
    a host that neither trust nor distrust reaches.  A null html has no links.  Other columns are not read."""
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    ruled = with_rule(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    links = stored(host_links(pages), "links")
    share = [F.avg((F.coalesce("ruling", F.lit("")) == verdict).cast("double")).alias(name)
             for verdict, name in (("allow", "trust"), ("block", "distrust"))]
    crawled = ruled.where("host <> ''").groupBy("host").agg(*share)
    linked = links.select(F.col("target").alias("host"), F.lit("/").alias("path")).distinct().join(crawled, "host", "left_anti")
    scores = propagate(links, stored(crawled.unionByName(with_rule(linked, rules).groupBy("host").agg(*share)), "seeds"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust - trust > margin, "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
