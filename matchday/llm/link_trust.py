"""URL filtering by rules, and for hosts without one by the company they keep.

Trust starts at hosts with allowed pages and follows links: a personalised
PageRank over the graph of hosts. Distrust starts at hosts with blocked pages and
goes back to those that point there, each by the part of its own links that do, so
a host's distrust is the same however many others point there too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchday.llm.components import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the URL's or above it and whose path starts the URL's; or null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and number of the links between hosts; a link without a host stays on its own."""
    link = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""), F.lit(1)))
    links = pages.where(F.col("host") != "").select("host", link.alias("link"))
    target = F.when(
        F.col("link").rlike("^(?i:https?:)?//"),
        F.translate(F.regexp_extract("link", "//([^/?#]*)", 1), UPPER, LOWER),
    ).when(~F.col("link").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("host"))
    return (
        links.groupBy(F.col("host").alias("source"), target.alias("target")).agg(F.count("*").alias("links"))
        .where(F.col("target") != "")
    )


def _shares(links: DataFrame) -> DataFrame:
    """source, target and the share of its source's links that each has."""
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    return links.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """host, trust and distrust, followed along links until no host's changes by ``tolerance`` in a step.

    ``seeds`` has host, trust and distrust from 0 to 1. Trust is a PageRank that
    starts anew at the seeds; a host that no link leaves keeps its own share.
    Distrust is the chance to meet a blocked page on a walk from the host along links
    to other hosts, which goes on after each step with probability ``damping``.
    """
    forwards = _shares(links).select(
        F.lit("trust").alias("kind"), F.col("source").alias("start"), F.col("target").alias("end"), "share")
    backwards = _shares(links.where("source != target")).select(
        F.lit("distrust").alias("kind"), F.col("target").alias("start"), F.col("source").alias("end"), "share")
    edges = settle(forwards.unionByName(backwards))
    start = F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")
    seeds = seeds.select("host", start)
    hosts = seeds.join(edges.select("kind", F.col("start").alias("host")).distinct().withColumn("moves", F.lit(1)),
                       ["kind", "host"], "left")
    hosts = settle(hosts.select("kind", "host", "seed", F.col("moves").isNull().alias("stays")))
    rank = hosts.select("kind", "host", F.col("seed").alias("rank"))
    done, moved_most = 0, 1.0
    while moved_most >= tolerance:
        moved = (
            rank.withColumnRenamed("host", "start").join(edges, ["kind", "start"])
            .groupBy("kind", F.col("end").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("got"))
        )
        kept = hosts.join(rank, ["kind", "host"]).join(moved, ["kind", "host"], "left")
        got = F.coalesce("got", F.lit(0.0))
        trust = (1 - damping) * F.col("seed") + damping * (got + F.when(F.col("stays"), F.col("rank")).otherwise(0.0))
        distrust = F.col("seed") + (1 - F.col("seed")) * damping * got
        after = F.when(F.col("kind") == "trust", trust).otherwise(distrust)
        done += 1
        if done % 4:
            rank = kept.select("kind", "host", after.alias("rank"))
            continue
        # Every fourth step is written, which keeps plans short, and measured.
        change = Observation()
        kept = kept.select("kind", "host", after.alias("rank"), F.abs(after - F.col("rank")).alias("change"))
        rank = settle(kept.observe(change, F.max("change").alias("most"))).drop("change")
        moved_most = change.get["most"] or 0.0
    pick = [F.coalesce(F.max(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return rank.groupBy("host").agg(*pick)


def judge_urls(
    pages: DataFrame, rules: dict[str, str], damping: float = 0.85, tolerance: float = 1e-4, threshold: float = 0.5,
) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page, and its host's trust and distrust.

    ``rules`` maps ``host/path`` to a verdict. Where none fits, a page is blocked
    if its host's distrust exceeds its trust by more than ``threshold``. Seeds are
    the shares of a host's pages that rules allow and block, so a host keeps a
    threshold of 0.5 while fewer than half of its pages are blocked and its links
    stay at home. Hosts known only from links have no pages and pass nothing on but
    what they get. A url that is null or has no ``://`` has an empty host, no links
    and the verdict allow. Repeated rows count each.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    read = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules, F.lit(None).cast("string"))
    judged = read.withColumn("ruled", verdict)
    links = settle(host_links(read))
    known = judged.where(F.col("host") != "").groupBy("host").agg(
        *[F.avg(F.when(F.col("ruled") == kind, 1.0).otherwise(0.0)).alias(name)
          for kind, name in (("allow", "trust"), ("block", "distrust"))])
    linked = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    seeds = linked.join(known, "host", "full").na.fill(0.0, ["trust", "distrust"])
    ranks = spread(links, seeds, damping, tolerance)
    guess = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), "trust", "distrust")
