"""URL filter: path rules, and trust that spreads over the links between hosts.

Rules allow or block hosts, their subdomains and paths.  Hosts that no rule names
are judged by their neighbours: trust starts at allowed hosts and follows links
forward (personalised PageRank); distrust starts at blocked hosts and follows links
backward, to those who link to them.  A host is blocked when it gets more distrust
than trust by a given factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written

#: (verdict, rule): host suffix up to the first slash, then the start of the path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of ``url``; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null.  For short lists of rules."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        suffix, _, start = rule.partition("/")
        fits = ((host == suffix) | host.endswith(f".{suffix}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Weighted links (source, target, weight) between the hosts of ``pages``.

    Links that pages set to other hosts count by how many pages set them.  Besides, a
    host and its parent domain link to each other, since who runs one runs the other.
    """
    linked = (pages.select("host", F.explode(F.array_distinct(F.transform(
                  F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1)), F.lower))).alias("target"))
              .groupBy("host", "target").agg(F.count("*").cast("double").alias("weight")))
    parent = (pages.select("host").distinct()
              .withColumn("labels", F.split("host", r"\."))
              .withColumn("up", F.explode(F.sequence(F.lit(2), F.greatest(F.size("labels"), F.lit(2)))))
              .where(F.col("up") < F.size("labels"))
              .select(F.array_join(F.slice("labels", F.size("labels") - F.col("up"), F.col("up") + 1), ".").alias("host"),
                      F.array_join(F.slice("labels", F.size("labels") - F.col("up") + 1, F.col("up")), ".").alias("target"))
              .distinct().withColumn("weight", F.lit(1.0)))
    both = parent.union(parent.select("target", "host", "weight"))
    return (linked.union(both).where("host <> target and host <> '' and target <> ''")
            .groupBy(F.col("host").alias("source"), "target").agg(F.sum("weight").alias("weight")))


def spread_rank(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85,
                rounds_per_write: int = 4) -> DataFrame:
    """Personalised PageRank: (host, rank) from ``seeds`` (host, share) over ``links``.

    Each round a host passes ``damping`` of its rank on, by the weight of its links.
    """
    shares = written(links.join(links.groupBy("source").agg(F.sum("weight").alias("all")), "source")
                     .select("source", "target", (F.col("weight") / F.col("all")).alias("part")), "link-shares")
    start = seeds.select("host", ((1 - damping) * F.col("share")).alias("rank"))
    rank = seeds.select("host", F.col("share").alias("rank"))
    for i in range(1, rounds + 1):
        passed = (shares.join(rank, shares["source"] == rank["host"])
                  .groupBy(F.col("target").alias("host")).agg((damping * F.sum(F.col("part") * F.col("rank"))).alias("rank")))
        rank = passed.unionByName(start).groupBy("host").agg(F.sum("rank").alias("rank"))
        if i % rounds_per_write == 0 or i == rounds:
            rank = written(rank, "host-rank")
    return rank


def judge_urls(pages: DataFrame, url: str = "url", html: str = "html", keep: Sequence[str] = ("page_id",),
               rules: Sequence[tuple[str, str]] = RULES, distrust_factor: float = 3.0) -> DataFrame:
    """Return ``keep`` of every row with host, path, rule, verdict, trust and distrust.

    A fitting rule decides.  Seeds are the hosts with pages that rules allow or block,
    by the share of their pages.  Of the other pages those are blocked whose host gets
    over ``distrust_factor`` times as much distrust as trust; hosts that neither
    reaches are allowed.  Null urls, and those without ``://``, have an empty host and
    path and are allowed.  Other columns are ignored.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.struct(*keep).alias("kept"), F.col(html).alias("html"), host.alias("host"), path.alias("path")) \
        .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    links = written(host_links(parts), "host-links")
    seeds = written(parts.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")), "host-seeds")

    def ranked(count: str, edges: DataFrame, name: str) -> DataFrame:
        total = seeds.agg(F.sum(count)).first()[0] or 1
        shares = seeds.where(F.col(count) > 0).select("host", (F.col(count) / total).alias("share"))
        return spread_rank(edges, shares).withColumnRenamed("rank", name)

    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    hosts = written(ranked("allowed", links, "trust").join(ranked("blocked", backward, "distrust"), "host", "full"),
                    "host-trust")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return (parts.select("kept", "host", "path", "found").join(hosts, "host", "left")
            .select("kept.*", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(distrust > distrust_factor * trust, "block").otherwise("allow"))
                    .alias("verdict"), trust.alias("trust"), distrust.alias("distrust")))


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the url of each page."""
    return judge_urls(read_table(spark, base_dir, "pages"))
