"""Allowing and blocking pages by URL rules, and by trust spread over the links between hosts.

Where no rule fits a page, its host decides.  Trust starts at hosts with
allowed pages and follows links (personalised PageRank).  Distrust starts at
hosts with blocked pages and runs against the links, to those who link to
them.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root, table_path

DAMPING = 0.85
TOLERANCE = 1e-4


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule whose host is the page's or above it and whose path starts the page's; else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    value = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), value(r)) for r in ordered])


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``, ``weight``); a host's weights sum to 1."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?(//[^"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(links).alias("link"))
    found = found.select("source", url_host(F.concat(F.lit(":"), F.col("link"))).alias("target"))
    counts = found.where("source != target and source != '' and target != ''").groupBy("source", "target").count()
    total = counts.groupBy("source").agg(F.sum("count").alias("total"))
    return counts.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``score`` of each (``kind``, ``host``), from ``seed`` weights along the links.

    Links and seeds carry a ``kind``, so that several rankings run at once.
    Repeats until the scores change by less than ``TOLERANCE`` in all.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    start = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score")).checkpoint()
    scores, change = start, 1.0
    while change > TOLERANCE:
        passed = links.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("weight") * DAMPING).alias("score")
        )
        new = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
        gap = scores.select("kind", "host", -F.col("score")).union(new).toDF("kind", "host", "d")
        change = gap.groupBy("kind", "host").agg(F.abs(F.sum("d")).alias("d")).agg(F.sum("d")).first()[0] or 0.0
        scores = new
    return scores


def host_verdicts(pages: DataFrame) -> DataFrame:
    """``host`` and whether it is ``distrusted``, from pages with ``host``, ``html`` and rule ``verdict``."""
    links = host_links(pages)
    reverse = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    total = reverse.groupBy("source").agg(F.sum("weight").alias("total"))
    reverse = reverse.join(total, "source").select("source", "target", F.col("weight") / F.col("total"))
    kinds = [(links, "allow"), (reverse, "block")]
    both = reduce(DataFrame.union, [x.toDF("source", "target", "weight").withColumn("kind", F.lit(k)) for x, k in kinds])
    judged = pages.where("verdict is not null").groupBy(F.col("verdict").alias("kind"), "host").count()
    total = judged.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = judged.join(total, "kind").select("kind", "host", (F.col("count") / F.col("total")).alias("seed"))
    scores = spread(both, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(-F.col("score"))).alias("distrust")
    )
    return scores.select("host", (F.col("distrust") > 0).alias("distrusted"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each page's host, path, fitting rule and verdict.

    A null URL or one without ``://`` has an empty host and path and is
    allowed, as is a host that neither trust nor distrust reaches.
    """
    rows = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.select("page_id", "html", "host", "path", "match.rule", "match.verdict")
    method = F.when(F.col("distrusted"), "block").otherwise("allow")
    return rows.drop("html").join(host_verdicts(rows), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", method).alias("verdict")
    )


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page of the crawl."""
    return judge_pages(spark.read.parquet(table_path(tables_dir, "pages")))
