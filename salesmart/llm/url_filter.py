"""Allow or block web pages by address rules and by who links to whom.

Rules decide where they fit.  For every other page the link graph decides:
trust flows from hosts the rules allow along their links (a site linked from
trusted sites is trusted), distrust flows from blocked hosts against the links
(a site that links to blocked ones is distrusted).  Both are personalised
PageRanks over host edges; a host is blocked when distrust makes up more than
``max_distrust`` of its total.

Everything is built-in column expressions; the only data that iterates is one
row per host and one per linked pair of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Absolute and protocol-relative link targets of anchors, host part only.
LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased.

    Empty for NULL and for text without ``://``.
    """
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as struct(name, verdict), or NULL.

    Of rules with equally long names the more specific host wins, then ``block``.
    """
    ranked = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != "block", r.name)
    )
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(src, dst, pages): how many pages of one host link to another host."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(LINK_HOST), 1)))
    return (
        pages.select(url_host(F.col(url)).alias("src"), target.alias("dst"))
        .select("src", F.translate("dst", _UPPER, _UPPER.lower()).alias("dst"))
        .where("src != '' AND src != dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def propagate(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Trust and distrust per host after both walks have settled.

    ``seeds`` is (host, trust, distrust), one row per host; ``links`` is (src,
    dst, pages).  Runs as many steps as it takes for what a further step could
    add to any score to fall below ``tolerance`` of the seeds' mass; a graph
    without links returns the seeds.  Returns (host, trust, distrust).
    """
    sent = links.groupBy("src").agg(F.sum("pages").alias("sent"))
    got = links.groupBy("dst").agg(F.sum("pages").alias("got"))
    edges = stored(
        links.join(sent, "src")
        .join(got, "dst")
        .select("src", "dst", (F.col("pages") / F.col("sent")).alias("forth"),
                (F.col("pages") / F.col("got")).alias("back")),
        "host-links",
    )
    if edges.isEmpty():
        return seeds
    base = stored(seeds, "host-seeds")
    scores, left, step = base, 1.0, 0
    while left > tolerance:
        trusted = edges.join(scores, edges.src == scores.host).select(
            F.col("dst").alias("host"),
            (F.col("trust") * F.col("forth") * damping).alias("trust"),
            F.lit(0.0).alias("distrust"),
        )
        distrusted = edges.join(scores, edges.dst == scores.host).select(
            F.col("src").alias("host"),
            F.lit(0.0).alias("trust"),
            (F.col("distrust") * F.col("back") * damping).alias("distrust"),
        )
        scores = (
            base.unionByName(trusted)
            .unionByName(distrusted)
            .groupBy("host")
            .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        )
        left, step = left * damping, step + 1
        if step % 4 == 0:
            scores = stored(scores, "host-scores")
    return scores


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_distrust: float = 0.75,
    url: str = "url",
    html: str = "html",
    key: str = "page_id",
) -> DataFrame:
    """Judge every page: (key, host, path, rule, verdict, distrust).

    ``rule`` is the longest fitting rule's name, or NULL where the link graph
    decided; ``distrust`` is the host's share of distrust, NULL where neither
    kind of evidence reached it.  Such hosts, and pages without a readable
    host, are allowed: nothing speaks against them.  NULL html has no links;
    repeated rows are judged alike, each once.
    """
    judged = pages.select(
        F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    ).withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = F.avg(F.when(F.col("_rule.verdict") == "allow", 1.0).when(
        F.col("_rule.verdict") == "block", 0.0))
    seeds = (
        judged.where("host != ''")
        .groupBy("host")
        .agg(allowed.alias("share"))
        .select(
            "host",
            F.coalesce("share", F.lit(0.0)).alias("trust"),
            F.coalesce(1.0 - F.col("share"), F.lit(0.0)).alias("distrust"),
        )
    )
    scores = propagate(seeds, host_links(pages, url, html)).select(
        F.col("host").alias("_host"),
        F.try_divide("distrust", F.col("trust") + F.col("distrust")).alias("distrust"),
    )
    by_links = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    return judged.join(scores, F.col("host") == F.col("_host"), "left").select(
        key,
        "host",
        "path",
        F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", by_links).alias("verdict"),
        "distrust",
    )
