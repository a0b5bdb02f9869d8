"""URL verdicts from rules, and from links where no rule applies.

Rules name hosts and path prefixes to allow or block.  Trust spreads from the
pages that rules allow along the links of their hosts; distrust spreads from
blocked pages against the direction of links, to those that link to them.  Both
are personalised PageRanks over hosts, computed with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and the rule's ``verdict`` to every page; the longest rule that fits wins."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        of_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting.append(F.when(of_host & F.col("path").startswith(rule.path), found))
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    return rows.withColumn("_rule", F.coalesce(*fitting)).withColumns({"rule": F.col("_rule.rule"), "verdict": F.col("_rule.verdict")}).drop("_rule")


def host_links(pages: DataFrame) -> DataFrame:
    """Links of ``pages`` (``host``, ``html``) summed by host: ``src``, ``dst``, ``links``.

    A link to another site leads to its host.  A link within the site leads to
    its path, a node that hosts with the same path share and that leads back to
    them: sites from one template are neighbours.
    """
    targets = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?([^"'\s>]++)"""), 1))
    links = pages.where("host != ''").select("host", targets.alias("_to"))
    elsewhere = F.col("_to").rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//")
    path = F.regexp_extract("_to", r"^(/[^?#]*)", 1)
    node = F.when(elsewhere, url_host(F.regexp_replace("_to", r"^//", "://"))).otherwise(path)
    counted = links.select("host", node.alias("_node")).where("_node not in ('', host)").groupBy("host", "_node").agg(F.count("*").alias("links"))
    out = counted.select(F.col("host").alias("src"), F.col("_node").alias("dst"), "links")
    back = counted.where("_node like '/%'").select(F.col("_node").alias("src"), F.col("host").alias("dst"), "links")
    return out.unionByName(back)


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """``node, trust, distrust`` after ``rounds`` of propagation from ``seeds`` (the same columns).

    Trust flows along ``links`` in proportion to their number, distrust against
    them.  What reaches a node without links onwards ends there.
    """
    out = links.groupBy("src").agg(F.sum("links").alias("_all"))
    into = links.groupBy("dst").agg(F.sum("links").alias("_all"))
    share, none = F.col("links") / F.col("_all"), F.lit(0.0)
    along = links.join(out, "src").select(F.col("src").alias("node"), F.col("dst").alias("to"), share.alias("_trust"), none.alias("_distrust"))
    against = links.join(into, "dst").select(F.col("dst").alias("node"), F.col("src").alias("to"), none.alias("_trust"), share.alias("_distrust"))
    flows = staged(
        along.unionByName(against).groupBy("node", "to").agg(F.sum("_trust").alias("_trust"), F.sum("_distrust").alias("_distrust")), "host-flows"
    )
    restart = seeds.select("node", *[(F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust")])
    ranks = seeds
    for done in range(1, rounds + 1):
        arrived = ranks.join(flows, "node").select(
            F.col("to").alias("node"),
            (F.col("trust") * F.col("_trust") * damping).alias("trust"),
            (F.col("distrust") * F.col("_distrust") * damping).alias("distrust"),
        )
        ranks = arrived.unionByName(restart).groupBy("node").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if done % 2 == 0:
            ranks = staged(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row of ``pages``.

    ``pages`` has ``url`` and ``html``.  Where no rule fits, a page is blocked if
    its host has more distrust than trust, and more than ``threshold`` times its
    part of all pages.  Pages without a host, and hosts that no seed reaches, are
    allowed.
    """
    ruled = with_rules(pages, rules)
    hosts = staged(
        ruled.where("host != ''").groupBy(F.col("host").alias("node")).agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("verdict") == "allow").alias("allowed"),
            F.count_if(F.col("verdict") == "block").alias("blocked"),
        ),
        "host-pages",
    )
    total = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pages", "allowed", "blocked")]).first()
    seeds = hosts.select(
        "node",
        (F.col("allowed") / F.lit(float(max(total["allowed"], 1)))).alias("trust"),
        (F.col("blocked") / F.lit(float(max(total["blocked"], 1)))).alias("distrust"),
    )
    ranks = staged(propagate(seeds, staged(host_links(ruled), "host-links")), "host-trust")
    mass = ranks.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    trust, distrust = (F.col(c) / F.lit(mass[c] or 1.0) for c in ("trust", "distrust"))
    bad = (distrust > trust) & (distrust * max(total["pages"], 1) > threshold * F.col("pages"))
    blocked = staged(hosts.join(ranks, "node").where(bad).select(F.col("node").alias("_host")), "distrusted-hosts")
    by_links = F.when(F.col("_host").isNotNull(), "block").otherwise("allow")
    return (
        ruled.join(blocked, F.col("host") == F.col("_host"), "left").withColumn("verdict", F.coalesce("verdict", by_links)).drop("_host")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
