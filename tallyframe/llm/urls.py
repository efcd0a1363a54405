"""URL filters: rules where they fit, else trust and distrust that spread over links of hosts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import staged, table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)href\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"

# (host and path, verdict); a host also stands for its subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: str) -> Column:
    """Host of a URL, A-Z in lower case; empty for null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: str) -> Column:
    """Path of a URL, up to its query or fragment; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_and_parents(host: str) -> Column:
    """A host's own name and those of all domains above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): each host's rules, longest first; hosts without any are absent."""
    slash = F.instr("rule", "/")
    parts = rules.select(
        "rule", "verdict", F.expr("substring(rule, 1, instr(rule, '/') - 1)").alias("domain"), F.expr("substring(rule, instr(rule, '/'))").alias("prefix")
    ).where(slash > 0)
    named = hosts.select("host", F.explode(host_and_parents("host")).alias("domain")).join(parts, "domain")
    best = F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "rule", "prefix", "verdict")), asc=False)
    return named.groupBy("host").agg(best.alias("rules"))


def fitting_rule(rules: str, path: str) -> Column:
    """The first of ``rules`` whose prefix begins ``path``; null if none does."""
    return F.get(F.filter(rules, lambda rule: F.startswith(F.col(path), rule["prefix"])), 0)


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(source, target, links): links between different hosts, counted before they are shuffled.

    Absolute links in the pages count, and one from each host to the domain above it, which
    answers for its subdomains.
    """
    linked = pages.select(url_host(url).alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), 1)).alias("target"))
    linked = linked.select("source", F.translate("target", CAPITALS, SMALL).alias("target"))
    hosts = pages.select(url_host(url).alias("source")).distinct()
    above = hosts.select("source", F.get(host_and_parents("source"), 1).alias("target")).where("target LIKE '%.%'")
    return (
        linked.where("source <> target AND source <> '' AND target <> ''")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
        .union(above.withColumn("links", F.lit(1).cast("bigint")))
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )


def spread(links: DataFrame, seeds: DataFrame, rounds: int = 20, keep: float = 0.85, rounds_per_table: int = 5) -> DataFrame:
    """(host, trust, distrust): personalised PageRank from both kinds of seeds at once.

    ``seeds``: (host, kind, mass), where kind is 'trust' or 'distrust'. Trust follows the
    links; distrust goes back along them, to hosts that link to blocked ones. Each round is one
    join with the links and one sum per host; the lineage is cut by a table every few rounds.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links")
    )
    total = staged(ways.groupBy("kind", "host").agg(F.sum("links").alias("total")), "link-totals")
    ways = staged(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("total")).alias("share")), "host-links")
    sums = seeds.groupBy("kind").agg(F.sum("mass").alias("sum"))
    start = staged(seeds.join(sums, "kind").select("kind", "host", (F.col("mass") / F.col("sum")).alias("mass")), "host-seeds")
    base = start.withColumn("mass", F.col("mass") * (1 - keep))

    def step(mass: DataFrame, number: int) -> DataFrame:
        passed = mass.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("mass") * F.col("share") * keep).alias("mass"))
        after = base.union(passed).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        return staged(after, "host-mass") if number % rounds_per_table == 0 else after

    mass = reduce(step, range(1, rounds + 1), start)
    of = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")}
    return mass.groupBy("host").agg(of["trust"], of["distrust"])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """(key, host, path, rule, verdict, trust, distrust) for every row of ``pages``.

    The longest rule that fits a URL decides. Where none fits, its host is blocked if it has
    more distrust than trust: each host's share of either shrinks as hosts are added, so only
    their ratio counts. Hosts with most of their pages
    allowed by rules are the seeds of trust, those with most blocked the seeds of distrust.

    Null URLs and texts without ``://`` have an empty host and path, fit no rule and are
    allowed; null pages have no links; repeated rows are judged alike; an empty table gives no
    rows. One host may hold most pages: its rows are counted before they move, and the last
    join has two shuffled sides, which adaptive execution splits.
    """
    spark = pages.sparkSession
    rule_table = spark.createDataFrame(list(rules), "rule string, verdict string")
    parts = pages.select(F.col(key).alias("key"), url_host(url).alias("host"), url_path(url).alias("path"))
    known = staged(rules_by_host(parts.select("host").distinct(), rule_table), "host-rules")
    ruled = parts.join(known.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left").withColumn(
        "fit", fitting_rule("rules", "path")
    )
    verdict = F.col("fit.verdict")
    judged = ruled.groupBy("host").agg(*(F.avg((F.coalesce(verdict, F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")))
    kind = F.when(F.col("allow") > 0.5, "trust").when(F.col("block") > 0.5, "distrust")
    seeds = judged.select("host", kind.alias("kind"), F.greatest("allow", "block").alias("mass")).where("kind IS NOT NULL")
    felt = spread(host_links(pages, url, html), seeds)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    own = F.when(distrust > trust, "block").otherwise("allow")
    hosts = staged(known.join(felt, "host", "full").withColumnRenamed("host", "_host"), "judged-hosts")
    return (
        parts.join(hosts, F.col("host") == F.col("_host"), "left")
        .withColumn("fit", fitting_rule("rules", "path"))
        .select(
            F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(verdict, own).alias("verdict"),
            trust.alias("trust"), distrust.alias("distrust"),
        )
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(table(spark, root, "pages"), RULES)
