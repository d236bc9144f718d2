"""Judges URLs by rules and, where no rule fits, by path templates learned for each host."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.line_dedup import LOWER, UPPER
from refwatch.llm.texts import add_columns
from refwatch.session import drop_table, materialize, store_table

#: Levels of a template; the last one takes the whole rest of the path.
DEPTH = 6
#: A segment is kept if so many of a branch's URLs hold it, and this share of them; all others become one wildcard.
KEPT_URLS, KEPT_SHARE = 10, 0.02
WILDCARD = "*"
#: Branches are similar if their shares of bad URLs differ by no more than this many standard errors.
SIMILAR = 2.0
#: A branch's purity counts this many URLs of the branch above it as its own.
PRIOR_URLS = 10.0
#: Templates with a larger share of bad URLs are rejected.
REJECT = 0.8

ALLOW, BLOCK = "allow", "block"
#: Verdict, host with its subdomains, and beginning of the path.
RULES = (
    (ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"), (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule whose host is the url's or a parent of it and whose path begins the url's."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        inside = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(inside & path.startswith(start), F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def merged_branches(above: float, branches: list[dict]) -> tuple[dict]:
    """A name and a purity for each of the segments below one branch, whose own purity is `above`.

    In the order of their shares of bad URLs, segments join the one before as long as they are similar.
    Segments without any label are one branch.
    """
    labelled = lambda b: b["bad"] + b["good"]
    share = lambda b: b["bad"] / labelled(b) if labelled(b) else -1.0
    groups = []
    for branch in sorted(branches, key=lambda b: (share(b), b["segment"])):
        last, n = groups[-1] if groups else None, labelled(branch)
        if last and labelled(last) and n:
            both = (last["bad"] + branch["bad"]) / (labelled(last) + n)
            alike = share(branch) - share(last) <= SIMILAR * sqrt(both * (1 - both) * (1 / labelled(last) + 1 / n))
        else:
            alike = bool(last) and labelled(last) == n
        if not alike:
            groups.append(last := {"bad": 0, "good": 0, "segments": []})
        last["bad"] += branch["bad"]
        last["good"] += branch["good"]
        last["segments"].append(branch["segment"])
    found = {}
    for group in groups:
        purity = (group["bad"] + PRIOR_URLS * above) / (labelled(group) + PRIOR_URLS)
        found |= {segment: {"name": "|".join(sorted(group["segments"])), "purity": purity} for segment in group["segments"]}
    return (found,)


def one_level_down(urls: DataFrame, level: int) -> DataFrame:
    """`urls` with `template` and `purity` of the branch that the next segment of their paths leads to."""
    rest = F.element_at("segments", level + 1) if level + 1 < DEPTH else F.array_join(F.slice("segments", DEPTH, 2**31 - 1), "/")
    urls = urls.withColumn("segment", F.when(F.size("segments") > level, rest))
    counts = [F.sum(c).alias(c) for c in ("urls", "bad", "good")]
    below = urls.where("segment is not null").groupBy("host", "template", "purity", "segment").agg(*counts)
    totals = below.groupBy("host", "template").agg(F.sum("urls").alias("total"))
    often = (F.col("urls") >= KEPT_URLS) & (F.col("urls") >= KEPT_SHARE * F.col("total"))
    # At most 1 / KEPT_SHARE segments and the wildcard are left below one branch.
    kept = (
        below.join(totals, ["host", "template"]).withColumn("segment", F.when(often, F.col("segment")).otherwise(WILDCARD))
        .groupBy("host", "template", "purity", "segment").agg(*counts)
        .groupBy("host", "template", "purity").agg(F.collect_list(F.struct("segment", "bad", "good")).alias("branches"))
    )
    named = add_columns(kept, lambda purity, branches: merged_branches(purity, branches), ["purity", "branches"], "found map<string,struct<name:string,purity:double>>")
    branch = F.coalesce(F.try_element_at("found", F.col("segment")), F.try_element_at("found", F.lit(WILDCARD)))
    down = urls.join(named.drop("purity", "branches"), ["host", "template"], "left").withColumn("to", F.when(F.col("segment").isNotNull(), branch))
    return down.select(
        "host", "path", "segments", "urls", "bad", "good",
        F.concat("template", F.coalesce(F.concat(F.lit("/"), "to.name"), F.lit(""))).alias("template"),
        F.coalesce("to.purity", "purity").alias("purity"),
    )


def path_templates(urls: DataFrame) -> DataFrame:
    """The path template of each distinct `host` and `path` in `urls`, and its `purity`: the share of bad URLs.

    `bad` says whether a URL is known to be bad (true) or good (false), or is null. Paths are cut at slashes; empty
    segments don't count. Host and path aren't null. An empty table gives an empty one.

    Each host has a tree of path segments. Below each branch, segments that few of its URLs hold become a wildcard,
    and segments with similar shares of bad URLs are merged. A purity is smoothed towards that of the branch above,
    the host's towards that of all hosts, so templates with few labels follow those around them. The tree grows
    level by level over all hosts at once; only counts are grouped, so a host may hold most of the URLs.
    """
    spark = urls.sparkSession
    count = lambda which, name: F.coalesce(F.sum(which.cast("long")), F.lit(0)).alias(name)
    counted, folder = store_table(
        urls.groupBy("host", "path").agg(F.count("*").alias("urls"), count(F.col("bad"), "bad"), count(~F.col("bad"), "good"))
    )
    all_bad, all_good = counted.agg(F.sum("bad"), F.sum("good")).first()
    above = (all_bad or 0) / ((all_bad or 0) + (all_good or 0) or 1)
    hosts = counted.groupBy("host").agg(((F.sum("bad") + PRIOR_URLS * above) / (F.sum("bad") + F.sum("good") + PRIOR_URLS)).alias("purity"))
    begun = counted.join(hosts, "host").withColumns({"segments": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.lit("")})
    # Stored, or the counts below would be taken where the join has put each host: all of its rows in one task.
    judged, begun_folder = store_table(begun)
    drop_table(spark, folder)
    folder = begun_folder
    for level in range(DEPTH):
        if judged.where(F.size("segments") > level).isEmpty():
            break
        deeper, next_folder = store_table(one_level_down(judged, level))
        drop_table(spark, folder)
        judged, folder = deeper, next_folder
    judged = materialize(judged.select("host", "path", "template", "purity"))
    drop_table(spark, folder)
    return judged


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `verdict`, `template` and `purity` for each `url`.

    The longest fitting rule decides. URLs that no rule fits are blocked if more than the share REJECT of their
    path template is bad; the templates learn from the URLs that the rules decide. A null url, or one without `://`,
    has an empty host and path and is judged like any other. Input columns with one of these names are replaced.
    """
    host, path = url_parts(pages["url"])
    made = ("host", "path", "rule", "verdict", "template", "purity")
    parts = pages.select("*", F.struct(host.alias("host"), path.alias("path")).alias("url parts")).drop(*made)
    parts = parts.withColumn("url rule", fitting_rule(F.col("url parts.host"), F.col("url parts.path"), rules))
    found = path_templates(parts.select("url parts.*", (F.col("url rule.verdict") == BLOCK).alias("bad")))
    found = found.select(F.struct("host", "path").alias("url parts"), F.struct("template", "purity").alias("url template"))
    judged = parts.join(found, "url parts")
    by_template = F.when(F.col("url template.purity") > REJECT, BLOCK).otherwise(ALLOW)
    own = [F.col(f"`{c}`") for c in pages.columns if c not in made]
    return judged.select(
        *own, "url parts.*", F.col("url rule.rule").alias("rule"), F.coalesce("url rule.verdict", by_template).alias("verdict"), "url template.*"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by its URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
