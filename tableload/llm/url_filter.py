"""Accepting or blocking URLs by rules and, beyond them, by templates of their paths.

Every host gets a tree of path templates. A path segment stays in a template where it
is common at its place on that host, and becomes ``*`` where it varies (numbers,
titles). Sibling templates that differ in their last fixed segment are merged where
their labelled pages do not tell them apart, level by level until none are left to
merge. A template is rejected where the smoothed
share of poor pages among its labelled ones is over one half. Everything runs on
Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.sizes import broadcast_if_small
from tableload.sources.scratch import ensure_checkpoint_dir

#: A segment is fixed where at least this share of its host's paths have it at its place, and this many.
FIXED_SHARE, FIXED_PAGES = 0.02, 5
#: Labelled pages that the smoothing adds, poor ones at the corpus's own rate.
PRIOR_PAGES = 10


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lowered; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else NULL.

    A rule such as ``example.com/news/`` fits its host with all subdomains, for
    paths that start with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path and more) with a column ``template``, an array of fixed segments and ``*``."""
    cut = pages.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    placed = cut.select("host", F.posexplode("segments").alias("place", "segment")).groupBy("host", "place", "segment").count()
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = placed.where(F.col("count") >= FIXED_PAGES).join(totals, "host").where(F.col("count") >= FIXED_SHARE * F.col("pages"))
    # At most 1 / FIXED_SHARE segments a place.
    fixed = common.groupBy("host").agg(F.collect_set(F.concat_ws("/", "place", "segment")).alias("fixed"))
    joined = cut.join(broadcast_if_small(fixed), "host", "left")
    template = F.transform("segments", lambda s, i: F.when(F.array_contains("fixed", F.concat_ws("/", i, s)), s).otherwise("*"))
    return joined.withColumn("template", template).drop("segments", "fixed")


def _merged(branches: DataFrame) -> DataFrame:
    """``branches`` (host, template, branch, labelled, poor) with similar siblings under one ``branch``."""
    last = F.array_max(F.transform("branch", lambda s, i: F.when(s != "*", i).otherwise(-1)))
    parent = F.transform("branch", lambda s, i: F.when(i == F.col("last"), "*").otherwise(s))
    nodes = branches.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("poor").alias("b"))
    nodes = nodes.withColumn("last", last).withColumn("parent", parent)
    known = nodes.where("n > 0").groupBy("host", "parent").agg(
        F.sum("n").alias("all_n"), F.sum("b").alias("all_b"), F.sum(F.col("b") * F.col("b") / F.col("n")).alias("squares"), (F.count("*") - 1).alias("freedom"))
    # Chi-squared for equal shares of poor pages, against its mean and two standard deviations.
    rate = F.col("all_b") / F.col("all_n")
    spread = F.col("squares") - F.col("all_b") * rate
    similar = known.where(spread <= rate * (1 - rate) * (F.col("freedom") + 2 * F.sqrt(2 * F.col("freedom"))) + 1e-9).select("host", "parent", F.lit(True).alias("similar"))
    moved = nodes.join(similar, ["host", "parent"], "left").select("host", "branch", F.when(F.col("similar"), F.col("parent")).otherwise(F.col("branch")).alias("to"))
    return branches.join(moved, ["host", "branch"]).select("host", "template", F.col("to").alias("branch"), "labelled", "poor")


def merge_branches(branches: DataFrame) -> DataFrame:
    """``branches`` merged until nothing changes; every pass that changes any leaves fewer fixed segments."""
    ensure_checkpoint_dir(branches.sparkSession)
    fixed = F.sum(F.size(F.filter("branch", lambda s: s != "*")))
    branches = branches.checkpoint()
    left = branches.agg(fixed).first()[0]
    while left:
        branches = _merged(branches).checkpoint()
        before, left = left, branches.agg(fixed).first()[0]
        if left == before:
            break
    return branches


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    ``labels`` (page_id, poor) marks some pages as poor or not; ``rules`` maps rules
    such as ``example.com/news/`` to ``block`` or ``allow`` and goes first. Returns
    page_id, host, path, rule (NULL where none fits), template and verdict. A NULL url,
    or one without ``://``, has an empty host and path and is judged like the others
    of that kind. Repeated rows all stay; a page labelled twice counts as poor if any
    label says so. Without labels, what no rule blocks is allowed.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    placed = with_templates(parts)
    marks = labels.where("page_id is not null and poor is not null").groupBy("page_id").agg(F.max(F.col("poor").cast("int")).alias("poor"))
    counted = placed.join(marks, "page_id", "left").groupBy("host", "template").agg(F.count("poor").alias("labelled"), F.coalesce(F.sum("poor"), F.lit(0)).alias("poor"))
    branches = merge_branches(counted.withColumn("branch", F.col("template")))
    rate = marks.agg(F.coalesce(F.avg("poor"), F.lit(0.0)).alias("rate"))
    purity = branches.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("poor").alias("b")).join(F.broadcast(rate))
    rejected = purity.where((F.col("b") + PRIOR_PAGES * F.col("rate")) / (F.col("n") + PRIOR_PAGES) > 0.5).select("host", "branch")
    poor = branches.join(rejected, ["host", "branch"]).select("host", "template", F.lit("block").alias("judged"))
    fit = rule_for(F.col("host"), F.col("path"), rules)
    choice = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.col("judged"), F.lit("allow"))
    return placed.join(broadcast_if_small(poor), ["host", "template"], "left").withColumn("rule", fit).select(
        "page_id", "host", "path", "rule", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), choice.alias("verdict"))
