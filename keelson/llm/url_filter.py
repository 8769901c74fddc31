"""Filter URLs by rules and, where no rule applies, by path templates.

The pages that rules judge teach what the other pages of a host are like. Paths
form a tree for each host. Segments that vary from page to page become
wildcards: numbers and codes by their form, others because their parent has many
different children and each is rare. Sibling branches whose shares of blocked pages
do not differ significantly are merged. A template is rejected when the share of
blocked pages among the judged ones of its group is above one half. That share is
smoothed towards what the other siblings and the branches above let one expect,
which alone decides where no page is judged: a branch goes when most of at least
three judged siblings are blocked, and is allowed without evidence.

Templates reach one segment deeper than the longest rule, and three segments at
least: pages that differ only further down are judged alike by every rule.

All steps are column expressions, joins and aggregations. The tree is built from
one row for each distinct template, not from pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.sinks import write_new_table

#: Segments of a path that templates tell apart, at least.
LEAST_LEVELS = 3
MANY_CHILDREN = 20
#: Pages that every template is taken to have besides its judged ones.
PRIOR_PAGES = 1.0
#: Siblings like the branches above that every branch is taken to have besides its judged ones.
PRIOR_BRANCHES = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Numbers, and codes that hold a run of digits or are very long.
_VARIABLE = "^[0-9]+([.][A-Za-z0-9]+)?$|[0-9]{3}|^.{33}"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL with ``://``, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.

    A rule is a host followed by the start of a path, such as ``example.com/en/``.
    It fits the host itself and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _template_tree(spark: SparkSession, paths: DataFrame, levels: int) -> DataFrame:
    """``(host, segments, template, blocked_share)`` for each distinct path of segments.

    ``paths`` has ``host, segments, judged, blocked, pages``.
    """
    tree = paths.withColumn("template", F.slice("segments", 1, levels))
    for level in range(1, levels + 1):
        parent, child = F.slice("template", 1, level - 1), F.try_element_at("template", F.lit(level))
        tree = tree.withColumn("parent", parent).withColumn("child", child)
        children = tree.where("child is not null").groupBy("host", "parent", "child").agg(F.sum("pages").alias("own"))
        parents = write_new_table(spark, children.groupBy("host", "parent").agg(
            F.count("*").alias("children"), F.sum("own").alias("total")).where(F.col("children") > MANY_CHILDREN),
            "template-parents")
        rare = write_new_table(spark, children.join(parents, ["host", "parent"]).where(
            F.col("own") * MANY_CHILDREN < F.col("total")).select(
            "host", "parent", "child", F.lit(True).alias("rare")), "template-wildcards")
        rest = F.slice("template", level + 1, levels)
        tree = tree.join(rare, ["host", "parent", "child"], "left").withColumn(
            "template", F.when(F.col("rare"), F.concat("parent", F.array(F.lit("*")), rest))
            .otherwise(F.col("template"))).drop("parent", "child", "rare")
    tree = write_new_table(spark, tree, "template-tree")

    # A page that ends at a branch is told apart from those further down.
    ends = F.when(F.size("template") < levels, F.concat("template", F.array(F.lit("")))).otherwise(F.col("template"))
    tree = write_new_table(spark, tree.withColumn("branch", ends), "template-tree")
    shares = _blocked_shares(spark, tree.groupBy("host", "branch").agg(
        F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")), levels)
    return write_new_table(spark, tree.select("host", "segments", "template", "branch").join(
        shares, ["host", "branch"]).drop("branch"), "templates")


def _blocked_shares(spark: SparkSession, leaves: DataFrame, levels: int) -> DataFrame:
    """``(host, branch, blocked_share)`` of the tree's branches, from the root down.

    ``leaves`` has ``host, branch, judged, blocked``. Wildcards leave a branch about
    MANY_CHILDREN children at most, so siblings are compared in one small window.
    """
    siblings = Window.partitionBy("host", "parent")
    by_share = siblings.orderBy(F.col("blocked") / F.col("judged"), "child")
    expected = leaves.select("host", F.array().cast("array<string>").alias("parent"), F.lit(0.0).alias("above")).distinct()
    found = []
    for level in range(1, levels + 1):
        nodes = leaves.where(F.size("branch") >= level).groupBy(
            "host", F.slice("branch", 1, level - 1).alias("parent"), F.element_at("branch", level).alias("child")).agg(
            F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")).join(expected, ["host", "parent"])
        # Siblings in the order of their shares form a group up to the first one that
        # differs from its neighbour by more than two standard errors.
        judged, blocked = F.col("judged"), F.col("blocked")
        last_judged, last_blocked = F.lag("judged").over(by_share), F.lag("blocked").over(by_share)
        common = (blocked + last_blocked) / (judged + last_judged)
        error = F.sqrt(common * (1 - common) * (1 / judged + 1 / last_judged))
        differs = F.coalesce(blocked / judged - last_blocked / last_judged > 2 * error, F.lit(False)).cast("int")
        known = nodes.where("judged > 0").withColumn("differs", differs).withColumn("alike", F.sum("differs").over(by_share))
        group = Window.partitionBy("host", "parent", "alike")
        known = known.withColumns({"all_judged": F.sum("judged").over(group), "all_blocked": F.sum("blocked").over(group)})
        nodes = known.drop("differs", "alike").unionByName(nodes.where("judged = 0"), allowMissingColumns=True)
        # What the other judged siblings, and the branches above, let one expect of each branch.
        own = F.col("all_blocked") / (F.col("all_judged") + PRIOR_PAGES)
        others = F.sum("own").over(siblings) - F.coalesce("own", F.lit(0.0))
        count = F.count("own").over(siblings) - F.col("own").isNotNull().cast("int")
        nodes = nodes.withColumn("own", own).withColumn("expected", (
            F.coalesce(others, F.lit(0.0)) + PRIOR_BRANCHES * F.col("above")) / (count + PRIOR_BRANCHES))
        share = (F.col("all_blocked") + PRIOR_PAGES * F.col("expected")) / (F.col("all_judged") + PRIOR_PAGES)
        nodes = write_new_table(spark, nodes.select(
            "host", F.concat("parent", F.array("child")).alias("branch"), "expected",
            F.coalesce(share, "expected").alias("blocked_share")), "template-shares")
        expected = nodes.select("host", F.col("branch").alias("parent"), F.col("expected").alias("above"))
        found.append(nodes.drop("expected"))
    return reduce(DataFrame.unionByName, found)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` for each input row.

    ``rules`` are pairs of a rule and ``allow`` or ``block``. Where none fits, the
    page's template decides. Null URLs and those without ``://`` have an empty host
    and path and are judged like one host's pages.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", F.transform(parts, lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s)))
    paths = write_new_table(spark, judged.groupBy("host", "segments").agg(
        F.count("match").alias("judged"), F.count_if(F.col("match.verdict") == "block").alias("blocked"),
        F.count("*").alias("pages")), "url-paths")
    deepest = max((sum(s != "" for s in rule.split("/")[1:]) for rule, _ in rules), default=0)
    templates = _template_tree(spark, paths, max(LEAST_LEVELS, deepest + 1))
    verdict = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return judged.join(templates, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", verdict).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share")
