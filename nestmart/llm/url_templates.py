"""URL filtering by rules and by what is known of similar paths.

Explicit rules decide the URLs that they fit.  The paths of each host form a tree: segments
with digits, and levels with many different segments, become wildcards, so a few templates
stand for all pages.  Judged URLs label the templates.  Going down the tree, a branch whose
share of blocked pages doesn't differ from that of its parent is pooled with its siblings of
the same kind, and every share is smoothed towards the level above.  Templates that are
mostly blocked are blocked for all their pages, but never because of other branches alone
from which they were told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmart.llm.storage import stored

#: Levels of a path that the tree always tells apart; it goes deeper while judged pages of one branch differ.
LEVELS = 3
#: A level with more different segments than this is a variable.
MAX_BRANCHES = 20
#: Branches differ from their parent beyond so many standard errors.
DIFFERS = 2.0
#: How many labelled pages the share of the level above counts for.
PRIOR_PAGES = 5.0

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and start of the path, that fits; or null.

    A rule fits its host and all its subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The segments of a path; one with a digit is a variable."""
    segments = F.split(F.regexp_replace(path, "^/+|/+$", ""), "/")
    return F.transform(segments, lambda segment: F.regexp_replace(segment, "^.*[0-9].*$", "*"))


def _with_branches(shapes: DataFrame, levels: int, max_branches: int) -> tuple[DataFrame, list[str]]:
    """The shapes with ``branch_1``, ``branch_2`` and so on, wildcards where a level is wide; the tree's keys.

    After ``levels`` the tree ends where no branch with longer paths has both blocked and
    allowed pages.
    """
    keys = ["host"]
    while True:
        depth = len(keys)
        segment = F.coalesce(F.get("segments", F.lit(depth - 1)), F.lit(""))
        wide = shapes.groupBy(keys).agg((F.count_distinct(segment) > max_branches).alias("wide"))
        branch = F.when(F.col("wide"), "*").otherwise(segment)
        shapes = stored(shapes.join(wide, keys).withColumn(f"branch_{depth}", branch).drop("wide"))
        keys.append(f"branch_{depth}")
        if depth < levels:
            continue
        known = shapes.groupBy(keys).agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"), F.max(F.size("segments")).alias("longest"))
        if known.where((F.col("b") > 0) & (F.col("b") < F.col("n")) & (F.col("longest") > depth)).isEmpty():
            return shapes, keys


def blocked_shares(templates: DataFrame, keys: list[str], max_inherited: float = 0.5) -> DataFrame:
    """The templates with ``share``, their smoothed share of blocked pages.

    ``keys`` are the columns from the root of the tree to its leaves; ``labelled`` and ``bad``
    count the judged pages of each row and the blocked ones among them.  A branch that has no
    judged pages, nor has any sibling that it is pooled with, takes the share of the level
    above, but ``max_inherited`` at most.
    """
    total = templates.agg(F.sum("labelled"), F.sum("bad")).first()
    # What is known of other hosts alone blocks nothing.
    templates = templates.withColumn("share", F.lit(min(total[1] / total[0], max_inherited) if total[0] else 0.0))
    for depth in range(1, len(keys) + 1):
        node, parent = keys[:depth], keys[: depth - 1]
        branches = templates.groupBy(node).agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"), F.max("share").alias("above"))
        spread = F.greatest(F.col("above") * (1 - F.col("above")), F.lit(0.01))
        apart = F.abs(F.col("b") - F.col("n") * F.col("above")) > DIFFERS * F.sqrt(F.col("n") * spread)
        branches = branches.withColumn("apart", apart)
        n, b, inherited = F.col("n"), F.col("b"), F.col("above")
        if parent:
            alike = ~F.col("apart")
            pooled = branches.groupBy(parent).agg(
                F.sum("n").alias("parent_n"), F.sum(F.when(alike, n)).alias("pool_n"), F.sum(F.when(alike, b)).alias("pool_b")
            )
            branches = branches.join(pooled, parent)
            n, b = F.when(alike, F.col("pool_n")).otherwise(n), F.when(alike, F.col("pool_b")).otherwise(b)
            # Below a branch without judged pages nothing was told apart.
            inherited = F.when(F.col("parent_n") > 0, F.least(inherited, F.lit(max_inherited))).otherwise(inherited)
        own = F.when(n == 0, inherited).otherwise((b + PRIOR_PAGES * F.col("above")) / (n + PRIOR_PAGES)).alias("share")
        templates = stored(templates.drop("share").join(branches.select(*node, own), node))
    return templates


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_column: str = "page_id",
    url_column: str = "url",
    levels: int = LEVELS,
    max_branches: int = MAX_BRANCHES,
    max_blocked_share: float = 0.5,
) -> DataFrame:
    """(id, host, path, rule, verdict, blocked_share) of every page.

    ``rules`` maps rules such as ``example.org/private/`` to ``allow`` or ``block``; the
    longest that fits a URL decides.  URLs without a rule are blocked if their template's
    share of blocked pages is above ``max_blocked_share``.

    A null URL, or one without ``://``, has an empty host and path, which are a template like
    any other.  Repeated rows get the same verdict.  Other columns are ignored.
    """
    block = [rule for rule, verdict in rules.items() if verdict == "block"]
    urls = pages.select(
        F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    ).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = urls.withColumn("segments", _segments(F.col("path"))).withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(block).cast("int")))
    shapes = stored(
        judged.groupBy("host", "segments").agg(F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    )
    shares = blocked_shares(*_with_branches(shapes, levels, max_branches), min(0.5, max_blocked_share))
    bad = F.coalesce(F.col("blocked") == 1, F.col("share") > max_blocked_share)
    return judged.join(shares.select("host", "segments", "share"), ["host", "segments"]).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.when(bad, "block").otherwise("allow").alias("verdict"),
        F.col("share").alias("blocked_share"),
    )
