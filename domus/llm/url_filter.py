"""URL verdicts from host and path rules, and from a tree of path templates where no rule fits.

Under each host, paths are reduced to templates: a segment with a digit becomes a wildcard. The tree
grows from the host down, as deep as labelled pages reach. Every node counts the labelled pages below it
and how many of them are bad. A segment whose share of bad pages differs from that above it beyond
chance is a branch of its own, however many others there are; the rest, also those with too few labelled
pages for a test, are merged into one branch. A template is rejected by the share of the deepest node on
its way that differs, smoothed towards the share of all labelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

WILDCARD = "*"
FEWEST_PAGES = 5
SMOOTHING = 8
REJECTED_SHARE = 0.5
DEVIATIONS = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written host/path, that fits: its host or a subdomain, and a path it starts."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, _, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit("/" + start))
        found.insert(0, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _segments(path: Column) -> Column:
    """The segments of a path; those with a digit are wildcards."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))


def _differs(n: Column, bad: Column, usual: Column) -> Column:
    """Whether the bad share of n pages is further from the usual one than chance would have it."""
    spread = F.sqrt(F.greatest(usual * (1 - usual), F.lit(0.01)) / n)
    return (n >= FEWEST_PAGES) & (F.abs(F.try_divide(bad, n) - usual) > DEVIATIONS * spread)


def rejected_templates(paths: DataFrame) -> DataFrame:
    """Those of the paths to reject, from their host, segments and bad (0, 1, or null if not labelled)."""

    def with_totals(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("node").agg(F.sum("n").alias("node_n"), F.sum("bad").alias("node_bad"))
        return rows.join(totals, "node")

    rows = paths.groupBy("host", "segments").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    rows = with_totals(rows.withColumn("node", F.array("host"))).where("node_n > 0")
    rows = rows.withColumn("judged", F.struct(F.col("node_n").alias("n"), F.col("node_bad").alias("bad"))).checkpoint()
    overall = rows.agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("share"))
    ended, level = [], 0
    usual = F.col("judged.bad") / F.col("judged.n")
    while True:
        # A node with too few labelled pages can have no branch that is tested.
        deeper = (F.size("segments") > level) & (F.col("node_n") >= FEWEST_PAGES)
        ended.append(rows.where(~deeper).select("host", "segments", "judged"))
        rows = rows.where(deeper).select("host", "segments", "n", "bad", "node", "judged", F.get("segments", F.lit(level)).alias("segment"))
        if rows.isEmpty():
            break
        branches = rows.groupBy("node", "segment", "judged").agg(F.sum("n").alias("own_n"), F.sum("bad").alias("own_bad"))
        branches = branches.where(_differs(F.col("own_n"), F.col("own_bad"), usual)).select("node", "segment", F.col("segment").alias("own"))
        rows = rows.join(branches, ["node", "segment"], "left")
        # No segment is empty, so the merged ones can't be taken for one of the others.
        rows = with_totals(rows.withColumn("node", F.concat("node", F.array(F.coalesce("own", F.lit(""))))).drop("segment", "own"))
        found = F.struct(F.col("node_n").alias("n"), F.col("node_bad").alias("bad"))
        rows = rows.withColumn("judged", F.when(_differs(F.col("node_n"), F.col("node_bad"), usual), found).otherwise(F.col("judged"))).checkpoint()
        level += 1
    share = (F.col("judged.bad") + SMOOTHING * F.col("share")) / (F.col("judged.n") + SMOOTHING)
    return reduce(DataFrame.union, ended).join(F.broadcast(overall)).where(share > REJECTED_SHARE).select("host", "segments")


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, *, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, rule and verdict (allow or block) of each page.

    ``rules`` maps host/path to a verdict; the longest that fits decides. ``labelled`` has url and bad
    (0 or 1; other values are ignored). Where no rule fits, pages of rejected templates are blocked
    and all others, also those without labels or host, are allowed. Rows are judged one by one,
    whatever their ids; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select("id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    known = labelled.where("bad in (0, 1)").select(host.alias("host"), _segments(path).alias("segments"), F.col("bad").cast("long").alias("bad"))
    unknown = rows.select("host", _segments(F.col("path")).alias("segments"), F.lit(None).cast("long").alias("bad"))
    rejected = rejected_templates(known.union(unknown)).select(F.col("host").alias("bad_host"), F.col("segments").alias("bad_segments"))
    rows = rows.withColumn("segments", _segments(F.col("path")))
    rows = rows.join(rejected, (F.col("host") == F.col("bad_host")) & (F.col("segments") == F.col("bad_segments")), "left")
    own = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    verdict = F.coalesce(own, F.when(F.col("bad_host").isNotNull(), "block"), F.lit("allow"))
    return rows.select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"))
