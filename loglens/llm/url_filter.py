"""URL filter: listed rules first, then templates learned from what the rules label.

The paths of each host form a tree of segments. Segments that look like ids
become wildcards, and so do branches whose share of blocked and allowed URLs is
statistically like that of the host's URLs at that level; a branch that differs
keeps its name. Each leaf is a template such as ``shop.example/de/*``. A
template is rejected if enough of its labelled URLs are blocked. Everything is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.decontamination import LOWER, UPPER
from loglens.session import stored

# Numbers, dates, hexadecimal ids and UUIDs, with or without a file ending.
VARIABLE_SEGMENT = r"^([0-9][0-9_.-]*|[0-9a-fA-F]{8,}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(\.[A-Za-z0-9]{1,5})?$"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _first_fit(host: Column, path: Column, rules: dict[str, str], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last wrapped is asked first: the longest
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _unlike_siblings(kind: str, z: float) -> Column:
    """Two-proportion test of a branch against the rest of its level; a branch without siblings isn't unlike them."""
    rest = F.col("level_n") - F.col("n")
    pooled = F.col(f"level_{kind}") / F.col("level_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.greatest(rest, F.lit(1))))
    gap = F.abs(F.col(kind) / F.col("n") - (F.col(f"level_{kind}") - F.col(kind)) / F.greatest(rest, F.lit(1)))
    return (rest > 0) & (gap > z * error)


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", depth: int = 3, z: float = 2.0, smoothing: float = 2.0,
               unlabelled_weight: float = 0.25, reject_from: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (block or allow) to every row.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``; a rule fits its host
    and all subdomains where the path starts with the rule's, and the longest
    wins. Its verdict is final and labels the URL. Other URLs get their
    template's: block if ``purity`` reaches ``reject_from``. Purity is the share of
    blocked URLs, smoothed by ``smoothing`` URLs that are half blocked; URLs
    without label count as a quarter of an allowed one. Segments beyond ``depth``
    are one wildcard. Columns of the added names in ``pages`` are replaced.
    """
    url = F.col(url_col)
    urls = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    urls = urls.withColumns({
        "rule": _first_fit(F.col("host"), F.col("path"), rules, lambda rule: rule),
        "__label": _first_fit(F.col("host"), F.col("path"), rules, rules.get),
    })
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shapes = F.transform(F.slice(segments, 1, depth), lambda s: F.when(s.rlike(VARIABLE_SEGMENT), "*").otherwise(s))
    deeper = F.when(F.size(segments) > depth, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    urls = urls.withColumn("__shape", F.array_join(F.concat(shapes, deeper), "/"))

    # One row per host and path shape from here on, however many URLs a host has.
    tree = urls.groupBy("host", "__shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("__label") == "block").alias("blocked"), F.count_if(F.col("__label") == "allow").alias("allowed"),
    ).withColumn("template", F.col("host"))
    sums = [F.sum(c).alias(c) for c in ("n", "blocked", "allowed")]
    for level in range(depth):
        tree = stored(tree, "url_tree")  # used three times below
        tree = tree.withColumn("segment", F.coalesce(F.get(F.split("__shape", "/"), F.lit(level)), F.lit("")))
        branches = tree.groupBy("template", "segment").agg(*sums)
        levels = branches.groupBy("template").agg(*[F.sum(c).alias(f"level_{c}") for c in ("n", "blocked", "allowed")])
        named = (
            branches.join(levels, "template").where(_unlike_siblings("blocked", z) | _unlike_siblings("allowed", z))
            .select("template", "segment", F.lit(True).alias("named"))
        )
        step = F.when(F.col("named") | (F.col("segment") == ""), F.col("segment")).otherwise("*")
        tree = tree.join(named, ["template", "segment"], "left").withColumn("template", F.concat_ws("/", "template", step)).drop("named", "segment")
    tree = stored(tree, "url_tree")
    labelled = F.col("blocked") + F.col("allowed") + unlabelled_weight * (F.col("n") - F.col("blocked") - F.col("allowed"))
    purity = tree.groupBy("template").agg(*sums).select("template", ((F.col("blocked") + smoothing / 2) / (labelled + smoothing)).alias("purity"))
    judged = tree.select("host", "__shape", "template").join(purity, "template")
    return urls.drop("template", "purity", "verdict").join(judged, ["host", "__shape"]).withColumn(
        "verdict", F.coalesce("__label", F.when(F.col("purity") >= reject_from, "block").otherwise("allow")),
    ).drop("__shape", "__label")
