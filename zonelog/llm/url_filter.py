"""Judge page URLs by host rules and by what labelled pages of their path template say.

The paths of a host form a tree of segments. Segments with a digit, and those
that hold a small share of the pages below their node, become wildcards, so
pages made from one template share a branch. That share stays the same when
more pages come in. Segments that a rule names stay as they are. A branch whose
labels do not differ from those of the branch above it, or that has none, counts
with that one. Branches below one node that differ from it alike are merged. A
template is rejected if the smoothed share of good pages among its labelled
ones is low. Labels come from the pages' own text. Everything is built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from zonelog.llm.quality_rules import passes_policy, rule_ledger
from zonelog.llm.tables import stored
from zonelog.sources.tables import load_table

#: Host with its path prefix, and the verdict on pages below it.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Scripts, styles, comments and tags; one that never ends reaches to the end of the page.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[/!?a-z][^>]*>?"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for a null or one without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        below = (host == name) | F.endswith(host, F.lit("." + name))
        found.append(F.when(below & F.startswith(path, F.lit(slash + rest)), rule))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _alike(good: Column, n: Column, other_good: Column, other_n: Column, least_gap: float) -> Column:
    """Whether two branches' shares of good pages may be equal; true if one has no labels."""
    both = F.try_divide(good + other_good, n + other_n)
    spread = F.sqrt(both * (1 - both) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), other_n)))
    gap = F.abs(F.try_divide(good, n) - F.try_divide(other_good, other_n))
    return F.coalesce(gap <= least_gap * spread, F.lit(True))


def _fold_labels(steps: Column, least_gap: float) -> Column:
    """Labels of the lowest branch that differs from the one above it."""

    def lower(above: Column, here: Column) -> Column:
        alike = _alike(above["good"], above["n"], here["good"], here["n"], least_gap)
        return F.when(alike, above).otherwise(here)

    return F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), steps[0], lower)


def _branch(levels: WindowSpec) -> Column:
    """A key of fixed size for the segments on ``levels`` of a path."""
    halves = [F.bit_xor(F.xxhash64(F.lit(i), F.col("level"), F.col("segment"))).over(levels) for i in (0, 1)]
    return F.struct(*[F.coalesce(half, F.lit(0).cast("long")).alias(f"h{i}") for i, half in enumerate(halves)])


def _merged_siblings(branches: DataFrame, least_gap: float) -> DataFrame:
    """``branches`` with the labels of all siblings that differ from their node in the same way."""
    node = ["host", "level", "above"]
    parents = branches.select(
        "host", (F.col("level") + 1).alias("level"), F.col("branch").alias("above"),
        F.col("good").alias("node_good"), F.col("n").alias("node_n"),
    )
    alike = _alike(F.col("good"), F.col("n"), F.col("node_good"), F.col("node_n"), least_gap)
    better = F.try_divide("good", "n") > F.try_divide("node_good", "node_n")
    sided = stored(
        branches.join(parents, node, "left").select(*node, "branch", "good", "n", F.when(~alike, better).alias("better")),
        "url-sided-branches",
    )
    groups = stored(
        sided.where("better IS NOT NULL").groupBy(*node, "better").agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n")),
        "url-siblings",
    )
    joins = F.col("all_n").isNotNull() & _alike(F.col("good"), F.col("n"), F.col("all_good"), F.col("all_n"), least_gap)
    return sided.join(groups, [*node, "better"], "left").select(
        "host", "level", "branch",
        F.when(joins, F.col("all_good")).otherwise(F.col("good")).alias("good"),
        F.when(joins, F.col("all_n")).otherwise(F.col("n")).alias("n"),
    )


def page_labels(pages: DataFrame) -> DataFrame:
    """``page_id, good`` for ``pages`` (page_id, html): whether the text passes the quality rules.

    Pages without any text have no label.
    """
    text = F.regexp_replace(F.regexp_replace("html", MARKUP, " "), "&#?\\w+;", "_")
    ledger = rule_ledger(pages.select("page_id", text.alias("text")))
    return ledger.where("ledger.n_words > 0").select("page_id", passes_policy().alias("good"))


def template_purity(
    pages: DataFrame,
    named: Collection[str] = (),
    least_share: float = 0.02,
    prior: float = 0.8,
    weight: float = 5.0,
    least_gap: float = 1.96,
) -> DataFrame:
    """``host, shape, template, purity`` for every path shape among ``pages``.

    ``pages`` has ``host``, ``path`` and ``good`` (boolean; null if the page has
    no label). ``shape`` is the ``shape_key`` of the path. Segments with less than
    ``least_share`` of the pages below their node become one wildcard, except
    those in ``named``.
    ``purity`` is the share of good pages with ``weight`` more pages at
    ``prior``, so a host without labels has the prior itself.

    A path takes one row for each segment. Branches go by keys of fixed size, so
    the work grows with a path's length and no faster.
    """
    count = lambda x: F.sum(F.when(x, 1.0).otherwise(0.0))
    shapes = pages.groupBy("host", F.array_join(path_shape(F.col("path"), named), "/").alias("joined")).agg(
        F.count("*").alias("pages"), count(F.col("good")).alias("good"), count(F.col("good").isNotNull()).alias("n")
    ).select("host", F.sha2("joined", 256).alias("shape"), F.split("joined", "/").alias("segments"), "pages", "good", "n")
    path = Window.partitionBy("host", "shape").orderBy("level")
    here = path.rowsBetween(Window.unboundedPreceding, 0)
    before = path.rowsBetween(Window.unboundedPreceding, -1)
    # Level 0 is the host itself.
    parts = shapes.select(
        "host", "shape", "pages", "good", "n", F.posexplode(F.concat(F.array(F.lit("")), "segments")).alias("level", "segment")
    )
    parts = stored(parts.withColumn("above", _branch(before)), "url-parts")
    node = ["host", "level", "above"]
    held = stored(parts.groupBy(*node, "segment").agg(F.sum("pages").alias("held")), "url-segments")
    nodes = stored(held.groupBy(*node).agg(F.sum("held").alias("all")), "url-nodes")
    rare = stored(
        held.where(~F.col("segment").isin(*named)).join(nodes, node)
        .where(F.col("held") < least_share * F.col("all")).select(*node, "segment", F.lit("*").alias("wild")),
        "url-rare-segments",
    )
    general = parts.join(rare, [*node, "segment"], "left").select(
        "host", "shape", "level", F.coalesce("wild", "segment").alias("segment"), "good", "n"
    )
    levels = stored(general.withColumns({"branch": _branch(here), "above": _branch(before)}), "url-templates")
    branches = stored(levels.groupBy(*node, "branch").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "url-branches")
    merged = stored(_merged_siblings(branches, least_gap), "url-merged-branches")
    steps = levels.select("host", "shape", "level", "segment", "branch").join(merged, ["host", "level", "branch"]).groupBy(
        "host", "shape"
    ).agg(F.sort_array(F.collect_list(F.struct("level", "segment", "good", "n"))).alias("steps"))
    template = F.array_join(F.slice("steps.segment", F.lit(2), F.size("steps")), "/")
    told = steps.select("host", "shape", template.alias("template"), F.explode(F.array(_fold_labels(F.col("steps"), least_gap))).alias("x"))
    purity = (F.col("x.good") + weight * prior) / (F.col("x.n") + weight)
    return told.select("host", "shape", "template", purity.alias("purity"))


def path_shape(path: Column, named: Collection[str] = ()) -> Column:
    """The path's segments, with ``*`` for those that hold a digit and are not in ``named``."""
    segments = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.transform(segments, lambda x: F.when(x.rlike("[0-9]") & ~x.isin(*named), "*").otherwise(x))


def shape_key(segments: Column) -> Column:
    """A short key for the segments of ``path_shape``."""
    return F.sha2(F.array_join(segments, "/"), 256)


def judged_pages(
    pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None, least_purity: float = 0.5
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    The longest rule that fits decides. Other pages are blocked if their path
    template's purity is below ``least_purity``, by the ``labels`` (page_id, good)
    of pages; without labels they are allowed. Conflicting labels of a page count
    as no label. Null URLs and URLs without ``://`` have
    an empty host and path and are judged like others; repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    placed = placed.withColumn("rule", rule)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    if labels is None:
        return placed.withColumn("verdict", F.coalesce(verdict, F.lit("allow")))
    clear = labels.groupBy("page_id").agg(F.min("good").alias("good"), F.max("good").alias("most"))
    labelled = placed.join(clear.where("good = most").select("page_id", "good"), "page_id", "left")
    named = sorted({x for rule in rules for x in rule.split("/")[1:] if x})
    purity = template_purity(labelled.select("host", "path", "good"), named)
    bad = stored(
        purity.where(F.col("purity") < least_purity).select("host", "shape", F.lit("block").alias("found")), "rejected-templates"
    )
    judged = placed.withColumn("shape", shape_key(path_shape(F.col("path"), named))).join(bad, ["host", "shape"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict, "found", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits and whether it may be used."""
    pages = load_table(spark, data_dir, "pages")
    return judged_pages(pages.select("page_id", "url"), RULES, page_labels(pages))
