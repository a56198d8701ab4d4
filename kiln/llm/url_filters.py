"""Which web pages to leave out, judged by their addresses.

A short list of rules decides first. What the rules say of a site's other pages then
decides the rest: the paths of each host form a tree of templates, in which segments
that vary from page to page are wildcards. Branches whose pages are judged alike are
merged, and a template is rejected when nearly all its pages are known to be unwanted.
Everything is built from column expressions and grouped tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import ascii_lower, spread_join
from kiln.tables import read_table

# Verdict, host and start of the path: a rule covers its host and all subdomains, and the longest one wins.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
# A segment is fixed if at least this share of the host's pages, and this many, have it at its place.
FIXED_SHARE, FIXED_PAGES = 0.05, 3
# A page without a verdict, and so many pages that nobody saw, count as half unwanted; a template goes at this purity.
UNSEEN_PAGES, UNKNOWN, REJECTED = 4, 0.5, 0.9


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty for a null or one without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return ascii_lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, start = rule.split("/", 1)
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def fixed_segments(pages: DataFrame) -> DataFrame:
    """Per host, the ``(pos, segment)`` pairs that many of its pages share.

    They come from a sketch of the most frequent segments per place, which merges map-side;
    its counts are exact up to some thousand different segments and off by under 0.1% beyond.
    """
    most = int(1 / FIXED_SHARE)
    places = pages.select("host", F.posexplode("segments").alias("pos", "segment")).groupBy("host", "pos").agg(
        F.expr(f"approx_top_k(segment, {most}, 8192)").alias("top"), F.count(F.lit(1)).alias("n"))
    enough = F.greatest(F.col("n") * FIXED_SHARE, F.lit(FIXED_PAGES))
    kept = places.select("host", "pos", F.explode(F.filter("top", lambda t: t["count"] >= enough)).alias("t"))
    return kept.groupBy("host").agg(F.collect_list(F.struct("pos", F.col("t.item").alias("segment"))).alias("fixed"))


def with_template(pages: DataFrame) -> DataFrame:
    """``pages`` with ``template``: the path with nothing between the slashes where a segment varies."""
    def fixed_or_empty(segment: Column, pos: Column) -> Column:
        known = F.exists("fixed", lambda f: (f["pos"] == pos) & (f["segment"] == segment))
        return F.concat(F.lit("/"), F.when(known, segment).otherwise(F.lit("")))

    found = spread_join(pages, fixed_segments(pages), ["host"], ["path", "page_id"])
    return found.withColumn("template", F.array_join(F.transform("segments", fixed_or_empty), "")).drop("fixed", "segments")


def merged_templates(templates: DataFrame, levels: int = 2) -> DataFrame:
    """``templates`` (host, template, n, judged, blocked) with ``branch``, the template each one is merged into.

    From the last fixed segment up, a branch joins its siblings if its share of blocked
    pages is within two standard errors of theirs together, or if it has no verdicts.
    """
    found = templates.withColumn("branch", F.col("template"))
    for _ in range(levels):
        found = found.withColumn("wider", F.regexp_replace("branch", "/[^/]+(/*)$", "/$1"))
        own, siblings = Window.partitionBy("host", "branch"), Window.partitionBy("host", "wider")
        found = found.withColumns({"own": F.sum("judged").over(own), "own_blocked": F.sum("blocked").over(own),
                                   "all": F.sum("judged").over(siblings), "all_blocked": F.sum("blocked").over(siblings)})
        rate = F.try_divide("all_blocked", "all")
        near = F.abs(F.col("own_blocked") / F.col("own") - rate) <= 2 * F.sqrt(rate * (1 - rate) / F.col("own")) + 1e-9
        alike = F.when(F.col("own") == 0, True).otherwise(near)
        found = found.withColumn("branch", F.when(alike, F.col("wider")).otherwise(F.col("branch")))
    return found.select(templates.columns + ["branch"])


def rejected_templates(pages: DataFrame) -> DataFrame:
    """Host, template and ``purity`` of the templates whose pages are nearly all unwanted."""
    templates = pages.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("n"), F.count("is_blocked").alias("judged"),
        F.coalesce(F.sum(F.col("is_blocked").cast("long")), F.lit(0)).alias("blocked"))
    pool = Window.partitionBy("host", "branch")
    n, judged, blocked = [F.sum(c).over(pool) for c in ("n", "judged", "blocked")]
    purity = (blocked + UNKNOWN * (n - judged + UNSEEN_PAGES)) / (n + UNSEEN_PAGES)
    return merged_templates(templates).select("host", "template", purity.alias("purity")).filter(
        F.col("purity") >= REJECTED)


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, unwanted: str | None = None) -> DataFrame:
    """Every page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` ('allow' or 'block') and ``template``.

    The boolean column ``unwanted`` may say of some pages what is known of them; it
    teaches the templates beside the rules' verdicts, which always stand. A null or
    malformed address is allowed. Repeated rows stay, and other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    known = F.col(unwanted) if unwanted else F.lit(None).cast("boolean")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), known.alias("known"))
    parts = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"),
        F.coalesce(F.col("found.verdict") == "block", "known").alias("is_blocked"),
        F.filter(F.split("path", "/", -1), lambda s: s != "").alias("segments"))
    placed = with_template(parts)
    judged = spread_join(placed, rejected_templates(placed), ["host", "template"], ["path", "page_id"])
    verdict = F.coalesce("ruled", F.when(F.col("purity").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.regexp_replace("template", "/(?=/|$)", "/*").alias("template"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judged_urls(read_table(spark, data_dir, "pages"))
