"""URL filters: fixed host and path rules, then a tree of path templates per host.

Rules decide first.  For the other URLs, each host's paths form a tree of
segments.  Variable segments (numbers, hashes, or one of very many siblings)
become wildcards, sibling branches whose labels do not differ significantly
are merged, and a template whose smoothed share of blocked labels is high is
rejected.  Labels come from the rules and from the pages themselves: a page
whose text fails the quality rules speaks against its template.  All counts are Spark aggregations over distinct path shapes, so one
host with a third of all pages is combined before it is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.quality_rules import judge_quality
from civiclake.llm.staging import stage
from civiclake.sources.tables import read_source

#: (verdict, host, path prefix): the rule holds for the host and all its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Levels of the tree; deeper segments stay together in the last one.
DEPTH = 4
#: A node with more children than this has a variable segment below it.
MAX_CHILDREN = 50
#: Siblings are merged while their blocked shares lie within this many standard errors of their parent's.
MERGE_Z = 2.0
#: Labels that the prior counts for, its blocked share, and the share from which a template is rejected.
PRIOR_LABELS, PRIOR_BLOCKED, REJECT_FROM = 4.0, 0.2, 0.6

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:br|p|div|li|tr|h[1-6]|title|nav|article|section)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*(?:>|\Z)", re.I)
_LANG = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", re.I)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule text, verdict) of the longest rule that fits; null if none does.  The rule list is short: it becomes one CASE."""
    text = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        verdict = F.when(fits, decision).otherwise(verdict)
    return text, verdict


def path_shape(path: Column) -> Column:
    """The path with its numbers and long hexadecimal runs as wildcards, cut into at most DEPTH segments."""
    general = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F]{12,}", "*"), r"[0-9]+", "*")
    return F.split(F.regexp_replace(general, r"^/", ""), "/", DEPTH)


def path_templates(shapes: DataFrame) -> DataFrame:
    """Template of each path shape of each host, with its smoothed blocked share.

    ``shapes`` has host, shape (array of segments), n_blocked and n_labelled,
    one row per host and shape.  The tree is built from the root down; each
    level replaces a segment by ``*`` where its siblings are too many or alike.
    """
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        segment = F.coalesce(F.get(F.col("shape"), F.lit(level)), F.lit(""))
        tree = stage(tree.withColumn("segment", segment), "url-tree")
        branches = tree.groupBy("host", "template", "segment").agg(F.sum("n_blocked").alias("b"), F.sum("n_labelled").alias("n"))
        parents = branches.groupBy("host", "template").agg(F.count("*").alias("children"), F.try_divide(F.sum("b"), F.sum("n")).alias("share"))
        error = F.sqrt(F.try_divide(F.col("share") * (1 - F.col("share")), F.col("n")))
        alike = (F.col("n") > 0) & (F.abs(F.try_divide("b", "n") - F.col("share")) <= MERGE_Z * error)
        general = branches.join(parents, ["host", "template"]).where((F.col("children") > MAX_CHILDREN) | ((F.col("children") > 1) & alike))
        general = general.select("host", "template", "segment", F.lit("*").alias("wildcard"))
        tree = tree.join(general, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("wildcard", "segment")))
        ).drop("segment", "wildcard")
    tree = stage(tree, "url-tree")
    blocked = (F.sum("n_blocked") + PRIOR_LABELS * PRIOR_BLOCKED) / (F.sum("n_labelled") + PRIOR_LABELS)
    purity = tree.groupBy("host", "template").agg(blocked.alias("blocked_share"))
    return tree.join(purity, ["host", "template"]).select("host", "shape", "template", "blocked_share")


def visible_text(html: str) -> str:
    """Text of a page without scripts, styles, comments and tags; each block is a line."""
    return unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", html))))


def label_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and ``blocked`` of every page: whether its text fails the quality rules of its language; null without html."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [h or "" for h in batch.column("html").to_pylist()]
            langs = [m[1].lower() if (m := _LANG.search(h)) else None for h in html]
            texts = pa.array(map(visible_text, html), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, pa.array(langs, pa.string()), pa.nulls(len(html), pa.string())], ["doc_id", "text", "lang", "source"])

    page = pages.select(F.struct("page_id", "url", F.col("html").isNotNull().alias("fetched")).alias("doc_id"), "html")
    schema = page.select("doc_id").schema.add("text", "string").add("lang", "string").add("source", "string")
    judged = judge_quality(page.mapInArrow(read, schema))
    return stage(judged.select("doc_id.page_id", "doc_id.url", F.when(F.col("doc_id.fetched"), ~F.col("kept")).alias("blocked")), "page-labels")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, blocked: Column | None = None) -> DataFrame:
    """Verdict of every URL: page_id, host, path, rule, verdict, template and blocked_share.

    URLs that a rule decides keep the rule's verdict, which is also their label
    in the template tree.  ``blocked`` labels the other pages: true speaks
    against a page, false for it, and null says nothing.  A URL without ``://`` has an empty host and path and is
    judged as such; a template without labels has the prior's share and is
    allowed.  Repeated rows get equal verdicts.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), (F.lit(None).cast("boolean") if blocked is None else blocked).alias("blocked"))
    rule, decision = longest_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "decision": decision, "shape": path_shape(F.col("path"))})
    label = F.coalesce(F.col("decision") == "block", "blocked")
    shapes = urls.groupBy("host", "shape").agg(F.count_if(label).alias("n_blocked"), F.count(label).alias("n_labelled"))
    judged = urls.join(path_templates(shapes), ["host", "shape"], "left")
    learned = F.when(F.col("blocked_share") >= REJECT_FROM, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decision", learned).alias("verdict"), "template", "blocked_share")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every crawled page's URL, with the texts of all pages as evidence."""
    return judge_urls(label_pages(read_source(spark, data_dir, "pages")), blocked=F.col("blocked"))
