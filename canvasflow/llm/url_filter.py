"""Filtering URLs by rules and by what the templates of their paths show.

Rules name a host and the start of a path; they hold for the host and its subdomains,
and the longest fitting rule decides.  For the rest, each host's paths form a tree:

1. Runs of digits become wildcards, and equal paths of a host are added up.
2. A segment that holds less than one page in ``WIDTH`` of its branch is variable and
   becomes a wildcard too, so a branch has at most ``WIDTH`` named children.
3. A template's labelled pages are merged with those of the branch above as long as
   both share their verdicts, within the limits of chance.
4. A template whose merged pages are blocked, by a smoothed share, is rejected.

A template without a labelled page is allowed, and so is whatever no rule or template
covers.  A null URL, or one without ``://``, has an empty host and path.  Repeated rows
count each time.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, stored

ALLOW, BLOCK = "allow", "block"

#: A named child holds at least one page in so many of its branch.
WIDTH = 20
#: Standard errors by which a template's share of blocked pages may differ from its branch's.
CHANCE = 2.0
#: Smoothed share of blocked pages from which a template is rejected, and the pages that smooth it.
REJECT_SHARE, PRIOR_BLOCKED, PRIOR_PAGES = 0.8, 1.0, 2.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW), Rule("example.com", "/de/", BLOCK),
         Rule("org", "/fr/", ALLOW))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: str | Column) -> Column:
    """From the first ``://`` up to the path, query or fragment; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), named).otherwise(found)
    return found


def shape_of(path: Column) -> Column:
    """The path with a wildcard for every run of digits."""
    return F.regexp_replace(path, "[0-9]+", "*")


def _branches(paths: DataFrame, segments: str) -> DataFrame:
    """One row for each branch that a row lies in: (..., depth, above, branch), by digests of host and segments."""
    digest = lambda depth: F.sha2(F.concat_ws("/", F.col("host"), F.slice(segments, 1, depth)), 256)
    steps = F.transform(F.sequence(F.lit(1), F.size(segments)),
                        lambda d: F.struct(d.alias("depth"), digest(d - 1).alias("above"), digest(d).alias("branch")))
    return paths.select("*", F.explode(steps).alias("_step")).select("*", "_step.*").drop("_step")


def path_templates(urls: DataFrame, width: int = WIDTH) -> DataFrame:
    """(host, shape, template, pages, labelled, blocked) from ``urls(host, path, label)``.

    ``label`` is ``allow``, ``block`` or null.
    """
    shapes = stored(
        urls.groupBy("host", shape_of(F.col("path")).alias("shape"))
        .agg(F.count("*").alias("pages"), F.count("label").alias("labelled"),
             F.count_if(F.col("label") == BLOCK).alias("blocked")), "path-shapes")
    steps = _branches(shapes.withColumn("segments", F.split("shape", "/")), "segments")
    sizes = stored(steps.groupBy("above", "branch").agg(F.sum("pages").alias("size")), "branch-sizes")
    wholes = sizes.groupBy("above").agg(F.sum("size").alias("whole"))
    variable = (sizes.join(wholes, "above").where(F.col("size") * width < F.col("whole")).select("branch"))
    variable = stored(variable.withColumn("variable", F.lit(True)), "variable-segments")
    named = F.transform(F.array_sort(F.collect_list(F.struct("depth", "segment"))), lambda s: s["segment"])
    segment = F.when(F.col("variable"), "*").otherwise(F.element_at("segments", F.col("depth")))
    return (steps.join(variable, "branch", "left").withColumn("segment", segment)
            .groupBy("host", "shape", "pages", "labelled", "blocked").agg(F.array_join(named, "/").alias("template")))


def judged_templates(templates: DataFrame, chance: float = CHANCE) -> DataFrame:
    """(host, template, labelled, blocked, share): every labelled template with the pages merged into it.

    ``share`` is the smoothed share of blocked pages.
    """
    leaves = stored(
        templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        .where("labelled > 0"), "labelled-templates")
    steps = _branches(leaves.withColumn("segments", F.split("template", "/")), "segments")
    above = stored(steps.groupBy("above").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")),
                   "labelled-branches")
    chain = F.sort_array(F.collect_list(F.struct("depth", "all_labelled", "all_blocked")), asc=False)
    start = F.struct(F.col("labelled").alias("labelled"), F.col("blocked").alias("blocked"), F.lit(True).alias("open"))

    def merge(own: Column, branch: Column) -> Column:
        share = branch["all_blocked"] / branch["all_labelled"]
        difference = own["blocked"] / own["labelled"] - share
        error = share * (1 - share) / own["labelled"]
        alike = own["open"] & (difference * difference <= chance * chance * error)
        return F.struct(F.when(alike, branch["all_labelled"]).otherwise(own["labelled"]).alias("labelled"),
                        F.when(alike, branch["all_blocked"]).otherwise(own["blocked"]).alias("blocked"),
                        alike.alias("open"))

    merged = (steps.join(above, "above").groupBy("host", "template", "labelled", "blocked").agg(chain.alias("chain"))
              .select("host", "template", F.aggregate("chain", start, merge).alias("merged")))
    share = (F.col("merged.blocked") + PRIOR_BLOCKED) / (F.col("merged.labelled") + PRIOR_PAGES)
    return merged.select("host", "template", "merged.labelled", "merged.blocked", share.alias("share"))


def filter_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES,
                reject_share: float = REJECT_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, template_verdict) for every page.

    The pages that a rule decides are the labelled ones from which the templates are judged.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    known = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
             .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)))
    templates = stored(path_templates(known.select("host", "path", F.col("found.verdict").alias("label"))), "path-templates")
    rejected = judged_templates(templates).where(F.col("share") >= reject_share).select("host", "template")
    # Spark broadcasts the rejected shapes only if the stored table is small.
    shapes = stored(templates.join(rejected, ["host", "template"])
                    .select(F.col("host").alias("_host"), F.col("shape").alias("_shape")), "rejected-paths")
    judged = known.join(shapes, (F.col("host") == F.col("_host")) & (shape_of(F.col("path")) == F.col("_shape")), "left")
    by_template = F.when(F.col("_host").isNotNull(), BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_template).alias("verdict"), by_template.alias("template_verdict"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return filter_urls(read_table(spark, folder, "pages"))
