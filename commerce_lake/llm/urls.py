"""Decide which web pages to keep by their address.

Listed rules come first. A rule names a host, with all its subdomains, and the
beginning of a path; of several rules that fit, the longest decides.

The other addresses are judged by a tree of path templates, of any depth. Numbers,
hashes and long slugs become wildcards, and so do rare segments that have many
siblings on their host. The rules' verdicts label some of the pages, and every branch
counts the labelled pages below it, on its host and on all hosts. Siblings on a host
whose blocked shares don't differ significantly are merged.

A template's purity is found from the root down: at each branch, the blocked share of
all hosts is smoothed towards the purity so far, and the host's own share, where it
differs significantly, towards that. A branch without labelled pages has the purity of
its parent path. Templates that are mostly blocked are rejected.

Everything is built-in column functions. A null address, or one without ``://``,
has an empty host and path and is judged as the template of such addresses.
Repeated rows each get the same verdict. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import materialize

#: A template counts as this many more pages of its parent's purity.
SMOOTHING = 4.0
#: Standard errors by which a share must differ to stand alone.
DIFFERENCE = 1.96
#: Templates with at least this blocked share are rejected.
REJECT_FROM = 0.5
#: With more siblings than this, those with less than this part of the pages are one wildcard.
SIBLINGS = 20


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parts(url: str) -> tuple[Column, Column]:
    """Host and path of the address column ``url``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return _lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def segments(path: Column) -> Column:
    """The path's segments, with numbers, hashes and long slugs as wildcards."""
    return F.transform(
        F.split(F.substring(path, 2, 1_000_000_000), "/"),
        lambda x: F.when(x.rlike(r"^[0-9a-f-]{16,}$") | (F.length(x) > 24), F.lit("*")).otherwise(F.regexp_replace(x, r"\d+", "*")),
    )


def _branch(depth: Column) -> Column:
    """The first ``depth`` segments of the column ``segments`` as a path; the root is empty."""
    return F.array_join(F.transform(F.slice("segments", F.lit(1), depth), lambda x: F.concat(F.lit("/"), x)), "")


def _generalized(paths: DataFrame) -> DataFrame:
    """``paths`` (host, start, segments, pages) with rare segments among many siblings as wildcards.

    Branches that this joins can have many siblings in turn, so it goes on until none is left.
    """
    while True:
        places = paths.select("host", "start", "pages", "segments", F.posexplode("segments").alias("place", "child")).withColumn("parent", _branch(F.col("place"))).drop("segments")
        nodes = places.filter("child != '*'").groupBy("host", "parent", "child").agg(F.sum("pages").alias("pages"))
        wide = nodes.groupBy("host", "parent").agg(F.count("*").alias("siblings"), F.sum("pages").alias("all_pages")).filter(F.col("siblings") > SIBLINGS)
        rare = materialize(nodes.join(wide, ["host", "parent"]).filter(F.col("pages") * SIBLINGS < F.col("all_pages")).select("host", "parent", "child"))
        if rare.isEmpty():
            return paths
        wild = places.join(rare, ["host", "parent", "child"]).groupBy("host", "start").agg(F.collect_set("place").alias("wild"))
        changed = F.transform("segments", lambda x, place: F.when(F.array_contains("wild", place), "*").otherwise(x))
        paths = materialize(paths.join(wild, ["host", "start"], "left").withColumn("segments", F.when(F.col("wild").isNull(), F.col("segments")).otherwise(changed)).drop("wild"))


def _merged(nodes: DataFrame) -> DataFrame:
    """Labelled branches (host, parent, branch) with the counts of all siblings that they are merged with."""
    siblings = Window.partitionBy("host", "parent")
    ordered = siblings.orderBy(F.col("blocked") / F.col("labelled"), "branch")
    n, k, n2, k2 = F.col("labelled"), F.col("blocked"), F.lag("labelled").over(ordered), F.lag("blocked").over(ordered)
    both = (k + k2) / (n + n2)
    apart = k / n - k2 / n2 > DIFFERENCE * F.sqrt(both * (1 - both) * (1 / n + 1 / n2))
    nodes = nodes.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("kind", F.sum("apart").over(ordered))
    alike = Window.partitionBy("host", "parent", "kind")
    return nodes.select("host", "branch", F.sum("labelled").over(alike).alias("labelled"), F.sum("blocked").over(alike).alias("blocked"))


def _purity(so_far: Column, node: Column) -> Column:
    """The purity of a branch, given its parent's."""
    every = F.when(node["depth"] == 0, node["all_blocked"] / F.greatest(node["all_labelled"], F.lit(1))).otherwise((node["all_blocked"] + SMOOTHING * so_far) / (node["all_labelled"] + SMOOTHING))
    pages = F.greatest(node["labelled"], F.lit(1))
    apart = F.abs(node["blocked"] / pages - every) > DIFFERENCE * F.sqrt(F.greatest(every * (1 - every), F.lit(0.0)) / pages)
    return F.when((node["labelled"] > 0) & apart, (node["blocked"] + SMOOTHING * every) / (node["labelled"] + SMOOTHING)).otherwise(every)


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per page (page_id, url): host, path, rule, template, blocked_share and verdict."""
    host, path = parts("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda x: -len(x.name))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for x in reversed(ranked):
        fits = x.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, x.name).otherwise(rule), F.when(fits, x.verdict).otherwise(verdict)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("listed"), F.concat(F.lit("/"), F.array_join(segments(F.col("path")), "/")).alias("start"))

    counts = [F.count("listed").alias("labelled"), F.count(F.when(F.col("listed") == "block", 1)).alias("blocked")]
    paths = rows.groupBy("host", "start").agg(F.count("*").alias("pages"), *counts)
    paths = _generalized(materialize(paths.withColumn("segments", F.split(F.substring("start", 2, 1_000_000_000), "/"))))
    paths = paths.withColumn("template", _branch(F.size("segments")))

    sums = [F.sum(x).alias(x) for x in ("labelled", "blocked")]
    leaves = paths.groupBy("host", "template", "segments").agg(*sums)
    branches = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("segments")))).withColumn("branch", _branch(F.col("depth")))
    labelled = branches.filter("labelled > 0").withColumn("parent", F.when(F.col("depth") > 0, _branch(F.greatest(F.col("depth") - 1, F.lit(0)))))
    own = labelled.groupBy("host", "parent", "branch").agg(*sums)
    every = own.groupBy("branch").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    known = branches.select("host", "template", "depth", "branch").join(_merged(own), ["host", "branch"], "left").join(every, "branch", "left").na.fill(0)
    line = F.sort_array(F.collect_list(F.struct("depth", "labelled", "blocked", "all_labelled", "all_blocked")))
    shares = known.groupBy("host", "template").agg(line.alias("line")).select("host", "template", F.aggregate("line", F.lit(0.0), _purity).alias("blocked_share"))
    tree = paths.select("host", "start", "template").join(shares, ["host", "template"])

    learned = F.when(F.col("blocked_share") >= REJECT_FROM, "block").otherwise("allow")
    return rows.join(tree, ["host", "start"]).select("page_id", "host", "path", "rule", F.coalesce("listed", learned).alias("verdict"), "template", "blocked_share")
