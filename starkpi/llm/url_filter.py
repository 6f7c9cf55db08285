"""URL filter: listed rules first, then a tree of path templates judged by labelled purity.

Addresses are split into host and path. The longest listed rule that fits decides. The others are
judged by the template their path follows: per host, path segments that vary become wildcards
(identifiers by their form, other segments when their pages are as often unwanted as those beside them). Each
template gets the share of unwanted pages among its own, smoothed towards the branches above it, its
host and the whole table. A template whose share differs from its branch's by no more than chance is
judged by the branch. A template is blocked when its share reaches ``purity``.

A page counts as unwanted when a listed rule blocks it, or when its host or path holds an unwanted
word and no listed rule allows it. So one host can have good and bad templates; a single word in a
clean template blocks nothing, and a bad template takes its pages without such words along. A word in
the host name speaks for the whole host, however few pages it has. Above the templates, each template
counts once: a branch full of unwanted pages says little about the branches beside it. All counts are
grouped sums with a partial sum before each shuffle, so one host with a third of the pages stays cheap.

Defined results: an address that is NULL or lacks ``://`` has an empty host and path and is judged
like any other host; an empty table gives an empty result; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, rule): a host with all its subdomains, and the start of the path.
LISTED = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

# Words that mark unwanted pages where they stand alone in a host name or a path.
UNWANTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra"]
UNWANTED = rf"(?i)(?<![a-z])(?:{'|'.join(UNWANTED_WORDS)})(?![a-z])"

IDENTIFIER = r"^(?=.*[0-9])[0-9a-f-]{8,}$|^[^A-Za-z]*[0-9][^A-Za-z]*(?:\.[a-z]{2,5})?$"


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``, both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    part = lambda group: F.coalesce(F.regexp_extract(F.col(f"`{url}`"), pattern, group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def fitting_rule(rules: list[tuple[str, str]] = LISTED) -> tuple[Column, Column]:
    """The longest listed rule that fits ``host`` and ``path``, and its verdict; NULL without one."""
    fits, verdicts = [], []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, path = rule.split("/", 1)
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fit = same & F.col("path").startswith(f"/{path}")
        fits.append(F.when(fit, F.lit(rule)))
        verdicts.append(F.when(fit, F.lit(verdict)))
    return F.coalesce(*fits, F.lit(None).cast("string")), F.coalesce(*verdicts, F.lit(None).cast("string"))


def _templates(known: DataFrame) -> DataFrame:
    """``known`` with ``template``: the path with its variable segments as wildcards.

    Identifiers are wildcards by their form. Of the other values that a host shows at one place of its
    paths, those whose share of unwanted pages is like that of all of them merge into a wildcard, however
    many there are; those that differ by more than chance keep their names.
    """
    segments = F.filter(F.split("path", "/", -1), lambda s: s != "")
    plain = F.transform(segments, lambda s: F.when(s.rlike(IDENTIFIER), F.lit("*")).otherwise(s))
    known = known.withColumn("plain", F.array_join(plain, "/"))
    paths = known.groupBy("host", "plain").agg(F.count("*").alias("n"), F.sum("unwanted").alias("bad"))
    placed = paths.select("*", F.posexplode(F.split("plain", "/", -1)).alias("slot", "value"))
    values = placed.where("value <> '*'").groupBy("host", "slot", "value").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    slots = values.groupBy("host", "slot").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    share = F.col("all_bad") / F.col("all_n")
    differs = F.abs(F.col("bad") / F.col("n") - share) > 2 * F.sqrt(share * (1 - share) / F.col("n"))
    named = values.join(slots, ["host", "slot"]).where(differs | (F.col("n") == F.col("all_n")))
    named = named.select("host", "slot", "value", F.col("value").alias("name"))
    templates = (
        placed.join(named, ["host", "slot", "value"], "left")
        .groupBy("host", "plain")
        .agg(F.sort_array(F.collect_list(F.struct("slot", F.coalesce("name", F.when(F.col("value") == "", "").otherwise("*")).alias("name")))).alias("parts"))
        .select("host", "plain", F.concat(F.lit("/"), F.array_join("parts.name", "/")).alias("template"))
    )
    return known.join(templates, ["host", "plain"]).drop("plain")


def _template_shares(known: DataFrame, purity: float, weight: float) -> DataFrame:
    """``host``, ``template`` and the smoothed ``unwanted_share`` of every template."""
    leaves = known.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.sum("unwanted").alias("bad"), F.max("marked_host").alias("marked_host")
    )
    # Every branch above a template, from the host (level 0) down.
    parts = F.split("template", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    placed = leaves.select("*", F.posexplode(above).alias("level", "branch"))
    mostly_bad = (F.col("bad") >= purity * F.col("n")).cast("long")
    branches = placed.groupBy("host", "branch").agg(F.count("*").alias("below"), F.sum(mostly_bad).alias("bad_below"))

    # The table's share stays below ``purity``, so that it alone never blocks a page.
    prior = known.agg(F.coalesce(F.sum("unwanted") / (F.count("*") + weight), F.lit(0.0)) * purity).scalar()
    smoothed = lambda bad, n, share: (bad + weight * share) / (n + weight)
    branch_share = F.aggregate(
        "levels",
        F.when(F.col("marked_host"), 1.0).otherwise(F.col("prior")),
        lambda share, x: smoothed(x["bad_below"], x["below"], share),
    )
    spread = F.sqrt(F.col("branch_share") * (1 - F.col("branch_share")) / F.col("n"))
    by_chance = F.abs(F.col("bad") / F.col("n") - F.col("branch_share")) <= 2 * spread
    return (
        placed.join(branches, ["host", "branch"])
        .groupBy("host", "template", "n", "bad", "marked_host")
        .agg(F.sort_array(F.collect_list(F.struct("level", "below", "bad_below"))).alias("levels"))
        .withColumn("prior", prior)
        .withColumn("branch_share", branch_share)
        .withColumn(
            "unwanted_share",
            F.when(by_chance, F.col("branch_share")).otherwise(smoothed(F.col("bad"), F.col("n"), F.col("branch_share"))),
        )
        .select("host", "template", "unwanted_share")
    )


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: list[tuple[str, str]] = LISTED,
    purity: float = 0.5,
    weight: float = 4.0,
    label: str | None = None,
) -> DataFrame:
    """``pages`` with host, path, rule, template, the template's unwanted share, and the verdict.

    ``weight`` is how many pages, or templates further up, the share of the level above counts for.
    ``label`` names a boolean column that tells which pages are unwanted; where it is NULL, and without
    it, listed rules and unwanted words tell.
    """
    rule, listed = fitting_rule(rules)
    unwanted = F.when(F.col("listed").isNotNull(), F.col("listed") == "block").otherwise(
        F.col("marked_host") | F.col("path").rlike(UNWANTED)
    )
    if label is not None:
        unwanted = F.coalesce(F.col(f"`{label}`"), unwanted)
    known = (
        split_url(pages, url)
        .withColumns({"rule": rule, "listed": listed, "marked_host": F.col("host").rlike(UNWANTED)})
        .withColumn("unwanted", unwanted.cast("long"))
    )
    known = _templates(known)
    judged = F.when(F.col("unwanted_share") >= purity, "block").otherwise("allow")
    return (
        known.join(_template_shares(known, purity, weight), ["host", "template"], "left")
        .withColumn("verdict", F.coalesce("listed", judged))
        .drop("listed", "marked_host", "unwanted")
    )
