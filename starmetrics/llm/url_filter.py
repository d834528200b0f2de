"""Judge urls by rules and, where no rule fits, by templates learned from the urls that rules decide.

The urls of a host form a tree of path templates. Segments that vary a lot, and
numbers, become wildcards. A branch whose share of blocked urls does not differ
from that of all it belongs to is merged into it, and what is left is blocked
if its smoothed share of blocked urls is above one half. The tree grows level by
level, as deep as rules still disagree within a branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# More different segments than this below one node, each used few times, are one variable segment.
MOST_CHILDREN = 50
LEAST_REPEATS = 5
# Urls that the parent's share counts for in a branch, and how many standard errors set branches apart.
PRIOR_WEIGHT = 4.0
SIGNIFICANCE = 2.0
# Tasks that share the templates of one host when these are joined to what is known of the host.
SPREAD = 16


def _address(url: Column) -> Column:
    """What follows the first ``://``, or NULL."""
    return F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + 3))


def host(url: Column) -> Column:
    """The host of a url with A-Z as a-z, port and user name included; empty without ``://``."""
    upper, lower = (bytes(range(ord(a), ord(a) + 26)).decode() for a in "Aa")
    return F.coalesce(F.translate(F.regexp_extract(_address(url), "^[^/?#]*", 0), upper, lower), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and the first ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_address(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of the rules (host and start of the path, such as ``net/``) that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _join_spread(rows: DataFrame, shared: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Left join of ``shared``, one row per key, to ``rows``; a hash of ``by`` spreads the rows of one key over tasks."""
    part = F.pmod(F.xxhash64(*by), F.lit(SPREAD)).cast("int")
    copies = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part", part).join(copies, [*keys, "part"], "left").drop("part")


def _with_wildcards(rows: DataFrame) -> DataFrame:
    """Replace ``branch`` by ``*`` below every node (host and template) where it varies."""
    node = ["host", "template"]
    nodes = rows.groupBy(*node).agg(F.approx_count_distinct("branch").alias("children"), F.sum("n").alias("uses"))
    varies = (F.col("children") > MOST_CHILDREN) & (F.col("uses") < LEAST_REPEATS * F.col("children"))
    joined = _join_spread(rows, nodes.where(varies).select(*node, F.lit(True).alias("varies")), node, ["pattern"])
    return joined.withColumn("branch", F.when(F.col("varies"), "*").otherwise(F.col("branch"))).drop("varies")


def _share(prior: Column) -> Column:
    return (F.col("all_blocked") + PRIOR_WEIGHT * prior) / (F.col("all_labelled") + PRIOR_WEIGHT)


def path_shares(leaves: DataFrame) -> DataFrame:
    """The smoothed share of blocked urls of the template that each path belongs to.

    ``leaves`` has one row per host and ``pattern`` (a path with its numbers
    replaced), with the numbers of its urls: ``n`` in all, ``labelled`` and
    ``blocked``. Returns host, pattern and share.

    A branch is followed to its end or until all labels in it agree: below
    that, no branch could differ. So there are as many steps as path segments
    in the deepest branch with different labels.
    """
    rows, done, depth = leaves.withColumns({"template": F.lit(""), "share": F.lit(None).cast("double")}), None, 1
    sums = [F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")]
    while True:
        segments = F.split("pattern", "/")
        rows = _with_wildcards(rows.withColumn("branch", F.coalesce(F.get(segments, F.lit(depth)), F.lit(""))))
        nodes = rows.groupBy("host", "template", "branch").agg(*sums, F.max("share").alias("above"))
        if depth == 1:
            # Hosts share what is known of their first segments. An unlabelled one is allowed, so the prior lies below one half.
            everywhere = rows.groupBy("branch").agg(*sums).select("branch", _share(F.lit(0.25)).alias("everywhere"))
            nodes = _join_spread(nodes, everywhere, ["branch"], ["host"]).withColumn("above", F.col("everywhere")).drop("everywhere")
        n, prior = F.greatest("all_labelled", F.lit(1)), F.col("above")
        differs = (F.col("all_labelled") > 0) & (F.abs(F.col("all_blocked") / n - prior) > SIGNIFICANCE * F.sqrt(prior * (1 - prior) / n))
        mixed = (F.col("all_blocked") > 0) & (F.col("all_blocked") < F.col("all_labelled"))
        nodes = nodes.select("host", "template", "branch", F.when(differs, _share(prior)).otherwise(prior).alias("share"), mixed.alias("mixed"))
        rows = _join_spread(rows.drop("share"), nodes, ["host", "template", "branch"], ["pattern"])
        rows = rows.withColumn("goes_on", F.col("mixed") & (F.size(segments) > depth + 1)).checkpoint()
        ended = rows.where("not goes_on").select("host", "pattern", "share")
        done = ended if done is None else done.union(ended)
        rows = rows.where("goes_on").withColumn("template", F.concat_ws("/", "template", "branch")).drop("branch", "mixed", "goes_on")
        if rows.isEmpty():
            return done
        depth += 1


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every url: page_id, host, path, rule, verdict and block_share.

    ``rules`` maps a host and the start of a path, such as ``net/``, to allow or
    block. A rule also fits all subdomains of its host, and the longest that
    fits decides. Other urls follow their template's share of blocked urls
    (``block_share``), learned from those that rules decide.

    A NULL url, or one without ``://``, has an empty host and path and is judged
    as such. Repeated rows are judged alike and each count when shares are
    learned; NULL ids stay. An empty table gives an empty result; columns other
    than page_id and url are ignored.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    urls = (
        urls.withColumn("rule", longest_rule(rules))
        .withColumn("ruled", verdicts)
        .withColumn("blocked", (F.col("ruled") == BLOCK).cast("int"))
        .withColumn("pattern", F.regexp_replace("path", "[0-9]+", "*"))
    )
    leaves = urls.groupBy("host", "pattern").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")
    )
    # The only join of whole pages comes last, so that adaptive execution may split a host with very many.
    judged = urls.join(path_shares(leaves.checkpoint()), ["host", "pattern"], "left")
    learned = F.when(F.col("share") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), F.col("share").alias("block_share"))
