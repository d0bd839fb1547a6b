"""Ranking with redirects resolved: other names of an article pass their links on to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.operators import parse, rank
from linkrank.sources.storage import broadcast_if_small, materialize


def redirects_of(dump: DataFrame) -> DataFrame:
    """(corpus, title, target) of titles whose article lines are all redirects; the smallest target counts."""
    lines = (dump.select("corpus", text.title_of(F.col("page")).alias("title"),
                         text.redirect_target(F.col("page")).alias("target"))
             .where(parse.is_article(F.col("title"))))
    return (lines.groupBy("corpus", "title")
            .agg(F.min("target").alias("target"), F.count_if(F.col("target").isNull()).alias("ordinary"))
            .where(F.col("ordinary") == 0).select("corpus", "title", "target"))


def destinations(redirects: DataFrame) -> DataFrame:
    """(corpus, title, destination): where each redirect ends; redirects that never end are left out.

    Every step doubles the distance followed, so a chain of a thousand redirects
    takes ten. While any chain that ends is still open, each step closes at least
    one redirect; once none closes, those left run in circles.
    """
    steps = materialize(redirects.select("corpus", "title", F.col("target").alias("destination"), F.lit(True).alias("open")))
    before, still_open = None, steps.count()
    while still_open and still_open != before:
        following = steps.select("corpus", F.col("title").alias("destination"), F.col("destination").alias("next"))
        steps = materialize(steps.join(following, ["corpus", "destination"], "left").select(
            "corpus", "title", F.coalesce("next", "destination").alias("destination"), F.col("next").isNotNull().alias("open")))
        before, still_open = still_open, steps.where("open").count()
    return steps.where("not open").select("corpus", "title", "destination")


def resolve_links(pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """The pages that are no redirects, with redirects among their links replaced by their destinations."""
    ordinary = pages.join(resolved, ["corpus", "title"], "left_anti")
    names = resolved.select("corpus", F.col("title").alias("link"), "destination")
    links = (ordinary.select("corpus", "title", F.explode_outer("links").alias("link"))
             .join(names, ["corpus", "link"], "left"))
    return links.groupBy("corpus", "title").agg(
        F.array_sort(F.collect_set(F.coalesce("destination", "link"))).alias("links"))


def rank_with_redirects(dump: DataFrame, iterations: int = 1, damping=rank.DEFAULT_DAMPING) -> DataFrame:
    """(corpus, title, rank, rank_key, redirects) of every node; redirects counts the other names that lead to it."""
    resolved = broadcast_if_small(destinations(redirects_of(dump)))
    ranks = rank.pagerank(resolve_links(parse.pages_of(dump), resolved), iterations, damping)
    names = resolved.groupBy("corpus", F.col("destination").alias("title")).agg(F.count("*").alias("redirects"))
    return (ranks.join(names, ["corpus", "title"], "left")
            .select("corpus", "title", "rank", "rank_key", F.coalesce("redirects", F.lit(0).cast("long")).alias("redirects")))
