"""Ranks as seen from one topic: only the articles of a category start with rank and keep getting some."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.functions.ranks import DEFAULT_DAMPING, rank_key
from linkrank.operators import parse, rank
from linkrank.sources.storage import broadcast_if_small, materialize

CATEGORY = "Category:"


def categories(dump: DataFrame) -> DataFrame:
    """(corpus, category, title): the articles of each category, once each."""
    named = F.transform(F.filter(text.raw_links_of(F.col("page")), lambda raw: raw.startswith(CATEGORY)), text.category_of)
    return (dump.select("corpus", text.title_of(F.col("page")).alias("title"), "page")
            .where(parse.is_article(F.col("title")))
            .select("corpus", F.explode(F.array_distinct(named)).alias("category"), "title")
            .where("category != ''").distinct())


def largest_categories(members: DataFrame) -> DataFrame:
    """The members of each corpus's largest category, of equal ones the first by name."""
    members = materialize(members)
    sizes = members.groupBy("corpus", "category").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("corpus").agg(F.min(F.struct((-F.col("size")).alias("order"), "category")).alias("first"))
    return members.join(broadcast_if_small(largest.select("corpus", "first.category")), ["corpus", "category"])


def topic_rank(pages: DataFrame, members: DataFrame, iterations: int, damping=DEFAULT_DAMPING) -> DataFrame:
    """(corpus, category, title, rank, rank_key) of every node of each corpus with members.

    ``members`` holds the (corpus, category, title) of one category per corpus.
    They start at rank 1.0 and get ``1 - damping`` at every update; other nodes
    start at 0 and hold only what links bring them. So the ranks of two
    categories without common members add up to those of both as one.
    """
    members = materialize(members)
    topics = broadcast_if_small(members.select("corpus", "category").distinct())
    graph = rank.prepare_graph(pages.join(topics, "corpus", "left_semi"))
    share = members.select("corpus", "title", F.lit(1.0).alias("own_share"))
    nodes = (graph.nodes.join(share, ["corpus", "title"], "left").na.fill(0.0, ["own_share"])
             .repartition(graph.partitions, "corpus", "title").sortWithinPartitions("corpus", "title").persist())
    try:
        start = members.select("corpus", "title", F.lit(1.0).alias("rank"))
        ranks = rank.iterate(start, replace(graph, nodes=nodes), iterations, damping)
    finally:
        nodes.unpersist()
        graph.release()
    return ranks.join(topics, "corpus").select("corpus", "category", "title", "rank", rank_key(F.col("rank")).alias("rank_key"))
