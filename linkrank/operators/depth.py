"""How many clicks each article lies from a wiki's entrance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import node_set
from linkrank.sources.storage import materialize

# Levels after which the nodes reached so far are written together, which bounds the plan.
LEVELS_TOGETHER = 8


def entrances(pages: DataFrame) -> DataFrame:
    """(corpus, node): each corpus's page with the most links, of several the first by title."""
    most = F.min(F.struct((-F.size("links")).alias("order"), "title"))
    return pages.groupBy("corpus").agg(most.alias("first")).select("corpus", F.col("first.title").alias("node"))


def article_depth(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """(corpus, node, clicks, path) of every node.

    ``starts`` has one (corpus, node) per corpus. clicks is the fewest links that
    lead from there to the node and path the titles along one such way, both
    ends included; null where no way leads. Every level follows only the links
    of nodes first reached at the level before it.
    """
    links = pages.select("corpus", F.col("title").alias("node"), "links")
    latest = materialize(starts.select("corpus", "node", F.array("node").alias("path")))
    reached, level = latest, 0
    while not latest.isEmpty():
        # One way is enough; the first by title is kept before rows are shuffled.
        ways = (latest.join(links, ["corpus", "node"]).select("corpus", F.explode("links").alias("node"), "path")
                .groupBy("corpus", "node").agg(F.min("path").alias("path")))
        latest = materialize(ways.join(reached.select("corpus", "node"), ["corpus", "node"], "left_anti")
                             .select("corpus", "node", F.array_append("path", F.col("node")).alias("path")))
        reached, level = reached.unionAll(latest), level + 1
        if level % LEVELS_TOGETHER == 0:
            reached = materialize(reached)
    return node_set(pages).select("corpus", "node").join(reached, ["corpus", "node"], "left").select(
        "corpus", "node", (F.size("path") - 1).alias("clicks"), "path")
