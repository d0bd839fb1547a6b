"""Rank estimates from random walks instead of full iterations.

Every node starts ``walks`` random walks. At each step a walker stops with
probability 1 - d (or at a node without links) and otherwise follows one of
the node's links chosen uniformly. The expected number of visits to v, divided
by ``walks``, is the v-th entry of 1 (I - dP)^-1, so (1 - d) * visits / walks
estimates the fixed point of the damped update that iterations approach.

Walkers are never tracked one by one: each step carries a count of walkers per
node, so a hub visited by millions of walkers is one row. Each link takes its
equal share of the count, rounded up or down at random so that the expected
number is exact. The random numbers are hashes of the link and the step: a task
that runs again after a lost executor moves the same walkers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranks import DEFAULT_DAMPING, rank_key
from linkrank.operators import rank
from linkrank.sources.storage import materialize, session_settings


def _uniform(*values: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the values only."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 53)) / F.lit(float(1 << 53))


def monte_carlo_rank(pages: DataFrame, walks: int = 32, damping: float = DEFAULT_DAMPING,
                     seed: int = 7) -> DataFrame:
    """(corpus, title, visits, rank, rank_key): random-walk rank estimates.

    Walks run until every walker has stopped; none is cut short. That needs a
    damping below 1, or walkers on a cycle would never stop.
    """
    if walks < 1:
        raise ValueError("walks must be at least 1")
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    graph = rank.prepare_graph(pages)
    visits: list[DataFrame] = []
    try:
        with session_settings(pages.sparkSession, graph.settings()):
            walkers = materialize(graph.nodes.select(
                "corpus", "title", F.lit(int(walks)).cast("bigint").alias("walkers")))
            step = 0
            while True:
                visits.append(walkers)
                step += 1
                links = (walkers.join(graph.adjacency, ["corpus", "title"])
                         .select("corpus", "title", F.explode("links").alias("link"),
                                 (F.col("walkers") * damping / F.col("out_degree")).alias("share")))
                going = F.floor(F.col("share") + _uniform("corpus", "title", "link", F.lit(step), F.lit(seed)))
                moved = (links.select("corpus", F.col("link").alias("title"), going.alias("walkers"))
                         .where("walkers > 0").groupBy("corpus", "title").agg(F.sum("walkers").alias("walkers")))
                walkers = materialize(moved)
                if walkers.isEmpty():
                    break
        total = (reduce(lambda a, b: a.unionByName(b), visits)
                 .groupBy("corpus", "title").agg(F.sum("walkers").alias("visits")))
        result = materialize(
            graph.nodes.join(total, ["corpus", "title"], "left")
            .select("corpus", "title", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))
    finally:
        graph.release()
    estimate = (F.lit(1.0 - damping) * F.col("visits") / F.lit(float(walks)))
    return result.select("corpus", "title", "visits", estimate.alias("rank"),
                         rank_key(estimate).alias("rank_key"))
