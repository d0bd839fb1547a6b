"""Rank analyses: traces, convergence, explanations and sensitivity.

All of them reuse the iteration of ``rank``: the static graph is built and
persisted once and each step's ranks are checkpointed to shared storage. The
driver only sees control data bounded by the number of corpora (which corpora
have converged), never node rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.ranks import DEFAULT_DAMPING, rank_key
from linkrank.operators import order, rank
from linkrank.sources.storage import broadcast_if_small, materialize, session_settings


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def step_changes(previous: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """keys + (title, change): |rank_i - rank_{i-1}| per node, absent counting as 0."""
    prev = previous.select(*keys, "title", F.col("rank").alias("before"))
    cur = current.select(*keys, "title", F.col("rank").alias("after"))
    return (cur.join(prev, [*keys, "title"], "full_outer")
            .select(*keys, "title",
                    F.abs(F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
                    .alias("change")))


def rank_trace(pages: DataFrame, iterations: int = 10,
               damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(corpus, iteration, nodes, rank_sum, lost, l1_change, max_change).

    lost is the rank held after the previous iteration by nodes without links,
    which the update drops. rank_sum_i = (1 - d) * nodes + d * (rank_sum_{i-1} - lost_i).
    """
    graph = rank.prepare_graph(pages)
    steps: list[tuple[int, DataFrame, DataFrame]] = []

    def keep(i: int, previous: DataFrame, current: DataFrame) -> bool:
        steps.append((i, previous, current))
        return True

    def stats(i: int, previous: DataFrame, current: DataFrame) -> DataFrame:
        totals = current.groupBy("corpus").agg(F.count(F.lit(1)).alias("nodes"),
                                               F.sum("rank").alias("rank_sum"))
        lost = (previous.join(graph.adjacency.select("corpus", "title"),
                              ["corpus", "title"], "left_anti")
                .groupBy("corpus").agg(F.sum("rank").alias("lost")))
        moved = (step_changes(previous, current, ["corpus"]).groupBy("corpus")
                 .agg(F.sum("change").alias("l1_change"), F.max("change").alias("max_change")))
        return (totals.join(lost, "corpus", "left").join(moved, "corpus", "left")
                .select("corpus", F.lit(i).alias("iteration"), "nodes", "rank_sum",
                        F.coalesce("lost", F.lit(0.0)).alias("lost"), "l1_change", "max_change"))

    try:
        rank.iterate(graph.start_ranks(), graph, iterations, damping, on_step=keep)
        # Every step's ranks are already checkpointed; one job computes all
        # the per-step statistics before the persisted graph is released.
        with session_settings(pages.sparkSession, graph.settings()):
            result = materialize(_union([stats(*step) for step in steps]))
    finally:
        graph.release()
    return result


def pagerank_until_converged(pages: DataFrame, eps: float = 1e-4, max_iterations: int = 100,
                             damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(corpus, title, rank, rank_key, iterations): each corpus iterates until no
    node moves more than ``eps`` (a node new at the step counts its whole
    rank), or ``max_iterations`` is reached."""
    if eps <= 0:
        raise ValueError("eps must be positive")
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    graph = rank.prepare_graph(pages)
    finished: list[DataFrame] = []
    current = graph.start_ranks()
    active = graph
    try:
        with session_settings(pages.sparkSession, graph.settings()):
            for i in range(1, max_iterations + 1):
                nxt = materialize(rank.rank_step(current, active, damping))
                moved = (step_changes(current, nxt, ["corpus"]).groupBy("corpus")
                         .agg(F.max("change").alias("max_change")))
                # One row per corpus still iterating: bounded control data.
                flags = {r.corpus: r.max_change <= eps or i == max_iterations
                         for r in moved.collect()}
                done = [c for c, stop in flags.items() if stop]
                going = [c for c, stop in flags.items() if not stop]
                if done:
                    finished.append(nxt.where(F.col("corpus").isin(done))
                                    .withColumn("iterations", F.lit(i)))
                if not going:
                    break
                current = nxt.where(F.col("corpus").isin(going))
                active = rank.RankGraph(
                    adjacency=graph.adjacency.where(F.col("corpus").isin(going)),
                    nodes=graph.nodes.where(F.col("corpus").isin(going)),
                    keys=graph.keys, pages=graph.pages, partitions=graph.partitions)
        result = materialize(_union(finished)) if finished else None
    finally:
        graph.release()
    if result is None:
        return pages.sparkSession.createDataFrame(
            [], "corpus string, title string, rank double, rank_key bigint, iterations int")
    return result.select("corpus", "title", "rank", rank_key(F.col("rank")).alias("rank_key"),
                         F.col("iterations").cast("int").alias("iterations"))


def top_contributors(pages: DataFrame, iterations: int = 1,
                     damping: float = DEFAULT_DAMPING, nodes: int = 10,
                     sources: int = 3) -> DataFrame:
    """(corpus, node_position, node, source_position, source, contribution).

    For each of the top ``nodes`` nodes of each corpus, the ``sources`` linking
    pages that sent it the most rank in the last iteration: the page's rank
    after N - 1 iterations over its out-degree. Edges into other nodes are
    dropped before any shuffle, and the top-k windows are limited inside each task, so a hub
    with millions of in-links ships only a few candidate rows per task.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    graph = rank.prepare_graph(pages)
    kept: dict[str, DataFrame] = {}

    def keep(i: int, previous: DataFrame, current: DataFrame) -> bool:
        if i == iterations:
            kept["previous"] = previous
        return True

    try:
        final = rank.iterate(graph.start_ranks(), graph, iterations, damping, on_step=keep)
        keyed = final.select("corpus", "title", rank_key(F.col("rank")).alias("rank_key"))
        top = (order.top_few(keyed, nodes)
               .select("corpus", F.col("position").alias("node_position"),
                       F.col("title").alias("dst")))
        edges = rank.edges_of(graph.adjacency).join(broadcast_if_small(top), ["corpus", "dst"])
        sent = (edges.join(kept["previous"].select("corpus", F.col("title").alias("src"), "rank"),
                           ["corpus", "src"])
                .select("corpus", "node_position", F.col("dst").alias("node"),
                        F.col("src").alias("source"),
                        (F.col("rank") / F.col("out_degree")).alias("contribution")))
        window = Window.partitionBy("corpus", "node_position").orderBy(
            F.col("contribution").desc(), F.col("source").asc())
        result = materialize(
            sent.select("*", F.row_number().over(window).alias("source_position"))
            .where(F.col("source_position") <= sources)
            .select("corpus", "node_position", "node",
                    F.col("source_position").cast("int").alias("source_position"),
                    "source", "contribution"))
    finally:
        graph.release()
    return result


def rank_variants(pages: DataFrame, settings: DataFrame) -> DataFrame | None:
    """Rank every corpus under several settings at once.

    ``settings`` holds (corpus, damping, iterations), a few rows per corpus. All
    share one persisted adjacency, and those that differ only in iterations
    share one ranking, whose ranks are taken at each count asked for. Returns
    (damping, corpus, title, iterations, rank, rank_key), or None without settings.
    """
    variants = ["damping"]
    settings = settings.groupBy("corpus", "damping").agg(
        F.max("iterations").alias("iterations"), F.collect_set("iterations").alias("stops"))
    graph = rank.prepare_graph(pages)
    vgraph = rank.with_variants(graph, settings, variants)
    max_iterations = settings.agg(F.max("iterations")).first()[0]
    finished: list[DataFrame] = []
    try:
        current = (graph.pages.join(settings, "corpus")
                   .select(*variants, "corpus", "title", F.lit(1.0).alias("rank")))
        with session_settings(pages.sparkSession, vgraph.settings()):
            for i in range(1, (max_iterations or 0) + 1):
                step_graph = rank.RankGraph(
                    adjacency=vgraph.adjacency,
                    nodes=vgraph.nodes.where(F.col("iterations") >= i),
                    keys=vgraph.keys, variants=vgraph.variants,
                    partitions=vgraph.partitions)
                nxt = materialize(rank.rank_step(current, step_graph, None))
                finished.append(nxt.where(F.array_contains("stops", F.lit(i)))
                                .withColumn("iterations", F.lit(i)).drop("stops"))
                current = nxt.where(F.col("iterations") > i)
        result = materialize(_union(finished)) if finished else None
    finally:
        vgraph.release()
        graph.release()
    if result is None:
        return None
    return result.withColumn("rank_key", rank_key(F.col("rank")))


SWEEP_DAMPINGS = (0.5, 0.7, 0.85, 0.95)


def damping_sweep(pages: DataFrame, iterations: int = 1, dampings=SWEEP_DAMPINGS,
                  k: int = 10) -> DataFrame:
    """(corpus, damping, position, title, rank_key): top k per corpus and damping."""
    values = F.array(*[F.lit(float(d)) for d in dampings])
    settings = (pages.select("corpus").distinct()
                .select("corpus", F.explode(values).alias("damping"))
                .withColumn("iterations", F.lit(int(iterations))))
    ranked = rank_variants(pages, settings)
    if ranked is None:
        return pages.sparkSession.createDataFrame(
            [], "corpus string, damping double, position bigint, title string, rank_key bigint")
    return (order.top_few(ranked, k, keys=("corpus", "damping"))
            .select("corpus", "damping", "position", "title", "rank_key"))


def rank_concentration(ranks: DataFrame, k: int = 10) -> DataFrame:
    """(corpus, nodes, rank_sum, top10_share, top_node) from (corpus, title, rank)."""
    keyed = ranks.select("corpus", "title", "rank", rank_key(F.col("rank")).alias("rank_key"))
    totals = keyed.groupBy("corpus").agg(F.count(F.lit(1)).alias("nodes"),
                                         F.sum("rank").alias("rank_sum"))
    window = Window.partitionBy("corpus").orderBy(F.col("rank").desc(), F.col("title").asc())
    top_sum = (keyed.select("corpus", "rank", F.row_number().over(window).alias("n"))
               .where(F.col("n") <= k).groupBy("corpus").agg(F.sum("rank").alias("top_sum")))
    first = (order.top_few(keyed, 1).select("corpus", F.col("title").alias("top_node")))
    return (totals.join(top_sum, "corpus").join(first, "corpus")
            .select("corpus", "nodes", "rank_sum",
                    (F.col("top_sum") / F.col("rank_sum")).alias("top10_share"), "top_node"))
