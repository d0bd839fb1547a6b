"""Damped link ranking over per-corpus graphs.

The update is rank'(v) = (1 - d) + d * sum(rank(u) / out_degree(u)) over edges
u -> v, taken from the previous iteration only. Pages without links send
nothing, so their rank is lost; nothing is normalised. From the first update on,
the nodes of a corpus are its page titles plus every link target.

Plan shape per iteration, designed for graphs far larger than memory:

* The static adjacency (pages with links) and node set are built once,
  hash-partitioned on (corpus, title) and persisted. They are never reshuffled.
* Each iteration joins the previous ranks to the adjacency on (corpus, title)
  (co-partitioned, so neither side moves), explodes links into contributions,
  and sums them per target with a partial aggregate before the shuffle, so a
  hub that receives a third of all edges still sends one row per map task.
* The new ranks are the node set left-joined to those sums; ranks are written
  to the shared checkpoint folder every second iteration, which bounds
  lineage and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranks import DEFAULT_DAMPING, as_damping, damped, rank_key
from linkrank.sources.storage import materialize, session_settings

# Settings for the rank loop only. The rank join is co-partitioned with the
# static adjacency and the sums are pre-aggregated, so adaptive re-planning has
# nothing to fix and would submit every stage as its own job; a runtime bloom
# filter would rescan the adjacency every iteration for no saving; and ranks
# grow with the graph, so they are never broadcast: the merge join needs no
# shuffle anyway.
LOOP_SETTINGS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
                 "spark.sql.adaptive.enabled": "false",
                 "spark.sql.autoBroadcastJoinThreshold": "-1"}
# Edges per partition of the persisted adjacency: small graphs get only as
# many partitions as they can keep busy, while graphs of a few hundred thousand
# edges already spread over every core. The session's shuffle partition count
# is the upper bound.
EDGES_PER_PARTITION = 50_000
# From this many partitions on, each holds more edges before another is added. Loops
# run every partition as a task at every step, and the driver keeps a record of each task.
SMALL_PARTITIONS = 32
EDGES_PER_LARGE_PARTITION = 250_000
# Edges that one partition may hold on a graph of any size.
MOST_EDGES = 5_000_000


@dataclass
class RankGraph:
    """The static part of a ranking: adjacency and node set, both persisted.

    adjacency: keys + (title, links, out_degree) for pages with at least one link.
    nodes: keys + (title) for every node, plus any per-variant columns.
    keys: the columns that separate independent graphs, normally ["corpus"].
    variants: extra key columns of the ranks, one ranking per value
    (for example one per damping factor); empty for a single ranking.
    """

    adjacency: DataFrame
    nodes: DataFrame
    keys: list[str] = field(default_factory=lambda: ["corpus"])
    variants: list[str] = field(default_factory=list)
    pages: DataFrame | None = None
    partitions: int = 0

    def settings(self) -> dict[str, str]:
        """Session settings for a loop over this graph: ``LOOP_SETTINGS``, and
        the graph's partition count for the per-iteration shuffle so the sums
        line up with the persisted adjacency and node set."""
        return {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(self.partitions)}

    def release(self) -> None:
        for df in (self.adjacency, self.nodes, self.pages):
            if df is not None:
                df.unpersist()

    def start_ranks(self) -> DataFrame:
        """keys + (title, rank): every page at 1.0; link targets hold nothing yet."""
        return (self.pages.select(*self.keys, "title", F.lit(1.0).alias("rank"))
                .repartition(self.partitions, *self.keys, "title"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def edges_of(pages: DataFrame, keys=("corpus",)) -> DataFrame:
    """keys + (src, dst, out_degree): one row per page and distinct link."""
    keys = list(keys)
    return (pages.where(F.size("links") > 0)
            .select(*keys, F.col("title").alias("src"),
                    F.explode("links").alias("dst"),
                    F.size("links").cast("int").alias("out_degree")))


def node_titles(pages: DataFrame, keys=("corpus",)) -> DataFrame:
    """keys + (title): page titles and every link target, once each."""
    keys = list(keys)
    targets = pages.select(*keys, F.explode("links").alias("title"))
    return pages.select(*keys, "title").unionByName(targets).distinct()


def graph_partitions(edges: int, enough: int) -> int:
    """Partitions for a graph of ``edges`` edges: one per ``EDGES_PER_PARTITION``
    up to ``SMALL_PARTITIONS``, one per ``EDGES_PER_LARGE_PARTITION`` up to ``enough``,
    then only as many more as keep each under ``MOST_EDGES``."""
    holding = lambda most: -(-int(edges) // most)
    wanted = max(min(SMALL_PARTITIONS, holding(EDGES_PER_PARTITION)), holding(EDGES_PER_LARGE_PARTITION))
    return max(1, min(int(enough), wanted), holding(MOST_EDGES))


def prepare_graph(pages: DataFrame, keys=("corpus",)) -> RankGraph:
    """Build and persist the static adjacency and node set of ``pages``.

    ``pages`` holds keys + (title, links) with one row per key and title. The
    pages are persisted first; the job that fills that cache also counts the
    edges, which sizes the partition count (see ``graph_partitions``). Adjacency and node set are then
    hash-partitioned on keys + title with that count, so each iteration's
    joins line up with them.
    """
    keys = list(keys)
    pages = pages.select(*keys, "title", "links").persist()
    edges = pages.agg(F.sum(F.size("links")).alias("edges")).first()["edges"] or 0
    n = graph_partitions(edges, _partitions(pages))
    adjacency = (pages.where(F.size("links") > 0)
                 .select(*keys, "title", "links",
                         F.size("links").cast("int").alias("out_degree"))
                 .repartition(n, *keys, "title")
                 .sortWithinPartitions(*keys, "title")
                 .persist())
    # Sorted within partitions so the per-iteration merge joins skip their sorts.
    nodes = (node_titles(pages, keys).repartition(n, *keys, "title")
             .sortWithinPartitions(*keys, "title").persist())
    return RankGraph(adjacency=adjacency, nodes=nodes, keys=keys, pages=pages, partitions=n)


def with_variants(graph: RankGraph, settings: DataFrame, variants: list[str]) -> RankGraph:
    """Rank several variants of each graph at once (for example several damping
    factors). ``settings`` holds graph keys + variant columns + damping, a few
    rows per graph; it is joined to the node set by equi-join on the keys."""
    cols = [c for c in settings.columns if c not in graph.keys]
    nodes = (graph.nodes.join(settings, graph.keys)
             .select(*variants, *graph.keys, "title",
                     *[c for c in cols if c not in variants])
             .repartition(graph.partitions, *graph.keys, "title")
             .persist())
    return RankGraph(adjacency=graph.adjacency, nodes=nodes, keys=graph.keys,
                     variants=list(variants), pages=graph.pages, partitions=graph.partitions)


def contribution_rows(ranks: DataFrame, graph: RankGraph) -> DataFrame:
    """variants + keys + (src, dst, contribution): rank / out_degree per edge."""
    return (ranks.join(graph.adjacency, [*graph.keys, "title"])
            .select(*graph.variants, *graph.keys, F.col("title").alias("src"),
                    F.explode("links").alias("dst"),
                    (F.col("rank") / F.col("out_degree")).alias("contribution")))


def received(ranks: DataFrame, graph: RankGraph) -> DataFrame:
    """variants + keys + (title, total): summed contributions per target."""
    return (contribution_rows(ranks, graph)
            .groupBy(*graph.variants, *graph.keys, F.col("dst").alias("title"))
            .agg(F.sum("contribution").alias("total")))


def rank_step(ranks: DataFrame, graph: RankGraph, damping=DEFAULT_DAMPING) -> DataFrame:
    """One full update: variants + keys + (title, rank) for every node.

    ``damping`` is a number, or None to read it from the node set's
    ``damping`` column (one factor per variant). A node-set column
    ``own_share`` says how much each node gets by itself. Extra node-set
    columns are carried along.
    """
    d: Column = F.col("damping") if damping is None else as_damping(damping)
    key = [*graph.variants, *graph.keys, "title"]
    extra = [c for c in graph.nodes.columns if c not in key]
    own_share = F.col("own_share") if "own_share" in extra else None
    return (graph.nodes.join(received(ranks, graph), key, "left")
            .select(*key, *extra, damped(F.col("total"), d, own_share).alias("rank")))


def iterate(ranks: DataFrame, graph: RankGraph, iterations: int,
            damping=DEFAULT_DAMPING, on_step=None, checkpoint_every: int = 2) -> DataFrame:
    """Apply ``iterations`` updates, checkpointing ranks to shared storage.

    Ranks are checkpointed every ``checkpoint_every`` updates and after the
    last one: lineage never grows past that many steps, and a lost executor
    costs at most that many steps of recomputation. ``on_step(i, previous,
    current)``, for callers that trace or stop early, sees every update
    checkpointed; it returns False to stop.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    every = 1 if on_step is not None else max(1, int(checkpoint_every))
    current = ranks
    with session_settings(ranks.sparkSession, graph.settings()):
        for i in range(1, iterations + 1):
            nxt = rank_step(current, graph, damping)
            if i % every == 0 or i == iterations:
                nxt = materialize(nxt)
            if on_step is not None and on_step(i, current, nxt) is False:
                return nxt
            current = nxt
    return current


def pagerank(pages: DataFrame, iterations: int = 1, damping=DEFAULT_DAMPING,
             keys=("corpus",)) -> DataFrame:
    """keys + (title, rank, rank_key) of every node after ``iterations`` updates."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    graph = prepare_graph(pages, keys)
    try:
        ranks = iterate(graph.start_ranks(), graph, iterations, damping)
    finally:
        graph.release()
    return ranks.select(*keys, "title", "rank", rank_key(F.col("rank")).alias("rank_key"))


def attach_links(ranks: DataFrame, graph: RankGraph) -> DataFrame:
    """Add each node's links: the page's links, or empty for a target-only node."""
    key = [*graph.keys, "title"]
    return (ranks.join(graph.adjacency.select(*key, "links"), key, "left")
            .withColumn("links", F.coalesce(F.col("links"), F.array().cast("array<string>"))))


# Operators over a saved state: keys + (title, step, rank, links), where
# repeated identical rows count once.

def distinct_state(state: DataFrame) -> DataFrame:
    """A saved state with exact repeats removed."""
    return state.dropDuplicates(["corpus", "title"])


def contributions(state: DataFrame) -> DataFrame:
    """(corpus, src, dst, contribution) for every link of every saved node."""
    nodes = distinct_state(state).where(F.size("links") > 0)
    return nodes.select("corpus", F.col("title").alias("src"),
                        F.explode("links").alias("dst"),
                        (F.col("rank") / F.size("links")).alias("contribution"))


def damped_sum(state: DataFrame, damping=DEFAULT_DAMPING) -> DataFrame:
    """(corpus, title, rank) for every node that receives a contribution."""
    return (contributions(state).groupBy("corpus", F.col("dst").alias("title"))
            .agg(F.sum("contribution").alias("total"))
            .select("corpus", "title", damped(F.col("total"), as_damping(damping)).alias("rank")))


def state_graph(state: DataFrame) -> tuple[DataFrame, RankGraph, DataFrame]:
    """From a saved state: start ranks, the persisted graph, and per-corpus step."""
    nodes = distinct_state(state)
    graph = prepare_graph(nodes.select("corpus", "title", "links"))
    ranks = nodes.select("corpus", "title", "rank")
    steps = nodes.groupBy("corpus").agg(F.max("step").alias("step"))
    return ranks, graph, steps


def continue_state(state: DataFrame, iterations: int, damping=DEFAULT_DAMPING) -> DataFrame:
    """(corpus, title, step, rank, links) after ``iterations`` more updates.

    The step of each corpus advances by ``iterations``; target-only nodes get
    empty links.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    ranks, graph, steps = state_graph(state)
    try:
        final = iterate(ranks, graph, iterations, damping)
        final = materialize(attach_links(final, graph))
    finally:
        graph.release()
    return (final.join(steps, "corpus")
            .select("corpus", "title", (F.col("step") + iterations).cast("int").alias("step"),
                    "rank", "links"))


def merge_ranks(state: DataFrame, damping=DEFAULT_DAMPING) -> DataFrame:
    """One full update of a saved state, keeping unlinked pages and adding
    missing targets as nodes: (corpus, title, step, rank, links)."""
    return continue_state(state, 1, damping)
