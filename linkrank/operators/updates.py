"""Converged ranks that are brought up to date instead of computed anew.

Converged ranks are those that one more update leaves unchanged. What an update
would still change at a node is its residual. When pages change, residuals arise
only at the targets of changed pages and at new nodes. Pushing a residual adds it to
the node's rank and passes its damped share on to the node's targets, where it
fades; pages far from any change send nothing.

If no residual is above e * (1 - damping), every rank is within the fraction e
of its converged value. Residuals below that are saved with the ranks, so errors
do not add up over many updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranks import DEFAULT_DAMPING
from linkrank.operators.rank import RankGraph, prepare_graph
from linkrank.sources.storage import materialize, session_settings

# Relative error of every rank, at most.
ERROR = 5e-4
NODE = ["corpus", "title"]
# Pushes between two looks at what is left.
PUSHES = 3


def _large(tolerance: float):
    return F.abs("residual") > tolerance


def _push(state: DataFrame, graph: RankGraph, damping: float, tolerance: float) -> DataFrame:
    """Move every large residual into its node's rank and on to the node's targets."""
    sent = (state.where(_large(tolerance)).join(graph.adjacency, NODE)
            .select("corpus", F.explode("links").alias("title"), (damping * F.col("residual") / F.col("out_degree")).alias("sent"))
            .groupBy(*NODE).agg(F.sum("sent").alias("arriving")))
    kept = state.select(*NODE, (F.col("rank") + F.when(_large(tolerance), F.col("residual")).otherwise(0.0)).alias("rank"),
                        F.when(_large(tolerance), 0.0).otherwise(F.col("residual")).alias("residual"))
    return kept.join(sent, NODE, "left").select(*NODE, "rank", (F.col("residual") + F.coalesce("arriving", F.lit(0.0))).alias("residual"))


def _settle(state: DataFrame, graph: RankGraph, damping: float, error: float) -> DataFrame:
    """Push residuals of (corpus, title, rank, residual) until all are small.

    The state is partitioned like the graph, so a push shuffles nothing but what it sends.
    """
    tolerance = error * (1 - damping)
    while not state.where(_large(tolerance)).isEmpty():
        for _ in range(PUSHES):
            state = _push(state, graph, damping, tolerance)
        state = materialize(state)
    return state


def update_ranks(saved: DataFrame, before: DataFrame, after: DataFrame, damping: float = DEFAULT_DAMPING,
                 error: float = ERROR) -> DataFrame:
    """(corpus, title, rank, residual) of every node of ``after``.

    ``saved`` is an earlier result for the pages ``before``; pages hold (corpus,
    title, links), one row per title. Every rank is within the fraction ``error`` of
    its converged value. Nodes that are no longer in the graph have no row.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    old = before.select(*NODE, F.col("links").alias("old"))
    changed = (old.join(after.select(*NODE, F.col("links").alias("new")), NODE, "full_outer")
               .where(~F.col("old").eqNullSafe(F.col("new"))).join(saved.select(*NODE, "rank"), NODE))
    moved = lambda links, sign: F.transform(F.coalesce(links, F.array().cast("array<string>")), lambda title: F.struct(
        title.alias("title"), (sign * damping * F.col("rank") / F.size(links)).alias("change")))
    changes = (changed.select("corpus", F.inline(F.concat(moved("old", -1), moved("new", 1))))
               .groupBy(*NODE).agg(F.sum("change").alias("change")))
    graph = prepare_graph(after)
    try:
        # These settings also keep saved ranks, which grow with the graph, from being gathered for a broadcast.
        with session_settings(after.sparkSession, graph.settings()):
            # A new node has no rank yet, so all that it starts with is residual.
            state = materialize(graph.nodes.select(*NODE).join(saved, NODE, "left").join(changes, NODE, "left").select(
                *NODE, F.coalesce("rank", F.lit(0.0)).alias("rank"),
                (F.coalesce("residual", F.lit(1 - damping)) + F.coalesce("change", F.lit(0.0))).alias("residual")))
            return _settle(state, graph, damping, error)
    finally:
        graph.release()


def converged_ranks(pages: DataFrame, damping: float = DEFAULT_DAMPING, error: float = ERROR) -> DataFrame:
    """The first result to save: ``update_ranks`` from an empty graph."""
    nothing = pages.sparkSession.createDataFrame([], "corpus string, title string, rank double, residual double")
    return update_ranks(nothing, pages.limit(0), pages, damping, error)
