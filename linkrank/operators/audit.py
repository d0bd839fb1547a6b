"""Checks of a saved rank state before a job continues from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import distinct_state


def rank_state_audit(state: DataFrame) -> DataFrame:
    """Per corpus: rows, nodes, repeated, dangling, edges, unknown_targets,
    step, rank_sum, min_rank and max_rank (over distinct nodes)."""
    rows = state.groupBy("corpus").agg(F.count(F.lit(1)).alias("rows"),
                                       F.max("step").alias("step"))
    nodes = distinct_state(state)
    node_stats = nodes.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.size("links") == 0, 1)).alias("dangling"),
        F.sum(F.size("links")).cast("bigint").alias("edges"),
        F.sum("rank").alias("rank_sum"), F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"))
    targets = nodes.select("corpus", F.explode("links").alias("title")).distinct()
    unknown = (targets.join(nodes.select("corpus", "title"), ["corpus", "title"], "left_anti")
               .groupBy("corpus").agg(F.count(F.lit(1)).alias("unknown_targets")))
    return (rows.join(node_stats, "corpus").join(unknown, "corpus", "left")
            .select("corpus", "rows", "nodes", (F.col("rows") - F.col("nodes")).alias("repeated"),
                    "dangling", "edges",
                    F.coalesce("unknown_targets", F.lit(0).cast("bigint")).alias("unknown_targets"),
                    F.col("step").cast("int").alias("step"), "rank_sum", "min_rank", "max_rank"))
