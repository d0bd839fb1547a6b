"""One-pass estimates with bounded-memory sketches.

Each estimate is a single aggregate whose per-task state is a fixed-size
sketch (HyperLogLog++, a frequent-items sketch, a quantile summary), merged
across tasks; no exact distinct set, count table or sort is built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import edges_of

# Relative standard error of the distinct-count sketch; 5% is five deviations.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch: its count error stays below
# 3.5 / 16384 of all edges (the sketch rounds its map up to 2^14 entries),
# well under the half-tenth of a percent between reporting thresholds.
TRACKED_ITEMS = 10000
QUANTILE_ACCURACY = 10000


def approx_distinct_targets(pages: DataFrame) -> DataFrame:
    """(corpus, distinct_targets) for corpora with at least one edge."""
    return (edges_of(pages).groupBy("corpus")
            .agg(F.approx_count_distinct("dst", DISTINCT_RSD).cast("double")
                 .alias("distinct_targets")))


def approx_top_linked(pages: DataFrame, share: float = 0.01,
                      slack: float = 0.0005) -> DataFrame:
    """(corpus, node, in_degree_estimate) for nodes receiving at least ``share``
    of their corpus's edges, from one frequent-items aggregate per corpus.

    Nodes are reported from ``share - slack`` of the edges, so the sketch's
    small count error can neither drop a node at ``share`` nor admit one far
    below it. At most 1 / (share - slack) nodes can truly reach that; the
    sketch returns twice as many candidates so over-counted items cannot crowd
    out a true one.
    """
    most = 2 * math.ceil(1.0 / (share - slack))
    sketch = F.expr(f"approx_top_k(dst, {most}, {TRACKED_ITEMS})")
    heavy = (edges_of(pages).groupBy("corpus")
             .agg(F.count(F.lit(1)).alias("edges"), sketch.alias("items")))
    return (heavy.select("corpus", "edges", F.explode("items").alias("item"))
            .select("corpus", F.col("item.item").alias("node"),
                    F.col("item.count").cast("double").alias("in_degree_estimate"), "edges")
            .where(F.col("in_degree_estimate") >= (share - slack) * F.col("edges"))
            .select("corpus", "node", "in_degree_estimate"))


def approx_rank_quantiles(ranks: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """(corpus, q, rank): approximate rank quantiles per corpus, each the rank of a node."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (ranks.groupBy("corpus")
            .agg(F.percentile_approx("rank", qs, QUANTILE_ACCURACY).alias("values"))
            .select("corpus", F.posexplode("values").alias("i", "rank"))
            .select("corpus", F.element_at(qs, F.col("i") + 1).alias("q"), "rank"))
