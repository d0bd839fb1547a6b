"""Connected components of a graph too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.storage import materialize


LINKS_PER_TASK = 500_000


def _hang_on_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it instead."""
    return links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
    smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return _hang_on_smallest(both.where("v > u"), smallest).distinct()


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    # Every link runs from the larger node to the smaller one.
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return _hang_on_smallest(links, smallest).unionAll(smallest.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    ``links`` has two columns of one ordered type, the ends of undirected links;
    repeated links, links from a node to itself and links with a null end do no
    harm. Alternates two steps that hang each node's neighbours on the smallest
    node around it, until every component is a star. A node with very many links
    is summed up before the shuffle, and no component is gathered in one task.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    alone = ends.where("u = v").select("u").distinct()
    stars = materialize(ends.where("u > v").distinct())
    before, now = None, _state(stars)
    while now != before:
        # Few links need few tasks, each of which leaves files behind. What fits into one needs no shuffle.
        tasks = now[0] // LINKS_PER_TASK + 1
        stars = materialize(_small_star(_large_star(stars.coalesce(tasks), tasks), tasks))
        before, now = now, _state(stars)
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    linked = leaves.unionAll(centres)
    return linked.unionAll(alone.join(linked, alone["u"] == linked["node"], "left_anti")
                           .select(F.col("u").alias("node"), F.col("u").alias("component")))
