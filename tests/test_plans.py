"""Physical plans: no Python in the rank loop, no cartesian products, no
reshuffle of the static graph, pruned scans."""

import re

from linkrank.operators import graph, order, parse, rank
from linkrank.sources.storage import materialize, session_settings
from linkrank.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df):
    """Names and descriptions of the physical plan's operators. A scan of a
    persisted or checkpointed input is a leaf: how it was first computed is
    not part of this plan."""
    found = []

    def walk(node):
        found.append((node.nodeName(), node.toString()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_iteration_shuffles_only_partial_sums(spark, tables, monkeypatch):
    # Few edges per partition, so the graph spreads over several partitions.
    monkeypatch.setattr(rank, "EDGES_PER_PARTITION", 1000)
    pages = parse.pages_of(read_table(spark, tables, "dump_lines"))
    g = rank.prepare_graph(pages)
    assert g.partitions > 1
    try:
        with session_settings(spark, g.settings()):
            ranks = materialize(rank.rank_step(g.start_ranks(), g))
            step = rank.rank_step(ranks, g)
            plan = plan_of(step)
            step_nodes = plan_nodes(step)
    finally:
        g.release()
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    exchanges = [text for name, text in step_nodes if "Exchange" in name]
    assert len(exchanges) == 1, exchanges
    assert "partial_sum" in exchanges[0] or "partial_sum" in plan
    # Ranks, adjacency and node set arrive sorted; only the fresh sums are sorted.
    assert [name for name, _ in step_nodes].count("Sort") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    dump = read_table(spark, tables, "dump_lines")
    plan = plan_of(graph.namespace_counts(dump))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "line_id" not in schema and "page" in schema


def test_dedupe_aggregates_partially_before_shuffle(spark, tables):
    plan = plan_of(parse.pages_of(read_table(spark, tables, "dump_lines")))
    assert "partial_min" in plan


def test_counts_per_target_combine_before_shuffle(spark, tables):
    pages = parse.pages_of(read_table(spark, tables, "dump_lines"))
    plan = plan_of(graph.in_degrees(pages))
    assert "partial_count" in plan


def test_numbering_leaves_sorted_rows_in_place(spark):
    rows = spark.range(1000).selectExpr("'w' as corpus", "cast(id as string) as title", "id % 7 as rank_key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        names = [name for name, _ in plan_nodes(order.sort_ranks(rows))]
        plan = plan_of(order.sort_ranks(rows))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan and "Exchange" not in names
