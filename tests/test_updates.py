"""Updated ranks against a full ranking by plain iteration."""

import random

from linkrank.operators import rank, updates
from linkrank.plans import over_tables
from linkrank.sources.storage import materialize, session_settings

PAGES = "corpus string, title string, links array<string>"


def plain_ranks(pages):
    links = {(corpus, title): [(corpus, t) for t in targets] for corpus, title, targets in pages}
    ranks = dict.fromkeys([*links, *(t for targets in links.values() for t in targets)], 1.0)
    for _ in range(300):
        nxt = dict.fromkeys(ranks, 0.15)
        for node, targets in links.items():
            for target in targets:
                nxt[target] += 0.85 * ranks[node] / len(targets)
        ranks = nxt
    return ranks


def assert_close(rows, expected):
    got = {(r.corpus, r.title): r.rank for r in rows}
    assert set(got) == set(expected)
    assert max(abs(got[n] / expected[n] - 1) for n in expected) < 1e-3


def test_updates_in_pieces_equal_a_full_ranking(spark):
    rng = random.Random(3)
    titles = [f"T{i}" for i in range(80)]
    page = lambda: sorted({t for t in rng.choices([*titles, "Hub", "Hub", "Red"], k=rng.randrange(6))})
    pages = {("w", t): page() for t in titles}
    frame = lambda: spark.createDataFrame([(*k, v) for k, v in pages.items()], PAGES)
    before = frame()
    state = updates.converged_ranks(before)
    assert_close(state.collect(), plain_ranks([(*k, v) for k, v in pages.items()]))
    for piece in range(3):
        for title in rng.sample(titles, 4):
            pages[("w", title)] = page()
        pages.pop(("w", rng.choice([t for c, t in pages])))
        pages[("w", f"New {piece}")] = ["Hub", f"New red {piece}"]
        pages[("w", "Red")] = ["T1"]
        after = frame()
        state, before = updates.update_ranks(state, before, after), after
        assert_close(state.collect(), plain_ranks([(*k, v) for k, v in pages.items()]))


def test_ranks_after_the_feed(spark, tables):
    pages = over_tables.stream_link_graph(spark, tables).collect()
    assert_close(over_tables.update_ranks(spark, tables).collect(), plain_ranks([(r.corpus, r.title, r.links) for r in pages]))


def test_a_push_shuffles_only_what_it_sends(spark, monkeypatch):
    # Few edges per partition, so the graph spreads over several partitions.
    monkeypatch.setattr(rank, "EDGES_PER_PARTITION", 10)
    graph = rank.prepare_graph(spark.createDataFrame([("w", f"T{i}", ["Hub", f"T{i + 1}"]) for i in range(40)], PAGES))
    try:
        # Cached tables tell how they are partitioned only once they are filled.
        assert graph.nodes.count() == 42 and graph.adjacency.count() == 40
        with session_settings(spark, graph.settings()):
            state = materialize(graph.nodes.selectExpr("corpus", "title", "0D AS rank", "0.15D AS residual"))
            pushed = updates._push(state, graph, 0.85, 1e-4)
            assert pushed.rdd.getNumPartitions() == graph.partitions > 1
            plan = pushed._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
            assert plan.count("Exchange hashpartitioning") == 1
    finally:
        graph.release()
