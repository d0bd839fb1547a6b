"""Rank arithmetic: the golden graph, laws of the update, and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import analysis, parse, rank
from linkrank.sources import adjacency, state as state_io

GOLDEN = [
    "<page><title>A</title><text>[[B]] [[c|see]] [[B#History]]</text></page>",
    "<page><title>B</title><text>[[C]] [[Ghost]] [[Category:X]]</text></page>",
    "<page><title>C</title><text>[[a]] [[E]] [[#Notes]]</text></page>",
    "<page><title>D</title><text>[[C]] [[D]] [[A|see: this]]</text></page>",
    "<page><title>E</title><text>no links</text></page>",
    "<page><title>F</title><text>[[|x]]</text></page>",
    "<page><title>F</title><text>second copy</text></page>",
    "<page><title>Talk:A</title><text>[[F]]</text></page>",
    "<page><text>[[F]]</text></page>",
]
EXPECTED = {
    1: {"A": 0.575, "B": 0.575, "C": 1.425, "D": 0.575, "E": 0.575, "F": 0.15, "Ghost": 0.575},
    2: {"A": 0.755625, "B": 0.394375, "C": 0.883125, "D": 0.394375, "E": 0.755625,
        "F": 0.15, "Ghost": 0.394375},
    3: {"A": 0.525328125, "B": 0.471140625, "C": 0.806359375, "D": 0.317609375,
        "E": 0.525328125, "F": 0.15, "Ghost": 0.317609375},
}
SUMS = {1: 4.45, 2: 3.7275, 3: 3.113375}


@pytest.fixture
def golden_pages(make_dump):
    return parse.pages_of(make_dump(GOLDEN))


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_golden_ranks(golden_pages, iterations):
    got = {r.title: r.rank for r in rank.pagerank(golden_pages, iterations).collect()}
    assert got.keys() == EXPECTED[iterations].keys()
    for title, value in EXPECTED[iterations].items():
        assert got[title] == pytest.approx(value, abs=1e-12)
    assert sum(got.values()) == pytest.approx(SUMS[iterations], abs=1e-12)


def random_pages(spark, seed, corpora=("a", "b"), pages=30, targets=45):
    rng = random.Random(seed)
    rows = []
    for corpus in corpora:
        for p in range(pages):
            k = rng.choice([0, 0, 1, 2, 3, 5, 8])
            links = sorted({f"N{rng.randrange(targets)}" for _ in range(k)})
            rows.append((corpus, f"N{p}", links))
    return spark.createDataFrame(rows, "corpus string, title string, links array<string>")


def test_laws_on_random_graphs(spark):
    d = 0.85
    pages = random_pages(spark, 11)
    rows = pages.collect()
    before = rank.pagerank(pages, 2).collect()
    after = {(r.corpus, r.title): r.rank for r in rank.pagerank(pages, 3).collect()}
    titles = {(r.corpus, r.title) for r in rows}
    targets = {(r.corpus, t) for r in rows for t in r.links}
    assert set(after) == titles | targets
    assert min(after.values()) >= 1 - d - 1e-12
    linked = {(r.corpus, r.title) for r in rows if r.links}
    for corpus in ("a", "b"):
        prev = {(r.corpus, r.title): r.rank for r in before if r.corpus == corpus}
        nodes = [k for k in after if k[0] == corpus]
        expected = (1 - d) * len(nodes) + d * sum(v for k, v in prev.items() if k in linked)
        assert sum(after[k] for k in nodes) == pytest.approx(expected, rel=1e-12)


def test_brute_force_matches(spark):
    d = 0.85
    pages = random_pages(spark, 5, corpora=("c",))
    rows = pages.collect()
    nodes = {r.title for r in rows} | {t for r in rows for t in r.links}
    ranks = {r.title: 1.0 for r in rows}
    for _ in range(4):
        nxt = {v: 1 - d for v in nodes}
        for r in rows:
            for t in r.links:
                nxt[t] += d * ranks.get(r.title, 0.0) / len(r.links)
        ranks = nxt
    got = {r.title: r.rank for r in rank.pagerank(pages, 4).collect()}
    assert got.keys() == ranks.keys()
    for k, v in ranks.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_partition_count_does_not_change_ranks(spark, monkeypatch):
    pages = random_pages(spark, 3)
    first = {(r.corpus, r.title): r.rank_key for r in rank.pagerank(pages, 3).collect()}
    # Few edges per partition, so the graph spreads over every allowed partition.
    monkeypatch.setattr(rank, "EDGES_PER_PARTITION", 5)
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = {(r.corpus, r.title): r.rank_key
                   for r in rank.pagerank(pages.repartition(5), 3).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == first


def test_partition_count_follows_graph_size():
    assert rank.graph_partitions(0, 200) == 1
    assert rank.graph_partitions(rank.EDGES_PER_PARTITION * 3 + 1, 200) == 4
    assert rank.graph_partitions(rank.EDGES_PER_PARTITION * 1000, 200) == 200
    assert rank.graph_partitions(rank.MOST_EDGES * 1000, 200) == 1000


def test_ten_times_the_edges_need_fewer_than_ten_times_the_tasks():
    assert rank.graph_partitions(440_000, 200) == 9
    assert rank.graph_partitions(4_400_000, 200) == 32
    assert rank.graph_partitions(26_400_000, 200) == 106


def saved_state(pages, iterations):
    graph = rank.prepare_graph(pages)
    try:
        final = rank.iterate(graph.start_ranks(), graph, iterations)
        out = rank.attach_links(final, graph).withColumn("step", F.lit(iterations))
        return out.select("corpus", "title", "step", "rank", "links").collect()
    finally:
        graph.release()


def test_stop_save_and_continue_equals_one_run(spark, scratch):
    pages = random_pages(spark, 21)
    whole = {(r.corpus, r.title): r.rank for r in rank.pagerank(pages, 5).collect()}
    first = spark.createDataFrame(saved_state(pages, 2), state_io.STATE_COLUMNS)
    state_io.write_state(first, f"{scratch}/state")
    continued = rank.continue_state(state_io.read_state(spark, f"{scratch}/state"), 3).collect()
    assert {r.step for r in continued} == {5}
    got = {(r.corpus, r.title): r.rank for r in continued}
    assert got.keys() == whole.keys()
    for k, v in whole.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_continue_through_adjacency_text(spark, scratch):
    pages = random_pages(spark, 8)
    whole = {(r.corpus, r.title): r.rank for r in rank.pagerank(pages, 3).collect()}
    first = spark.createDataFrame(saved_state(pages, 1), state_io.STATE_COLUMNS)
    lines, rejects = adjacency.write_adjacency(first, f"{scratch}/adj")
    assert rejects.count() == 0
    valid, bad = adjacency.load_adjacency_text(spark, f"{scratch}/adj", 1)
    assert bad.count() == 0
    continued = rank.continue_state(valid.select("corpus", "title", "step", "rank", "links"), 2)
    got = {(r.corpus, r.title): r.rank for r in continued.collect()}
    assert got == whole


def test_contributions_and_damped_sum_on_state(spark):
    state = spark.createDataFrame(
        [("w", "A", 1, 1.0, ["B", "C"]), ("w", "A", 1, 1.0, ["B", "C"]),
         ("w", "B", 1, 0.5, ["B"]), ("w", "C", 1, 2.0, [])], state_io.STATE_COLUMNS)
    contribs = {(r.src, r.dst): r.contribution for r in rank.contributions(state).collect()}
    assert contribs == {("A", "B"): 0.5, ("A", "C"): 0.5, ("B", "B"): 0.5}
    sums = {r.title: r.rank for r in rank.damped_sum(state).collect()}
    assert sums == pytest.approx({"B": 0.15 + 0.85 * 1.0, "C": 0.15 + 0.85 * 0.5})
    merged = {r.title: (r.step, r.rank, list(r.links)) for r in rank.merge_ranks(state).collect()}
    assert merged["A"] == (2, pytest.approx(0.15), ["B", "C"])
    assert merged["C"][2] == []


def test_star_graph_hub(spark):
    rows = [("s", f"P{i}", ["Hub"]) for i in range(2000)] + [("s", "Hub", [])]
    pages = spark.createDataFrame(rows, "corpus string, title string, links array<string>")
    got = {r.title: r.rank for r in rank.pagerank(pages, 2).collect()}
    assert got["Hub"] == pytest.approx(0.15 + 0.85 * 2000 * 0.15)
    assert got["P7"] == pytest.approx(0.15)


def test_rank_trace_law(golden_pages):
    d = 0.85
    trace = sorted(analysis.rank_trace(golden_pages, 3).collect(), key=lambda r: r.iteration)
    assert [r.rank_sum for r in trace] == pytest.approx([SUMS[1], SUMS[2], SUMS[3]])
    previous = 6.0
    for r in trace:
        assert r.rank_sum == pytest.approx((1 - d) * r.nodes + d * (previous - r.lost))
        previous = r.rank_sum
    assert trace[0].lost == pytest.approx(2.0)
    assert trace[0].max_change == pytest.approx(0.85)


def test_until_converged_stops_per_corpus(spark):
    pages = random_pages(spark, 2)
    got = analysis.pagerank_until_converged(pages, eps=1e-3, max_iterations=200).collect()
    per_corpus = {}
    for r in got:
        per_corpus.setdefault(r.corpus, set()).add(r.iterations)
    assert all(len(v) == 1 for v in per_corpus.values())
    def ranks_after(corpus, n):
        if n == 0:
            return {r.title: 1.0 for r in pages.where(F.col("corpus") == corpus).collect()}
        return {r.title: r.rank for r in rank.pagerank(pages.where(F.col("corpus") == corpus), n).collect()}

    def moved(a, b):
        return max(abs(b[k] - a.get(k, 0.0)) for k in b)

    for corpus, (n,) in per_corpus.items():
        fixed = ranks_after(corpus, n)
        assert {r.title: r.rank for r in got if r.corpus == corpus} == pytest.approx(fixed, abs=1e-12)
        assert moved(ranks_after(corpus, n - 1), fixed) <= 1e-3
        if n > 1:
            assert moved(ranks_after(corpus, n - 2), ranks_after(corpus, n - 1)) > 1e-3


def test_iterations_below_one_are_rejected(golden_pages):
    with pytest.raises(ValueError):
        rank.pagerank(golden_pages, 0)


def test_lost_cached_blocks_recompute_to_the_same_ranks(spark):
    pages = random_pages(spark, 17)
    whole = {(r.corpus, r.title): r.rank for r in rank.pagerank(pages, 4).collect()}
    graph = rank.prepare_graph(pages)

    def drop_caches(i, previous, current):
        # As if the executors holding the cached graph were lost after step 2.
        if i == 2:
            graph.adjacency.unpersist(blocking=True)
            graph.nodes.unpersist(blocking=True)
        return True

    try:
        final = rank.iterate(graph.start_ranks(), graph, 4, on_step=drop_caches)
        got = {(r.corpus, r.title): r.rank for r in final.collect()}
    finally:
        graph.release()
    assert got == whole
