"""Sketch-based estimates and random-walk ranks against exact answers."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import approx, graph, parse, walks
from linkrank.sources.tables import read_table


@pytest.fixture(scope="module")
def pages(spark, tables):
    return parse.pages_of(read_table(spark, tables, "dump_lines")).persist()


def test_distinct_targets_within_five_percent(pages):
    exact = {r.corpus: r.n for r in graph.edge_list(pages).groupBy("corpus")
             .agg(F.count_distinct("dst").alias("n")).collect()}
    got = {r.corpus: r.distinct_targets for r in approx.approx_distinct_targets(pages).collect()}
    assert got.keys() == exact.keys()
    for corpus, n in exact.items():
        assert abs(got[corpus] - n) <= 0.05 * n


def test_heavy_hitters(pages):
    degrees = graph.in_degrees(pages).collect()
    edges = {r.corpus: r.n for r in graph.edge_list(pages).groupBy("corpus").count()
             .withColumnRenamed("count", "n").collect()}
    got = {(r.corpus, r.node): r.in_degree_estimate for r in approx.approx_top_linked(pages).collect()}
    for r in degrees:
        e = edges.get(r.corpus, 0)
        key = (r.corpus, r.node)
        if e and r.in_degree >= 0.01 * e:
            assert key in got
        if key in got:
            assert r.in_degree >= 0.009 * e
            assert abs(got[key] - r.in_degree) <= 0.001 * e


def test_rank_quantiles(spark, pages):
    from linkrank.operators import rank
    ranks = rank.pagerank(pages, 1).collect()
    got = approx.approx_rank_quantiles(spark.createDataFrame(ranks)).collect()
    by_corpus = {}
    for r in ranks:
        by_corpus.setdefault(r.corpus, []).append(r.rank)
    for r in got:
        values = by_corpus[r.corpus]
        assert r.rank in values
        # Equal ranks cover a range of quantiles, which must hold q.
        below = sum(v < r.rank for v in values) / len(values)
        up_to = sum(v <= r.rank for v in values) / len(values)
        assert below - 0.01 <= r.q <= up_to + 0.01


def test_random_walks_approach_the_fixed_point(spark):
    import numpy as np
    rows = [("w", "A", ["B", "C"]), ("w", "B", ["C"]), ("w", "C", ["A"]), ("w", "D", ["C", "E"]),
            ("w", "E", [])]
    d = 0.85
    names = ["A", "B", "C", "D", "E"]
    index = {n: i for i, n in enumerate(names)}
    step = np.zeros((5, 5))
    for _, src, links in rows:
        for dst in links:
            step[index[src], index[dst]] = 1.0 / len(links)
    # Fixed point of r = (1 - d) + d * r P, solved directly.
    exact = (1 - d) * np.linalg.solve((np.eye(5) - d * step).T, np.ones(5))
    small = spark.createDataFrame(rows, "corpus string, title string, links array<string>")
    est = {r.title: r.rank for r in walks.monte_carlo_rank(small, walks=4000, seed=3).collect()}
    assert sorted(est) == names
    for name in names:
        assert est[name] == pytest.approx(exact[index[name]], rel=0.05)


def test_walks_that_would_never_stop_are_refused(spark):
    ring = spark.createDataFrame([("w", "A", ["B"]), ("w", "B", ["A"])], "corpus string, title string, links array<string>")
    with pytest.raises(ValueError, match="damping"):
        walks.monte_carlo_rank(ring, damping=1.0)
