"""Rank keys, report text, positions and top-k."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.operators import order


def keyed(spark, rows):
    ranks = spark.createDataFrame(rows, "corpus string, title string, rank double")
    return order.quantize_ranks(ranks)


def test_keys_and_text(spark):
    rows = [("c", "a", 0.123449), ("c", "b", 0.25625), ("c", "c", 30000.0),
            ("c", "d", 0.15), ("c", "e", 0.14999999999999997), ("c", "f", 0.7556250000000001)]
    got = {r.title: (r.rank_key, r.rank_text) for r in keyed(spark, rows).collect()}
    assert got["a"] == (12344, "      0.1234")
    assert got["b"] == (25625, "      0.2563")
    assert got["c"] == (3000000000, "  30000.0000")
    assert got["d"] == (15000, "      0.1500")
    assert got["e"] == (15000, "      0.1500")
    assert got["f"] == (75562, "      0.7556")


def test_numeric_order_and_title_ties(spark):
    rows = [("c", "B", 0.500009), ("c", "A", 0.500001), ("c", "x", 8999.0),
            ("c", "y", 9001.0), ("c", "z", 9500.0)]
    got = sorted(order.sort_ranks(keyed(spark, rows)).collect(), key=lambda r: r.position)
    assert [r.title for r in got] == ["z", "y", "x", "A", "B"]
    assert [r.position for r in got] == [1, 2, 3, 4, 5]


def test_positions_match_a_window_at_any_partitioning(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c"]), f"t{i}", float(rng.randrange(50)) / 7) for i in range(3000)]
    rows += [("hot", f"h{i}", 0.15) for i in range(4000)]
    data = keyed(spark, rows).repartition(13)
    got = {(r.corpus, r.title): r.position for r in order.sort_ranks(data).collect()}
    w = Window.partitionBy("corpus").orderBy(F.col("rank_key").desc(), F.col("title"))
    want = {(r.corpus, r.title): r.p for r in
            data.select("corpus", "title", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_top_k(spark):
    rows = [("c", f"t{i}", float(i)) for i in range(20)] + [("d", "only", 1.0)]
    data = keyed(spark, rows)
    top = order.top_k(data, 3).collect()
    assert sorted((r.corpus, r.position, r.title) for r in top) == [
        ("c", 1, "t19"), ("c", 2, "t18"), ("c", 3, "t17"), ("d", 1, "only")]
    assert order.top_k(data, 0).count() == 0
    with pytest.raises(ValueError):
        order.top_k(data, -1)


def test_empty_input(spark):
    data = keyed(spark, [])
    assert order.sort_ranks(data).count() == 0
    assert order.top_k(data, 10).count() == 0


def test_short_reports_are_limited_before_the_shuffle(spark):
    rows = [("c", f"t{i}", float(i)) for i in range(100)]
    plan = order.top_few(keyed(spark, rows), 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_works_alike_for_every_k(spark):
    rows = [("c", f"t{i:05d}", float(i % 50)) for i in range(300)] + [("d", "only", 1.0)]
    data = keyed(spark, rows)
    small = {(r.corpus, r.position, r.title) for r in order.top_few(data, 300).collect()}
    assert "WindowGroupLimit" not in order.top_k(data, 10)._jdf.queryExecution().executedPlan().toString()
    large = order.top_k(data, 20_000)
    assert "WindowGroupLimit" not in large._jdf.queryExecution().executedPlan().toString()
    assert {(r.corpus, r.position, r.title) for r in large.collect()} == small
