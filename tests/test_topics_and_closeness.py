"""Ranks of a topic and closeness against plain algorithms."""

import random
from collections import defaultdict

import pytest

from linkrank.operators import parse, topics
from linkrank.plans import over_tables

PAGES = "corpus string, title string, links array<string>"


def plain_closeness(pages):
    links, scores = {(c, t): ls for c, t, ls in pages}, {}
    for corpus, title, targets in pages:
        for node in (title, *targets):
            scores.setdefault((corpus, node), 0.0)
    for start in links:
        reached, latest, distance = {start}, [start], 0
        while latest:
            distance += 1
            latest = {(n[0], t) for n in latest for t in links.get(n, [])} - reached
            reached |= latest
            for node in latest:
                scores[node] += 1 / distance
    return scores


def plain_topic_rank(pages, members, iterations):
    links = {(c, t): ls for c, t, ls in pages}
    nodes = set(links) | {(c, t) for (c, _), ls in links.items() for t in ls}
    ranks = {m: 1.0 for m in members}
    for _ in range(iterations):
        total = defaultdict(float)
        for (corpus, title), targets in links.items():
            for target in targets:
                total[corpus, target] += ranks.get((corpus, title), 0.0) / len(targets)
        ranks = {n: 0.15 * (n in members) + 0.85 * total[n] for n in nodes}
    return ranks


def test_closeness_of_whole_wikis_is_near(spark, tables):
    pages = [tuple(r) for r in parse.pages_of(over_tables.read_dump(spark, tables)).select("corpus", "title", "links").collect()]
    exact, near = plain_closeness(pages), defaultdict(list)
    found = over_tables.closeness(spark, tables).collect()
    assert {(r.corpus, r.node) for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        near[r.corpus].append(abs(r.closeness - exact[r.corpus, r.node]) <= 0.1 * exact[r.corpus, r.node])
    assert all(sum(n) >= 0.95 * len(n) for n in near.values())


def test_category_names(spark, make_dump):
    dump = make_dump(["<title>A</title>[[Category: Birds |a]][[Category:Birds]][[category:No]][[Category: ]]",
                      "<title>A</title>[[Category:Fish]]", "<title>B</title>[[Category:Fish]][[Category:Birds]]",
                      "<title>Talk:C</title>[[Category:Fish]]", "<title>D</title>[[:Category:Fish]]"])
    found = topics.categories(dump)
    assert sorted((r.category, r.title) for r in found.collect()) == [("Birds", "A"), ("Birds", "B"), ("Fish", "A"), ("Fish", "B")]
    assert {r.category for r in topics.largest_categories(found).collect()} == {"Birds"}


def test_topic_ranks(spark):
    pages = [("w", "A", ["B", "C"]), ("w", "B", ["A"]), ("w", "C", ["B", "Missing"]), ("w", "D", []), ("other", "A", ["B"])]
    df = spark.createDataFrame(pages, PAGES)

    def ranks(*titles):
        members = spark.createDataFrame([("w", "Topic", t) for t in titles], "corpus string, category string, title string")
        found = {(r.corpus, r.title): r["rank"] for r in topics.topic_rank(df, members, 3).collect()}
        in_wiki = [p for p in pages if p[0] == "w"]
        assert found == {n: pytest.approx(v) for n, v in plain_topic_rank(in_wiki, {("w", t) for t in titles}, 3).items()}
        return found

    a, d = ranks("A"), ranks("D", "C")
    assert ranks("A", "C", "D") == {n: pytest.approx(a[n] + d[n]) for n in a}


def test_topic_rank_of_whole_wikis(spark, tables):
    dump = over_tables.read_dump(spark, tables)
    pages = [tuple(r) for r in parse.pages_of(dump).select("corpus", "title", "links").collect()]
    by_category = defaultdict(set)
    for r in topics.categories(dump).collect():
        by_category[r.corpus, r.category].add((r.corpus, r.title))
    found = over_tables.topic_rank(spark, tables).collect()
    chosen = {(r.corpus, r.category) for r in found}
    assert {c for c, _ in chosen} == {c for c, _ in by_category} and len(chosen) == len({c for c, _ in chosen})
    for corpus, category in chosen:
        assert (corpus, category) == min((k for k in by_category if k[0] == corpus), key=lambda k: (-len(by_category[k]), k[1].encode()))
        plain = plain_topic_rank([p for p in pages if p[0] == corpus], by_category[corpus, category], 10)
        assert {(corpus, r.title): r["rank"] for r in found if r.corpus == corpus} == {n: pytest.approx(v) for n, v in plain.items()}
