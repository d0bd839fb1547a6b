"""Triangles, core numbers and depth against plain algorithms on random graphs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from linkrank.operators import depth, parse
from linkrank.plans import over_tables

PAGES = "corpus string, title string, links array<string>"


def plain_graph(pages):
    nodes, joined = set(), defaultdict(set)
    for corpus, title, links in pages:
        nodes |= {(corpus, title), *((corpus, target) for target in links)}
        for target in links:
            if target != title:
                joined[corpus, title].add((corpus, target))
                joined[corpus, target].add((corpus, title))
    return nodes, joined


def plain_clustering(pages):
    nodes, joined = plain_graph(pages)
    rows = {}
    for node in nodes:
        near = len(joined[node])
        triangles = sum(b in joined[a] for a, b in combinations(joined[node], 2))
        rows[node] = near, triangles, pytest.approx(triangles / (near * (near - 1) / 2)) if near > 1 else None
    return rows


def plain_cores(pages):
    """Peel off the node with the fewest neighbours left, again and again."""
    nodes, joined = plain_graph(pages)
    left, cores, k = {node: set(joined[node]) for node in nodes}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        cores[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return cores


def plain_clicks(pages, starts):
    links = {(corpus, title): targets for corpus, title, targets in pages}
    clicks, latest = {start: 0 for start in starts}, list(starts)
    while latest:
        node = latest.pop(0)
        for target in links.get(node, []):
            if (node[0], target) not in clicks:
                clicks[node[0], target] = clicks[node] + 1
                latest.append((node[0], target))
    return {node: clicks.get(node) for node in plain_graph(pages)[0]}


def check(spark, pages, clustering, cores, depths):
    assert {(r.corpus, r.node): (r.neighbours, r.triangles, r.clustering) for r in clustering.collect()} == plain_clustering(pages)
    assert {(r.corpus, r.node): r.core_number for r in cores.collect()} == plain_cores(pages)
    most = {}
    for corpus, title, links in pages:
        most[corpus] = min(most.get(corpus, (1, b"")), (-len(links), title.encode()))
    rows, links = depths.collect(), {(corpus, title): targets for corpus, title, targets in pages}
    assert {(r.corpus, r.node): r.clicks for r in rows} == plain_clicks(pages, [(c, t.decode()) for c, (_, t) in most.items()])
    for r in rows:
        assert (r.path is None) == (r.clicks is None)
        if r.path:
            assert len(r.path) == r.clicks + 1 and r.path[-1] == r.node and r.path[0].encode() == most[r.corpus][1]
            assert all(b in links[r.corpus, a] for a, b in zip(r.path, r.path[1:]))


def test_whole_wikis(spark, tables):
    pages = [tuple(r) for r in parse.pages_of(over_tables.read_dump(spark, tables)).select("corpus", "title", "links").collect()]
    check(spark, pages, over_tables.link_clustering(spark, tables), over_tables.core_numbers(spark, tables),
          over_tables.article_depth(spark, tables))
