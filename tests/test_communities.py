"""Communities against planted groups and against nodes that move one at a time."""

import random
from collections import Counter, defaultdict

import pytest

from linkrank.operators import parse
from linkrank.plans import over_tables

PAGES = "corpus string, title string, links array<string>"


def joined_pairs(pages, corpus):
    return {frozenset((t, link)) for c, t, links in pages if c == corpus for link in links if link != t}


def plain_modularity(pairs, community):
    inside, degree = Counter(), Counter()
    for a, b in map(tuple, pairs):
        degree[community[a]] += 1
        degree[community[b]] += 1
        inside[community[a]] += community[a] == community[b]
    m = len(pairs)
    return sum(inside[c] / m - (degree[c] / 2 / m) ** 2 for c in degree) if m else 0.0


def one_at_a_time(pairs, seed):
    """The modularity reached when single nodes, then whole groups, move in random order."""
    weights, m = defaultdict(Counter), len(pairs)
    for a, b in map(tuple, pairs):
        weights[a][b] += 1
        weights[b][a] += 1
    degree, rng = {v: sum(near.values()) for v, near in weights.items()}, random.Random(seed)
    member = {v: v for v in weights}
    while True:
        group, total, moved = {v: v for v in weights}, Counter(degree), True
        while moved:
            moved = False
            for v in rng.sample(sorted(weights), len(weights)):
                near = Counter({group[v]: 0})
                for u, w in weights[v].items():
                    near[group[u]] += w * (u != v)
                total[group[v]] -= degree[v]
                best = max(near, key=lambda g: (near[g] - degree[v] * total[g] / 2 / m, g == group[v]))
                moved |= best != group[v]
                group[v] = best
                total[best] += degree[v]
        member = {v: group[g] for v, g in member.items()}
        if len(set(group.values())) == len(weights):
            return plain_modularity(pairs, member)
        merged = defaultdict(Counter)
        for v, near in weights.items():
            for u, w in near.items():
                merged[group[v]][group[u]] += w
        weights, degree = merged, {g: total[g] for g in merged}


def check(pages, rows):
    groups = defaultdict(set)
    for r in rows:
        groups[r.corpus, r.community].add(r.node)
    assert all(min(nodes, key=str.encode) == name for (_, name), nodes in groups.items())
    assert all(r.size == len(groups[r.corpus, r.community]) for r in rows)
    nodes = {(c, n) for c, t, links in pages for n in (t, *links)}
    assert {(r.corpus, r.node) for r in rows} == nodes and len(rows) == len(nodes)
    for corpus in {c for c, _ in nodes}:
        pairs, own = joined_pairs(pages, corpus), [r for r in rows if r.corpus == corpus]
        reached = plain_modularity(pairs, {r.node: r.community for r in own})
        assert [r.modularity for r in own] == pytest.approx([reached] * len(own))
        if pairs:
            assert reached >= max(one_at_a_time(pairs, seed) for seed in range(3)) - 0.02
    return groups


def test_whole_wikis(spark, tables):
    pages = [tuple(r) for r in parse.pages_of(over_tables.read_dump(spark, tables)).select("corpus", "title", "links").collect()]
    check(pages, over_tables.link_communities(spark, tables).collect())
