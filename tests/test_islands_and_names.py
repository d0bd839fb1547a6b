"""Redirects, islands, link labels and the word index, on dumps worked out by hand."""

import pytest

from linkrank.operators import graph, parse, redirects
from linkrank.plans import over_tables


def page(title, markup):
    return f"<page><title>{title}</title><text bytes='1'>{markup}</text></page>"


def test_redirect_chains_end_and_circles_are_ordinary_pages(spark, make_dump):
    dump = make_dump([
        page("A", "#REDIRECT [[B]]"), page("B", " #redirect\t[[C#part|c]]"), page("C", "[[A]] [[D]]"), page("D", "[[A]] [[B]]"),
        page("X", "#REDIRECT [[Y]]"), page("Y", "#REDIRECT [[X]]"), page("Into", "#REDIRECT [[X]]"),
        page("Gone", "#REDIRECT [[No page]]"), page("E", "[[Gone]] #REDIRECT [[A]]"),
        page("Half", "#REDIRECT [[A]]"), page("Half", "[[D]]"), page("Colon", "#REDIRECT [[Talk:A]]")])
    found = {r.title: r.destination for r in redirects.destinations(redirects.redirects_of(dump)).collect()}
    assert found == {"A": "C", "B": "C", "Gone": "No page"}

    rows = {r.title: r for r in redirects.rank_with_redirects(dump).collect()}
    assert set(rows) == {"C", "D", "X", "Y", "Into", "No page", "E", "Half", "Colon"}
    assert (rows["C"].redirects, rows["No page"].redirects, rows["D"].redirects) == (2, 1, 0)
    # C links to itself and D, D to C only, E to the missing page and C; Half keeps its smaller links, [A].
    assert rows["C"].rank == pytest.approx(0.15 + 0.85 * (0.5 + 1 + 0.5 + 1))
    assert rows["No page"].rank == pytest.approx(0.15 + 0.85 * 0.5)


def test_a_long_chain_of_redirects(make_dump):
    dump = make_dump([page(f"R{i}", f"#REDIRECT [[R{i + 1}]]") for i in range(37)])
    found = redirects.destinations(redirects.redirects_of(dump)).collect()
    assert len(found) == 37 and {r.destination for r in found} == {"R37"}


def test_islands_by_hand(make_dump):
    pages = parse.pages_of(make_dump([page("B", "[[C]]"), page("A", "[[C]]"), page("Own", "[[Own]]"), page("Alone", "")]))
    got = {r.node: (r.component, r.size) for r in graph.connected_components(pages).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "Own": ("Own", 1), "Alone": ("Alone", 1)}


def test_islands_match_union_find(spark, tables):
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for row in parse.pages_of(over_tables.read_dump(spark, tables)).collect():
        for target in [row.title, *row.links]:
            a, b = sorted([root((row.corpus, row.title)), root((row.corpus, target))], key=lambda n: n[1].encode())
            parent[b] = a
    got = {(r.corpus, r.node): (r.corpus, r.component) for r in over_tables.connected_components(spark, tables).collect()}
    assert got == {node: root(node) for node in list(parent)}
