"""Strong components and the bow tie against plain reachability."""

import random
from collections import Counter, defaultdict

from linkrank.operators import parse
from linkrank.plans import over_tables


def plain_bow_tie(pages):
    links, nodes = defaultdict(set), defaultdict(set)
    for corpus, title, targets in pages:
        links[corpus, title] |= set(targets)
        nodes[corpus] |= {title, *targets}
    rows = set()
    for corpus, titles in nodes.items():
        reach = {}
        for title in titles:
            seen, latest = {title}, [title]
            while latest:
                fresh = links.get((corpus, latest.pop()), set()) - seen
                seen |= fresh
                latest += fresh
            reach[title] = seen
        component = {a: min((b for b in reach[a] if a in reach[b]), key=str.encode) for a in titles}
        sizes = Counter(component.values())
        core = min(sizes, key=lambda c: (-sizes[c], c.encode()))
        for a in titles:
            part = "core" if component[a] == core else "in" if core in reach[a] else "out" if a in reach[core] else "other"
            rows.add((corpus, a, component[a], sizes[component[a]], part))
    return rows


def test_whole_wikis(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = [tuple(r) for r in parse.pages_of(over_tables.read_dump(spark, folder)).select("corpus", "title", "links").collect()]
    rows = over_tables.bow_tie(spark, folder).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == plain_bow_tie(pages)
