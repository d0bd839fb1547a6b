"""Related pages against a plain count of all pairs."""

import random
from collections import defaultdict

import pytest

from linkrank.operators import parse, related
from linkrank.plans import over_tables


def plain_related(pages, k):
    linking = defaultdict(set)
    titles = {(corpus, title) for corpus, title, _ in pages}
    for corpus, title, links in pages:
        for target in links:
            if (corpus, target) in titles:
                linking[corpus, target].add(title)
    rows = []
    for (corpus, title), own in linking.items():
        found = [(-len(own & other) / len(own | other), b.encode(), len(own & other)) for (c, b), other in linking.items()
                 if c == corpus and b != title and own & other]
        rows += [(corpus, title, at, b.decode(), shared, -score) for at, (score, b, shared) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("long_page", [0, 4, 9, 1000])
def test_long_and_short_pages_give_the_same_suggestions(spark, long_page):
    rng = random.Random(long_page)
    titles = [f"T{i}" for i in range(60)] + ["É", "\U0001f600"]
    pages = [(corpus, title, sorted(set(rng.choices(titles + ["No page"], k=rng.choice([0, 1, 3, 8, 20])))))
             for corpus in "vw" for title in titles]
    pages += [("v", "List", titles), ("v", "Other list", titles[:40])]
    got = related.related_pages(spark.createDataFrame(pages, "corpus string, title string, links array<string>"), 5, long_page)
    assert sorted(tuple(r) for r in got.collect()) == plain_related(pages, 5)


def test_suggestions_for_whole_wikis(spark, tables):
    pages = [tuple(r) for r in parse.pages_of(over_tables.read_dump(spark, tables)).select("corpus", "title", "links").collect()]
    assert sorted(tuple(r) for r in over_tables.related_pages(spark, tables).collect()) == plain_related(pages, 10)
