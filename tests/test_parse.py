"""Title and link rules on single lines, including the odd forms."""

from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.operators import parse

TITLES = [
    ("<title>A</title>", "A", True),
    ("<title>a b</title>", "a b", True),
    ("<title> A </title>", " A ", True),
    ("<title>A</title><title>B</title>", "A", True),
    ("<title></title><title>B</title>", "</title><title>B", True),
    ("<title>Talk:A</title>", "Talk:A", False),
    ("<title>Ab: Cd</title>", "Ab: Cd", False),
    ("<title></title>", None, False),
    ("<TITLE>A</TITLE>", None, False),
    ("<title>A\nB</title>", None, False),
    ("", None, False),
]

LINKS = [
    ("[[Alpha]]", ["Alpha"]),
    ("[[alpha]]", ["Alpha"]),
    ("[[aLPHA beta]]", ["ALPHA beta"]),
    ("[[Alpha|x]]", ["Alpha"]),
    ("[[Alpha#s]]", ["Alpha"]),
    ("[[Alpha#s|x]]", ["Alpha"]),
    ("[[Alpha|x#s]]", ["Alpha"]),
    ("[[#s]]", []),
    ("[[ #s]]", []),
    ("[[|x]]", []),
    ("[[Category:X]]", []),
    ("[[Alpha|a: b]]", []),
    ("[[Alpha#a:b]]", []),
    ("[[ alpha ]]", ["alpha"]),
    ("[[alpha ]]", ["Alpha"]),
    ("[[\tAlpha\t]]", ["Alpha"]),
    ("[[A\tB]]", ["A\tB"]),
    ("[[A B]] [[A_B]]", ["A B", "A_B"]),
    ("[[Alpha]] [[alpha|x]]", ["Alpha"]),
    ("[[File:x|a [[Beta]] b]]", []),
    ("[[Alpha|a [[Beta]] b]]", ["Alpha"]),
    ("[[[Alpha]]]", ["[Alpha"]),
    ("[[]]", []),
    ("[[]] x [[Beta]]", ["]] x [[Beta"]),
    ("[[Alpha", []),
    ("[http://x y]", []),
    ("#REDIRECT [[Alpha]]", ["Alpha"]),
    ("[[A &amp; B]]", ["A &amp; B"]),
    ("[[école]]", ["École"]),
    ("[[ßeta]]", ["SSeta"]),
    ("[[A B]]", []),
    ("[[\U00010428x]]", ["\U00010400x"]),
    ("[[Zeta]] [[alpha]] [[Beta]]", ["Alpha", "Beta", "Zeta"]),
]


def test_titles_and_article_filter(make_dump):
    dump = make_dump([case[0] for case in TITLES])
    titles = {r.line_id: r.title for r in parse.extract_titles(dump).collect()}
    kept = {r.line_id for r in parse.filter_articles(dump).collect()}
    for i, (_, title, is_article) in enumerate(TITLES):
        assert titles[i] == title, TITLES[i]
        assert (i in kept) == is_article, TITLES[i]


def test_rejected_reasons(make_dump):
    dump = make_dump(["<title>Talk:A</title>", "<title></title>", "<title>A</title>", ""])
    got = {r.line_id: (r.reason, r.title) for r in parse.rejected_pages(dump).collect()}
    assert got == {0: ("colon", "Talk:A"), 1: ("no_title", None), 3: ("no_title", None)}


def test_link_targets(make_dump):
    dump = make_dump(["<title>T</title>" + case[0] for case in LINKS])
    got = {r.line_id: list(r.links) for r in parse.distinct_links(dump).collect()}
    for i, (_, targets) in enumerate(LINKS):
        assert got[i] == targets, LINKS[i]


def test_occurrences_are_numbered_in_line_order(make_dump):
    dump = make_dump(["[[b]] [[Talk:x]] [[#s]] [[ a ]] [[]] x [[B]]"])
    occ = parse.extract_links(dump).orderBy("occurrence").collect()
    assert [(r.occurrence, r.raw) for r in occ] == [
        (1, "b"), (2, "Talk:x"), (3, "#s"), (4, " a "), (5, "]] x [[B")]
    kept = parse.filter_links(parse.extract_links(dump))
    assert [r.occurrence for r in kept.orderBy("occurrence").collect()] == [1, 4, 5]
    norm = parse.normalize_links(kept).orderBy("occurrence").collect()
    assert [(r.occurrence, r.target) for r in norm] == [(1, "B"), (4, "a"), (5, "]] x [[B")]


def test_link_outcomes(spark):
    rows = spark.createDataFrame([("Talk:x",), ("#s",), (" #s",), ("|x",), ("A",)], "raw string")
    got = [r.o for r in rows.select(text.link_outcome(F.col("raw")).alias("o")).collect()]
    assert got == ["colon", "section", "empty", "empty", "kept"]


def test_duplicate_titles_keep_smallest_links_without_merging(make_dump):
    dump = make_dump(["<title>X</title>[[B]]", "<title>X</title>[[A]] [[C]]",
                      "<title>Y</title>", "<title>Y</title>[[A]]"])
    pages = {r.title: list(r.links) for r in parse.pages_of(dump).collect()}
    assert pages == {"X": ["A", "C"], "Y": []}
    reversed_dump = make_dump(["<title>X</title>[[A]] [[C]]", "<title>X</title>[[B]]"])
    assert [list(r.links) for r in parse.pages_of(reversed_dump).collect()] == [["A", "C"]]


def test_corpora_stay_apart(spark):
    dump = spark.createDataFrame([(1, "a", "<title>X</title>[[Y]]"), (2, "b", "<title>X</title>")],
                                 "line_id bigint, corpus string, page string")
    pages = {(r.corpus, r.title): list(r.links) for r in parse.pages_of(dump).collect()}
    assert pages == {("a", "X"): ["Y"], ("b", "X"): []}


def test_a_title_on_a_third_of_all_lines(make_dump):
    lines = [f"<title>Hot</title>[[L{i % 37}]] [[M{i % 11}]]" for i in range(1000)]
    lines += [f"<title>P{i}</title>[[Hot]]" for i in range(2000)]
    pages = {r.title: list(r.links) for r in parse.pages_of(make_dump(lines).repartition(7)).collect()}
    hot = min(sorted({f"L{i % 37}", f"M{i % 11}"}, key=lambda s: s.encode()) for i in range(1000))
    assert pages["Hot"] == hot
    assert len(pages) == 2001 and pages["P5"] == ["Hot"]
