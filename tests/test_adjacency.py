"""Adjacency text: validation rules and exact round trips."""

import math
import random
import struct

from pyspark.sql import functions as F

from linkrank.sources import adjacency

LINES = [
    ("A\t1.0||2||B||C", None, "A", 1.0, ["B", "C"]),
    ("E\t0.15||0", None, "E", 0.15, []),
    ("T\t1.0E-4||1||x\ty", None, "T", 1.0e-4, ["x\ty"]),
    ("S\t-2.5e3||1||B", None, "S", -2500.0, ["B"]),
    ("A 1.0||0", "no_tab", None, None, None),
    ("", "no_tab", None, None, None),
    ("\t1.0||0", "empty_title", None, None, None),
    ("A\thigh||0", "bad_rank", None, None, None),
    ("A\t||0", "bad_rank", None, None, None),
    ("A\t0,15||0", "bad_rank", None, None, None),
    ("A\tNaN||0", "bad_rank", None, None, None),
    ("A\tInfinity||0", "bad_rank", None, None, None),
    ("A\t1.0", "bad_count", None, None, None),
    ("A\t1.0||3||B", "bad_count", None, None, None),
    ("A\t1.0||x||B", "bad_count", None, None, None),
    ("A\t1.0||-1", "bad_count", None, None, None),
    ("A\t1.0||2||B||", "empty_link", None, None, None),
    ("A\t1.0||1||", "empty_link", None, None, None),
]


def test_validation_rules(spark):
    table = spark.createDataFrame([(i, "w", 3, line) for i, (line, *_) in enumerate(LINES)],
                                  "line_id bigint, corpus string, step int, line string")
    valid, rejects = adjacency.read_adjacency(table)
    good = {r.line_id: r for r in valid.collect()}
    bad = {r.line_id: r for r in rejects.collect()}
    for i, (line, reason, title, rank, links) in enumerate(LINES):
        if reason is None:
            assert good[i].title == title and good[i].rank == rank and list(good[i].links) == links
            assert good[i].step == 3
        else:
            assert bad[i].reason == reason, line
            assert bad[i].line == line


def random_double(rng):
    while True:
        value = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if math.isfinite(value):
            return value


def test_export_reads_back_exactly(spark, scratch):
    rng = random.Random(9)
    rows = [("w", f"t{i}", random_double(rng), sorted({f"L{rng.randrange(9)}" for _ in range(i % 4)}))
            for i in range(300)]
    rows += [("w", "tab\tin title", 1.0, []), ("w", "pipe", 1.0, ["a||b"]), ("v", "p", 0.15, [])]
    state = spark.createDataFrame(rows, "corpus string, title string, rank double, links array<string>")
    lines, rejects = adjacency.write_adjacency(state, f"{scratch}/adj")
    assert {(r.title, r.reason) for r in rejects.collect()} == {
        ("tab\tin title", "tab_in_title"), ("pipe", "bad_link")}
    text = adjacency.read_adjacency_text(spark, f"{scratch}/adj")
    valid, bad = adjacency.read_adjacency(
        text.select(F.monotonically_increasing_id().alias("line_id"), "corpus",
                    F.lit(0).alias("step"), "line"))
    assert bad.count() == 0
    back = {(r.corpus, r.title): (r.rank, list(r.links)) for r in valid.collect()}
    want = {(c, t): (r, l) for c, t, r, l in rows if t not in ("tab\tin title", "pipe")}
    assert back.keys() == want.keys()
    for k, (r, l) in want.items():
        assert struct.pack("<d", back[k][0]) == struct.pack("<d", r)
        assert back[k][1] == l


def test_conflicting_lines_are_set_aside(spark):
    table = spark.createDataFrame(
        [(1, "w", 1, "A\t1.0||0"), (2, "w", 1, "A\t1.0||0"), (3, "w", 1, "B\t1.0||0"),
         (4, "w", 1, "B\t2.0||0")], "line_id bigint, corpus string, step int, line string")
    valid, _ = adjacency.read_adjacency(table, keep=("line",))
    nodes, conflicts = adjacency.settle_conflicts(valid)
    assert [r.title for r in nodes.collect()] == ["A"]
    assert [(r.title, r.lines) for r in conflicts.collect()] == [("B", 2)]


def test_first_of_differing_lines_counts_when_asked(spark):
    table = spark.createDataFrame(
        [(9, "w", 1, "B\t1.0||0"), (4, "w", 1, "B\t1.00||0")], "line_id bigint, corpus string, step int, line string")
    valid, _ = adjacency.read_adjacency(table, keep=("line",))
    assert adjacency.settle_conflicts(valid)[0].count() == 0
    nodes, conflicts = adjacency.settle_conflicts(valid, keep_first=True)
    assert [r.title for r in nodes.collect()] == ["B"]
    assert [r.kept for r in conflicts.collect()] == ["B\t1.00||0"]


def test_numbers_followed_by_a_line_end_are_refused(spark):
    # Made-up lines whose number fields end with a line terminator.
    table = spark.createDataFrame(
        [(1, "w", 1, "A\t1.0||0\r"), (2, "w", 1, "B\t0.5\u2028||0")], "line_id bigint, corpus string, step int, line string")
    _, rejects = adjacency.read_adjacency(table)
    assert {r.line_id: r.reason for r in rejects.collect()} == {1: "bad_count", 2: "bad_rank"}


def test_single_pipes_survive_and_line_breaks_are_refused(spark):
    rows = [("w", "a", 1.0, ["x|y"]), ("w", "b", 1.0, ["x\ny"]), ("w", "c", 1.0, ["x|"])]
    state = spark.createDataFrame(rows, "corpus string, title string, rank double, links array<string>")
    lines, rejects = adjacency.encode_state(state)
    assert [r.title for r in lines.collect()] == ["a"]
    assert {r.title: r.reason for r in rejects.collect()} == {"b": "line_break", "c": "bad_link"}
