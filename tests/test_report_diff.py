"""Positions gained and lost between two saved reports."""

import datetime
import tempfile
from pathlib import Path

from linkrank.plans.report_diff import rank_report_diff
from linkrank.sources.report import read_report

OLD, NEW = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1)
SCHEMA = "line_id long, corpus string, dump_date date, line string"


def diff_of(spark, reports):
    # Made-up report lines, some of them damaged.
    rows = [(i, *row) for i, row in enumerate(reports)]
    path = tempfile.mkdtemp(prefix="linkrank-test-")
    result = rank_report_diff(spark.createDataFrame(rows, SCHEMA), f"{path}/rejects")
    rejects = {r.line: r.reason for r in spark.read.parquet(f"{path}/rejects").collect()}
    return {(r.corpus, r.title): (r.old_position, r.new_position, r.gained) for r in result.collect()}, rejects


def test_positions_ties_and_missing_titles(spark):
    lines = [("w", OLD, "  10.5000\tA"), ("w", OLD, "   9.0000\tB"), ("w", OLD, "   9.0\tC"), ("w", OLD, "0.1500\tGone"),
             ("w", OLD, "0.0100\tA"), ("w", NEW, "2.0\tB"), ("w", NEW, "010.0\tC"), ("w", NEW, "1.0\tA"), ("w", NEW, "0.5\t new\ttab"),
             ("w", datetime.date(2020, 1, 1), "99.0\tOlder"), ("single", NEW, "1.0\tA")]
    got, rejects = diff_of(spark, lines)
    assert got == {("w", "A"): (1, 3, -2), ("w", "B"): (2, 2, 0), ("w", "C"): (2, 1, 1),
                   ("w", "Gone"): (4, None, None), ("w", " new\ttab"): (None, 4, None)}
    assert rejects == {}


def test_invalid_lines_are_quarantined_but_make_a_report(spark):
    lines = [("w", OLD, "1.0\tA"), ("w", NEW, "0,1500\tA"), ("w", NEW, "NaN\tB"), ("w", NEW, "1.0\t"), ("w", NEW, ""),
             ("w", NEW, None), (None, NEW, "2.0\tX"), ("w", None, "3.0\tY"), ("w", NEW, "1.0\n\tZ")]
    got, rejects = diff_of(spark, lines)
    assert got == {("w", "A"): (1, None, None)}
    assert rejects == {"0,1500\tA": "bad_rank", "NaN\tB": "bad_rank", "1.0\t": "no_title", "": "no_tab", None: "no_tab",
                       "2.0\tX": "no_report", "3.0\tY": "no_report", "1.0\n\tZ": "bad_rank"}


def test_no_lines(spark):
    assert diff_of(spark, []) == ({}, {})


def test_report_parts_are_read_by_number(spark, scratch):
    folder = Path(scratch) / "corpus=w"
    folder.mkdir()
    for number, line in ((99999, "first"), (100000, "second")):
        (folder / f"part-{number}-x.c000.txt").write_text(line + "\n")
    assert [(r.position, r.line) for r in read_report(spark, scratch).orderBy("position").collect()] == [(1, "first"), (2, "second")]
