"""Jobs over tables with no usable rows, and corpus names that look like numbers."""

import datetime

import pytest

from linkrank import schemas
from linkrank.plans import over_tables

JOBS = ["rank_dump", "rank_top10", "write_ranking", "write_adjacency", "damping_sweep",
        "pagerank_until_converged", "monte_carlo_rank", "run_requested_ranks",
        "stream_upsert_dump", "stream_daily_edits", "rank_changes_after_feed", "corpus_summary",
        "sort_rank_report", "resume_from_adjacency", "rank_state_audit", "top_contributors",
        "rank_report_diff"]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in schemas.TABLES.items():
        rows = []
        if name == "dump_lines":
            rows = [(1, "w", "<title>Talk:A</title>[[B]]"), (2, "w", "")]
        elif name == "wiki_corpora":
            rows = [("w", "x", "s", datetime.date(2020, 1, 1))]
        elif name == "rank_runs":
            rows = [(1, "w", 1, None, None, datetime.datetime(2021, 1, 1))]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_jobs_over_tables_without_articles(spark, empty_tables, job):
    rows = getattr(over_tables, job)(spark, empty_tables).collect()
    if job == "corpus_summary":
        assert [(r.corpus, r.lines, r.pages, r.nodes) for r in rows] == [("w", 2, 0, 0)]
    elif job == "stream_upsert_dump":
        # Every titled line stays in the page table, namespaced ones included.
        assert [(r.title, r.rev_id) for r in rows] == [("Talk:A", None)]
    else:
        assert rows == []


def test_numeric_corpus_names_stay_text(spark, tmp_path):
    folder = str(tmp_path)
    state = spark.createDataFrame([("007", "A", 1, 0.5, ["B"]), ("007", "B", 1, 0.15, [])],
                                  schemas.RANK_STATE)
    state.write.parquet(f"{folder}/rank_state.parquet")
    lines = over_tables.write_ranking(spark, folder).collect()
    assert {(r.corpus, r.position, r.line) for r in lines} == {
        ("007", 1, "      0.5000\tA"), ("007", 2, "      0.1500\tB")}
