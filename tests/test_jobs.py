"""End-to-end jobs: reports on disk, argument checks, requests and snapshots."""

import glob
import os

import pytest

from linkrank.plans import jobs
from linkrank.sources import report

from test_rank import GOLDEN

REPORT_AFTER_TWO = [
    "      0.8831\tC", "      0.7556\tA", "      0.7556\tE", "      0.3944\tB",
    "      0.3944\tD", "      0.3944\tGhost", "      0.1500\tF",
]


@pytest.fixture
def golden_dump_path(make_dump, scratch):
    path = f"{scratch}/dump"
    make_dump(GOLDEN).write.parquet(path)
    return path


def report_lines(path, corpus):
    lines = []
    for part in sorted(glob.glob(f"{path}/corpus={corpus}/part-*")):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def test_rank_dump_writes_ordered_report(spark, golden_dump_path, scratch):
    out = f"{scratch}/report"
    rows = jobs.rank_dump(spark, golden_dump_path, out, 2).collect()
    assert report_lines(out, "w") == REPORT_AFTER_TWO
    ordered = sorted(rows, key=lambda r: r.position)
    assert [f"{r.rank_text}\t{r.title}" for r in ordered] == REPORT_AFTER_TWO
    back = sorted(report.read_report(spark, out).collect(), key=lambda r: r.position)
    assert [r.line for r in back] == REPORT_AFTER_TWO
    # Running again replaces the earlier output.
    jobs.rank_dump(spark, golden_dump_path, out, 2).collect()
    assert report_lines(out, "w") == REPORT_AFTER_TWO


def test_report_order_survives_many_part_files(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    # Keep the sort's 16 ranges apart so the report spans several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("big", f"t{i:05d}", float(i % 97) / 3) for i in range(5000)]
        keyed = spark.createDataFrame(rows, "corpus string, title string, rank double")
        from linkrank.operators import order
        out = f"{scratch}/many"
        report.write_ranking(order.quantize_ranks(keyed), out)
        assert len(glob.glob(f"{out}/corpus=big/part-*")) > 1
        expected = sorted(rows, key=lambda r: (-int(r[2] * 100000 + 1e-6), r[1]))
        assert [line.split("\t")[1] for line in report_lines(out, "big")] == [r[1] for r in expected]
        back = sorted(report.read_report(spark, out).collect(), key=lambda r: r.position)
        assert [r.line.split("\t")[1] for r in back] == [r[1] for r in expected]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_bad_arguments_fail_before_reading(spark, scratch):
    missing = f"{scratch}/does-not-exist"
    with pytest.raises(ValueError):
        jobs.rank_dump(spark, missing, f"{scratch}/out", 0)
    with pytest.raises(ValueError):
        jobs.rank_dump(spark, missing, f"{scratch}/out", 1, damping=1.5)
    with pytest.raises(ValueError):
        jobs.rank_dump(spark, f"{scratch}/x/dump", f"{scratch}/x", 1)
    assert not os.path.exists(f"{scratch}/out")


def test_build_then_continue_equals_direct_run(spark, golden_dump_path, scratch, make_dump):
    built = jobs.build_link_graph(make_dump(GOLDEN), f"{scratch}/s0")
    assert {r.step for r in built.collect()} == {0}
    state = jobs.rank_iterations(spark, f"{scratch}/s0", f"{scratch}/s3", 3).collect()
    direct = jobs.rank_dump(spark, golden_dump_path, f"{scratch}/r3", 3).collect()
    assert {r.step for r in state} == {3}
    from linkrank.functions.ranks import KEY_GUARD, KEY_SCALE
    import math
    assert ({r.title: math.floor(r.rank * KEY_SCALE + KEY_GUARD) for r in state}
            == {r.title: r.rank_key for r in direct})


def test_requests(spark, make_dump, scratch):
    dump = make_dump(GOLDEN)
    corpora = spark.createDataFrame([("w", "x", "s", None)], "corpus string, lang string, site string, dump_date date")
    runs = spark.createDataFrame(
        [(1, "w", 2, None, 3), (1, "w", 2, None, 3), (2, "w", 1, 0.5, None), (3, "zz", 1, 0.85, 10),
         (4, "w", 0, 0.85, 10), (5, "w", 1, 1.5, 10), (6, "w", 1, 0.85, 0), (7, None, 1, 0.85, 10)],
        "run_id bigint, corpus string, iterations int, damping double, top_k int")
    got = jobs.run_requested_ranks(runs, corpora, dump, f"{scratch}/out", f"{scratch}/rejects").collect()
    by_run = {}
    for r in got:
        by_run.setdefault(r.run_id, []).append(r)
    assert sorted(by_run) == [1, 2]
    assert [r.title for r in sorted(by_run[1], key=lambda r: r.position)] == ["C", "A", "E"]
    assert len(by_run[2]) == 7
    rejects = {r.run_id: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {3: "unknown_corpus", 4: "bad_iterations", 5: "bad_damping", 7: "unknown_corpus"}


def test_text_snapshots(spark, make_dump, scratch):
    out = f"{scratch}/snap"
    final = jobs.rank_dump_text_snapshots(make_dump(GOLDEN), 2, out).collect()
    assert len(final) == 7
    step0 = sorted(l for p in glob.glob(f"{out}/step=0/corpus=w/part-*") for l in open(p).read().splitlines())
    assert step0[0] == "A\t1.0||2||B||C"
    step2 = [l for p in glob.glob(f"{out}/step=2/corpus=w/part-*") for l in open(p).read().splitlines()]
    assert len(step2) == 7 and any(l.startswith("Ghost\t") and l.endswith("||0") for l in step2)


def test_plain_text_dump(spark, scratch):
    path = f"{scratch}/dump.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(GOLDEN) + "\n")
    out = f"{scratch}/text-report"
    rows = jobs.rank_top10(spark, path, out, 2, text_corpus="scowiki").collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.position)] == REPORT_AFTER_TWO
    assert {r.corpus for r in rows} == {"scowiki"}
