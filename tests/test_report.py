"""Reports keep their order and never replace their input."""

import pytest

from linkrank.operators import order
from linkrank.sources import report


def test_lines_stay_in_order_when_sorts_spill(spark, scratch):
    rows = spark.range(160_000).selectExpr("concat('c', id % 2) as corpus", "concat('t', id) as title", "(id * 7919 % 160000) / 7.0 as rank")
    report.write_ranking(order.quantize_ranks(rows), f"{scratch}/report")
    for corpus in ("c0", "c1"):
        lines = [r.value for r in spark.read.text(f"{scratch}/report/corpus={corpus}").coalesce(1).collect()]
        ranks = [float(line.split("\t")[0]) for line in lines]
        assert len(ranks) == 80_000
    read = report.read_report(spark, f"{scratch}/report").where("corpus = 'c0'").orderBy("position").collect()
    ranks = [float(r.line.split("\t")[0]) for r in read]
    assert ranks == sorted(ranks, reverse=True)


@pytest.mark.parametrize("output, source", [("/data", "file:/data/dump"), ("/data/x/../dump", "/data/dump"), ("file:///data/dump/", "/data/dump")])
def test_output_that_holds_the_input_is_refused(spark, output, source):
    with pytest.raises(ValueError):
        report.check_output(output, source)


def test_output_beside_the_input_is_accepted(spark):
    report.check_output("/data/dump-report", "/data/dump")
