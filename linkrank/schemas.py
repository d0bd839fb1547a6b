"""Declared schemas of every table the engine reads or writes.

Inputs are always read with one of these schemas, never inferred, so a
malformed or drifting file fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("page", T.StringType()),
])

PAGE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rev_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("page", T.StringType()),
])

ADJACENCY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RANK_STATE = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("links", T.ArrayType(T.StringType())),
])

WIKI_CORPORA = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("dump_date", T.DateType()),
])

RANK_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("damping", T.DoubleType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

REPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
])

TABLES = {
    "dump_lines": DUMP_LINES,
    "page_events": PAGE_EVENTS,
    "adjacency_lines": ADJACENCY_LINES,
    "report_lines": REPORT_LINES,
    "rank_state": RANK_STATE,
    "wiki_corpora": WIKI_CORPORA,
    "rank_runs": RANK_RUNS,
    "part": PART,
    "lineitem": LINEITEM,
}
