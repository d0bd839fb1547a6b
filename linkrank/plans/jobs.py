"""End-to-end jobs: dump to graph, graph to ranks, ranks to reports.

Each job validates its arguments before reading anything, reads inputs with
declared schemas, writes its outputs to the locations it is given (replacing
earlier output there) and returns the rows it produced as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ranks import DEFAULT_DAMPING, rank_key
from linkrank.operators import analysis, order, parse, rank
from linkrank.sources import adjacency, report, state as state_io
from linkrank.sources.storage import materialize
from linkrank.sources.tables import read_dump, read_dump_text


def check_iterations(iterations: int) -> None:
    if not isinstance(iterations, int) or iterations < 1:
        raise ValueError(f"iterations must be a whole number >= 1, got {iterations!r}")


def check_damping(damping: float) -> None:
    if not 0.0 <= float(damping) <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")


def ranked_report(ranks: DataFrame, out_path: str) -> DataFrame:
    """Write the per-corpus report of (corpus, title, rank) rows under
    ``out_path``; return (corpus, position, title, rank_key, rank_text)."""
    keyed = order.quantize_ranks(ranks)
    tagged = report.write_ranking(keyed, out_path)
    return (order.number_tagged(tagged, ["corpus"])
            .select("corpus", "position", "title", "rank_key", "rank_text"))


def rank_dump(spark: SparkSession, dump_path: str, out_path: str, iterations: int,
              damping: float = DEFAULT_DAMPING, text_corpus: str | None = None) -> DataFrame:
    """Read a dump, rank each corpus ``iterations`` times and write each
    corpus's full ordered report under ``out_path``.

    ``dump_path`` is a dump table (line_id, corpus, page), or, when
    ``text_corpus`` is given, a plain-text file or folder with one whole page
    per line, all of that corpus. Returns (corpus, position, title, rank_key,
    rank_text) for every node.
    """
    check_iterations(iterations)
    check_damping(damping)
    report.check_output(out_path, dump_path)
    dump = (read_dump(spark, dump_path) if text_corpus is None
            else read_dump_text(spark, dump_path, text_corpus))
    pages = parse.pages_of(dump)
    ranks = rank.pagerank(pages, iterations, damping)
    return ranked_report(ranks, out_path)


def rank_top10(spark: SparkSession, dump_path: str, out_path: str, iterations: int,
               damping: float = DEFAULT_DAMPING, k: int = 10,
               text_corpus: str | None = None) -> DataFrame:
    """Run ``rank_dump``, then read the head of each written report:
    (corpus, position, line) for positions 1..k."""
    rank_dump(spark, dump_path, out_path, iterations, damping, text_corpus)
    return report.read_report(spark, out_path).where(F.col("position") <= k)


def build_link_graph(dump: DataFrame, out_path: str) -> DataFrame:
    """Parse a dump into the saved graph state at step 0 and write it as a
    typed table; returns the state as read back."""
    pages = parse.pages_of(dump)
    graph_state = pages.select("corpus", "title", F.lit(0).alias("step"),
                               F.lit(1.0).alias("rank"), "links")
    state_io.write_state(graph_state, out_path)
    return state_io.read_state(dump.sparkSession, out_path)


def rank_iterations(spark: SparkSession, state_path: str, out_path: str, iterations: int,
                    damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Continue a saved state for ``iterations`` more updates and save the new
    state under ``out_path``, leaving the input intact."""
    check_iterations(iterations)
    check_damping(damping)
    report.check_output(out_path, state_path)
    saved = state_io.read_state(spark, state_path)
    new_state = rank.continue_state(saved, iterations, damping)
    state_io.write_state(new_state, out_path)
    return state_io.read_state(spark, out_path)


def adjacency_nodes(lines: DataFrame, quarantine_path: str | None, keep_first: bool = False):
    """One node per (corpus, title) of adjacency lines; invalid and conflicting
    lines are written to ``quarantine_path`` with their reason."""
    valid, rejects = adjacency.read_adjacency(lines, keep=("line",))
    valid = materialize(valid)
    nodes, conflicts = adjacency.settle_conflicts(valid, keep_first)
    if quarantine_path is not None:
        conflicting = (valid.join(conflicts, ["corpus", "title"])
                       .where(~F.col("line").eqNullSafe(F.col("kept")))
                       .select("line_id", "corpus", F.lit("conflict").alias("reason"), "line"))
        rejects.unionByName(conflicting).write.mode("overwrite").parquet(quarantine_path)
    return nodes


def sort_rank_report(lines: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Turn saved adjacency text into each corpus's ordered report.

    Invalid lines are quarantined; of different lines for one node the one with
    the smallest line_id counts and the others are quarantined too. Link targets without a line of their own are
    not reported. Returns (corpus, position, title, rank_key, rank_text).
    """
    nodes = adjacency_nodes(lines, quarantine_path, keep_first=True)
    return ranked_report(nodes.select("corpus", "title", "rank"), out_path)


def resume_from_adjacency(lines: DataFrame, iterations: int, out_path: str,
                          quarantine_path: str, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Continue a stopped run from its adjacency text for ``iterations`` more
    updates; the continued state is written under ``out_path``.

    Returns (corpus, title, step, rank, rank_key).
    """
    check_iterations(iterations)
    check_damping(damping)
    nodes = adjacency_nodes(lines, quarantine_path)
    new_state = rank.continue_state(nodes, iterations, damping)
    state_io.write_state(new_state, out_path)
    written = state_io.read_state(lines.sparkSession, out_path)
    return written.select("corpus", "title", "step", "rank",
                          rank_key(F.col("rank")).alias("rank_key"))


def rank_dump_text_snapshots(dump: DataFrame, iterations: int, out_path: str,
                             damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Rank a dump, writing an adjacency-text snapshot after the graph build
    (``step=0``) and after every iteration (``step=i``) under ``out_path``.

    Titles holding a tab are not exported; they are listed under
    ``rejects/step=i``. Returns the final (corpus, title, rank, links).
    """
    check_iterations(iterations)
    check_damping(damping)
    pages = parse.pages_of(dump)
    graph = rank.prepare_graph(pages)

    def snapshot(step: int, nodes: DataFrame) -> None:
        lines, rejects = adjacency.encode_state(nodes)
        adjacency.write_adjacency_lines(lines, f"{out_path}/step={step}")
        rejects.write.mode("overwrite").parquet(f"{out_path}/rejects/step={step}")

    def after_step(i: int, previous: DataFrame, current: DataFrame) -> bool:
        snapshot(i, rank.attach_links(current, graph))
        return True

    try:
        snapshot(0, graph.pages.withColumn("rank", F.lit(1.0)))
        final = rank.iterate(graph.start_ranks(), graph, iterations, damping, on_step=after_step)
        final = materialize(rank.attach_links(final, graph))
    finally:
        graph.release()
    return final.select("corpus", "title", "rank", "links")


REQUEST_COLUMNS = ["run_id", "corpus", "iterations", "damping", "top_k"]


def requests_checked(runs: DataFrame, corpora: DataFrame) -> DataFrame:
    """Requests with defaults applied and ``reason`` (null when valid).

    Identical repeated requests count once. Rules, first failure wins:
    unknown_corpus, bad_iterations, bad_damping, bad_top_k.
    """
    known = corpora.select("corpus", F.lit(True).alias("known")).distinct()
    req = (runs.select(*REQUEST_COLUMNS).distinct()
           .withColumn("damping", F.coalesce("damping", F.lit(DEFAULT_DAMPING)))
           .withColumn("top_k", F.coalesce("top_k", F.lit(10)))
           .join(known, "corpus", "left"))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_corpus"))
              .when(F.col("iterations") < 1, F.lit("bad_iterations"))
              .when((F.col("damping") < 0) | (F.col("damping") > 1) | F.isnan("damping"),
                    F.lit("bad_damping"))
              .when(F.col("top_k") < 0, F.lit("bad_top_k")))
    return req.select(*REQUEST_COLUMNS, reason.alias("reason"))


def run_requested_ranks(runs: DataFrame, corpora: DataFrame, dump: DataFrame,
                        out_path: str, rejects_path: str) -> DataFrame:
    """Carry out every valid ranking request with its own corpus, iterations,
    damping and k. Invalid requests are written with their reason to
    ``rejects_path``; results are written under ``out_path`` by run_id.

    Returns (run_id, corpus, position, title, rank_key).
    """
    checked = materialize(requests_checked(runs, corpora))
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejects_path)
    valid = checked.where(F.col("reason").isNull())
    settings = valid.select("corpus", "iterations", "damping").distinct()
    wanted = dump.join(settings.select("corpus").distinct(), "corpus", "left_semi")
    pages = parse.pages_of(wanted)
    ranked = analysis.rank_variants(pages, settings)
    empty = dump.sparkSession.createDataFrame(
        [], "run_id bigint, corpus string, position bigint, title string, rank_key bigint")
    if ranked is None:
        empty.write.mode("overwrite").parquet(out_path)
        return empty
    # One number: the largest k asked for, so the top-k window stays bounded.
    max_k = valid.agg(F.max("top_k")).first()[0] or 0
    top = order.top_k(ranked, int(max_k), keys=("corpus", "iterations", "damping"))
    result = (top.join(valid.select("run_id", "corpus", "iterations", "damping", "top_k"),
                       ["corpus", "iterations", "damping"])
              .where(F.col("position") <= F.col("top_k"))
              .select("run_id", "corpus", "position", "title", "rank_key"))
    result.write.mode("overwrite").partitionBy("run_id").parquet(out_path)
    return (dump.sparkSession.read.schema(
        "corpus string, position bigint, title string, rank_key bigint, run_id bigint")
        .parquet(out_path).select("run_id", "corpus", "position", "title", "rank_key"))


def rank_corpora(dump: DataFrame, iterations: int = 1, k: int = 10,
                 damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Rank every corpus independently and return each one's top k:
    (corpus, position, title, rank_key)."""
    check_iterations(iterations)
    ranks = rank.pagerank(parse.pages_of(dump), iterations, damping)
    return order.top_k(ranks, k)
