"""Adjacency-list text: ``title<TAB>rank||count||link1||...||linkN``.

A readable form of a graph-with-ranks state that a later job can continue
from. Reading validates every line with column expressions and sets malformed
lines aside with the first rule they break, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.storage import read_text_by, write_text_by

# A rank field: optional sign, digits, optional fraction, optional exponent.
RANK_FIELD = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A count field: a whole number.
# Characters at which text files are split into lines.
LINE_BREAK = r"[\r\n]"
COUNT_FIELD = r"^[0-9]+\z"


def adjacency_line(title: Column, rank: Column, links: Column) -> Column:
    """The text line of one node. The rank is written in Spark's shortest
    round-trip decimal form (possibly with an exponent), so reading it back
    gives the same double."""
    head = F.concat(title, F.lit("\t"), rank.cast("string"), F.lit("||"),
                    F.size(links).cast("string"))
    return F.when(F.size(links) > 0,
                  F.concat(head, F.lit("||"), F.array_join(links, "||"))).otherwise(head)


def export_problem(title: Column, rank: Column, links: Column) -> Column:
    """Why a node cannot be exported as a line that reads back unchanged, or null."""
    return (F.when(title.contains("\t"), F.lit("tab_in_title"))
            .when(title == "", F.lit("empty_title"))
            .when(F.isnan(rank) | F.abs(rank).eqNullSafe(F.lit(float("inf"))), F.lit("bad_rank"))
            .when(title.rlike(LINE_BREAK) | F.exists(links, lambda l: l.rlike(LINE_BREAK)), F.lit("line_break"))
            .when(F.exists(links, lambda l: (l == "") | l.contains("||") | l.startswith("|") | l.endswith("|")),
                  F.lit("bad_link")))


def encode_state(state: DataFrame, keys=("corpus",)) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) for nodes keys + (title, rank, links).

    lines: keys + (title, line). rejects: keys + (title, reason) for nodes
    whose title holds a tab (or that could not be read back unchanged).
    """
    problem = export_problem(F.col("title"), F.col("rank"), F.col("links"))
    marked = state.select(*keys, "title", "rank", "links", problem.alias("reason"))
    lines = (marked.where(F.col("reason").isNull())
             .select(*keys, "title",
                     adjacency_line(F.col("title"), F.col("rank"), F.col("links")).alias("line")))
    rejects = marked.where(F.col("reason").isNotNull()).select(*keys, "title", "reason")
    return lines, rejects


def write_adjacency_lines(lines: DataFrame, path: str, keys=("corpus",)) -> None:
    """Write keys + (line) as text, one folder per corpus, replacing earlier output."""
    write_text_by(lines.select(F.col("line").alias("value"), *keys), path, keys)


def write_adjacency(state: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Export distinct nodes (corpus, title, rank, links) as adjacency text under
    ``path``; returns (lines, rejects) as DataFrames over what was exported."""
    lines, rejects = encode_state(state)
    write_adjacency_lines(lines, path)
    return lines, rejects


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add title, rank, links and reason (null for a valid line) to rows with a
    ``line`` column. Rules, first failure wins: no_tab, empty_title, bad_rank,
    bad_count, empty_link."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    fields = F.split(F.substring(line, tab + 1, 2147483647), r"\|\|", -1)
    n = F.size(fields)
    rank_field = F.element_at(fields, 1)
    count_field = F.when(n >= 2, F.element_at(fields, 2))
    links = F.when(n >= 2, F.slice(fields, 3, F.greatest(n - 2, F.lit(0)))).otherwise(F.array().cast("array<string>"))
    count_ok = (count_field.rlike(COUNT_FIELD)
                & (count_field.try_cast("bigint") == (n - 2).cast("bigint")))
    reason = (F.when(line.isNull() | (tab == 0), F.lit("no_tab"))
              .when(F.substring_index(line, "\t", 1) == "", F.lit("empty_title"))
              .when(~F.coalesce(rank_field.rlike(RANK_FIELD), F.lit(False)), F.lit("bad_rank"))
              .when(~F.coalesce(count_ok, F.lit(False)), F.lit("bad_count"))
              .when(F.exists(links, lambda l: l == ""), F.lit("empty_link")))
    return lines.select(
        "*",
        F.substring_index(line, "\t", 1).alias("title"),
        rank_field.try_cast("double").alias("rank"),
        links.alias("links"),
        reason.alias("reason"))


def read_adjacency(lines: DataFrame, keep=()) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) for a table of adjacency lines.

    valid: (line_id, corpus, step, title, rank, links), one row per valid line,
    and the input columns named in ``keep``.
    rejects: (line_id, corpus, reason, line), the line copied verbatim.
    """
    parsed = parse_lines(lines)
    valid = (parsed.where(F.col("reason").isNull())
             .select("line_id", "corpus", "step", "title", "rank", "links", *keep))
    rejects = (parsed.where(F.col("reason").isNotNull())
               .select("line_id", "corpus", "reason", "line"))
    return valid, rejects


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency text written by ``write_adjacency_lines`` back into
    (corpus, line) rows."""
    return read_text_by(spark, path, ["corpus"]).select("corpus", F.col("value").alias("line"))


def load_adjacency_text(spark: SparkSession, path: str, step: int) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) for adjacency text written by ``write_adjacency``.

    Every line is validated as in ``read_adjacency``; ``step`` is the number of
    iterations the saved run had completed. line_id is unique, not dense.
    """
    lines = read_adjacency_text(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "corpus",
        F.lit(int(step)).alias("step"), "line")
    return read_adjacency(lines)


def settle_conflicts(valid: DataFrame, keep_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """(nodes, conflicts) from valid lines that carry their ``line`` text.

    Identical lines count once. When different lines name the same (corpus,
    title), all of them are set aside, or with ``keep_first`` all but the one
    with the smallest line_id.
    nodes: (corpus, title, step, rank, links); conflicts: (corpus, title, lines,
    kept), where kept is the text of the line that counts, if any does.
    """
    grouped = (valid.groupBy("corpus", "title")
               .agg(F.count_distinct("line").alias("lines"),
                    F.min_by(F.struct("step", "rank", "links", "line"), "line_id").alias("first")))
    nodes = (grouped if keep_first else grouped.where("lines = 1")).select(
        "corpus", "title", "first.step", "first.rank", "first.links")
    kept = F.col("first.line") if keep_first else F.lit(None).cast("string")
    return nodes, grouped.where("lines > 1").select("corpus", "title", "lines", kept.alias("kept"))
