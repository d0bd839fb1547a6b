"""How a new dump moved the ranking: positions in a corpus's two latest saved reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.order import number_rows
from linkrank.sources.storage import broadcast_if_small, write_out


def printed_number(text: Column) -> Column:
    """A sort key for digits, '.', digits: orders as the numbers do, whatever their length."""
    whole = F.regexp_replace(F.substring_index(text, ".", 1), "^0+", "")
    fraction = F.regexp_replace(F.substring_index(text, ".", -1), "0+$", "")
    return F.struct(F.length(whole).alias("digits"), whole.alias("whole"), fraction.alias("fraction"))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with printed, title and ``reason``, which is null for a valid line.

    Reasons, first one wins: no_report (corpus or dump_date missing), no_tab
    (also a null line), bad_rank, no_title.
    """
    printed = F.trim(F.substring_index("line", "\t", 1))
    title = F.expr("substring(line, instr(line, '\t') + 1)")
    reason = (F.when(F.col("corpus").isNull() | F.col("dump_date").isNull(), "no_report")
              .when(~F.coalesce(F.contains("line", F.lit("\t")), F.lit(False)), "no_tab")
              .when(~printed.rlike(r"^[0-9]+\.[0-9]+\z"), "bad_rank")
              .when(title == "", "no_title"))
    return lines.select("line_id", "corpus", "dump_date", "line", printed.alias("printed"),
                        title.alias("title"), reason.alias("reason"))


def two_latest(lines: DataFrame) -> DataFrame:
    """(corpus, dump_date, age): age 1 for a corpus's latest report, 2 for the one
    before; corpora with a single report are left out."""
    dates = lines.select("corpus", "dump_date").dropna().distinct()
    corpus = Window.partitionBy("corpus")
    return (dates.select("*", F.row_number().over(corpus.orderBy(F.col("dump_date").desc())).alias("age"),
                         F.count("*").over(corpus).alias("reports"))
            .where("age <= 2 and reports > 1").drop("reports"))


def rank_report_diff(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """(corpus, title, old_position, new_position, gained) for every title in either report.

    Titles with equal printed ranks share a position: 1 plus the number of
    titles ranked higher. A repeated title counts with its highest rank. A
    title missing from a report has a null position there and a null gain.
    Invalid lines are written to ``quarantine_path`` with their reason.
    """
    parsed = parse_report_lines(lines)
    (parsed.where("reason is not null").select("line_id", "corpus", "dump_date", "reason", "line")
     .write.mode("overwrite").parquet(quarantine_path))
    ranked = (parsed.where("reason is null").join(broadcast_if_small(two_latest(lines)), ["corpus", "dump_date"])
              .groupBy("corpus", "age", "title").agg(F.max(printed_number(F.col("printed"))).alias("rank")))
    numbered = number_rows(ranked, ["corpus", "age"], [F.col("rank").desc()], "row")
    # Very many titles print the same rank; written out first, the positions let such a rank's titles be split over tasks.
    shared = write_out(numbered.groupBy("corpus", "age", "rank").agg(F.min("row").alias("position")), "shared-positions")
    placed = numbered.join(shared, ["corpus", "age", "rank"])
    return (placed.groupBy("corpus", "title")
            .agg(F.max(F.when(F.col("age") == 2, F.col("position"))).alias("old_position"),
                 F.max(F.when(F.col("age") == 1, F.col("position"))).alias("new_position"))
            .withColumn("gained", F.col("old_position") - F.col("new_position")))
