"""Rank reports as plain text: one folder per corpus, lines in position order.

A report is written from range-sorted rows, so every task writes one ordered
slice and the part files of a corpus, read by name, give the lines in position
order. Nothing is gathered into a single writer; reading back numbers the lines
with the same distributed numbering used for sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.storage import full_path, read_text_by, write_text_by
from linkrank.operators.order import number_rows, report_order, report_line, sort_tagged


def check_output(output: str, *inputs: str) -> None:
    """Refuse an output location that is, or contains, one of the inputs."""
    spark = SparkSession.active()
    out = full_path(spark, output)
    for src in inputs:
        s = full_path(spark, src)
        if s == out or s.startswith(out + "/"):
            raise ValueError(f"output {output!r} is or contains input {src!r}")


def write_report_tagged(tagged: DataFrame, path: str, keys=("corpus",)) -> None:
    """Write tagged rows (rank_text, title, keys...) of ``sort_tagged`` as text.

    Each corpus gets its own folder of part files, replacing earlier output.
    """
    # The partitioned writer wants rows by key; sorted by key and place, they stay in order.
    lines = (tagged.sortWithinPartitions(*keys, "_task", "_seq")
             .select(report_line(F.col("rank_text"), F.col("title")).alias("value"), *keys))
    write_text_by(lines, path, keys)


def write_ranking(keyed: DataFrame, path: str) -> DataFrame:
    """Sort (corpus, title, rank_key, rank_text) rows and write one report per
    corpus under ``path``; returns the sorted, tagged rows."""
    tagged = sort_tagged(keyed.select("corpus", "title", "rank_key", "rank_text"),
                         ["corpus"], report_order())
    write_report_tagged(tagged, path)
    return tagged


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(corpus, position, line): a written report read back in file and line order."""
    lines = (read_text_by(spark, path, ["corpus"])
             .select("corpus", F.col("value").alias("line"),
                     F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_line")))
    # By number, since part-100000 comes before part-99999 by name.
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    numbered = number_rows(lines.withColumn("_part", part), ["corpus"], [F.col("_part"), F.col("_file"), F.col("_block"), F.col("_line")])
    return numbered.select("corpus", "position", "line")
