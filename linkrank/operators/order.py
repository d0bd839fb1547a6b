"""Rank keys, ordering, positions and top-k.

Ordering never funnels a group through one task. Full positions come from a
global range-partitioned sort: every task numbers its own rows, and a small
table of per-task counts (at most tasks + groups rows) turns those local
numbers into positions. Reports of a few rows per group use a window limited to
that many rows, which Spark applies inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.ranks import rank_key, rank_text
from linkrank.sources.storage import broadcast_if_small, materialize

# Report order: highest key first, ties by title in code-point order.
def report_order() -> list[Column]:
    return [F.col("rank_key").desc(), F.col("title").asc()]


def quantize_ranks(ranks: DataFrame, keys=("corpus",)) -> DataFrame:
    """keys + (title, rank_key, rank_text) for ranks given as keys + (title, rank)."""
    return (ranks.select(*keys, "title", rank_key(F.col("rank")).alias("rank_key"))
            .withColumn("rank_text", rank_text(F.col("rank_key"))))


def sort_tagged(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """Range-sort rows by groups and order and tag each with its task and a
    local sequence number, written once to shared storage.

    The result is partitioned by contiguous ranges and sorted within each
    partition, ready to be written in order or numbered by ``number_tagged``.
    """
    ordered = df.orderBy(*[F.col(g).asc() for g in groups], *order)
    return materialize(ordered.select(
        "*", F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_seq")))


def number_tagged(tagged: DataFrame, groups: list[str], name: str = "position") -> DataFrame:
    """Turn task tags of ``sort_tagged`` into positions 1, 2, ... per group.

    Per-task counts (a table of at most tasks + groups rows) give each task's
    starting offset within its group; no group is ever gathered in one task.
    """
    counts = (tagged.groupBy(*groups, "_task")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_task", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out_cols = [c for c in tagged.columns if c not in ("_task", "_seq")]
    # With the offsets broadcast, the sorted rows stay where they are.
    return (tagged.join(broadcast_if_small(offsets), [*groups, "_task"])
            .select(*out_cols,
                    (F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
                    .cast("bigint").alias(name)))


def number_rows(df: DataFrame, groups: list[str], order: list[Column],
                name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group by ``order``, at any group size."""
    return number_tagged(sort_tagged(df, groups, order), groups, name)


def sort_ranks(keyed: DataFrame, keys=("corpus",)) -> DataFrame:
    """keys + (position, title, rank_key): every node, highest key first."""
    numbered = number_rows(keyed.select(*keys, "title", "rank_key"), list(keys),
                           report_order())
    return numbered.select(*keys, "position", "title", "rank_key")


def top_k(keyed: DataFrame, k: int = 10, keys=("corpus",), extra=()) -> DataFrame:
    """keys + (position, title, rank_key, extra...): the k highest nodes per group.

    Ties at the k-th place are broken by title. k = 0 gives no rows. Each group is
    dealt into parts, and only the k highest of each part are numbered, so few
    rows are sorted for a small k and no group is sorted in one task for a large one.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy(*keys, "_part").orderBy(*report_order())
    highest = (keyed.select(*keys, "title", "rank_key", *extra, F.pmod(F.xxhash64("title"), F.lit(parts)).alias("_part"))
               .withColumn("_place", F.row_number().over(part)).where(F.col("_place") <= k).drop("_part", "_place"))
    numbered = number_rows(highest, list(keys), report_order())
    return (numbered.where(F.col("position") <= k)
            .select(*keys, "position", "title", "rank_key", *extra))


def top_few(keyed: DataFrame, k: int, keys=("corpus",), extra=()) -> DataFrame:
    """``top_k`` for reports whose k is a small constant: Spark limits each group
    to k rows inside every task before the only shuffle."""
    window = Window.partitionBy(*keys).orderBy(*report_order())
    return (keyed.select(*keys, "title", "rank_key", *extra, F.row_number().over(window).cast("bigint").alias("position"))
            .where(F.col("position") <= k)
            .select(*keys, "position", "title", "rank_key", *extra))


def report_line(text_col: Column, title: Column) -> Column:
    """One report line: the rank text, a tab, the title."""
    return F.concat(text_col, F.lit("\t"), title)
