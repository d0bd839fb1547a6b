"""Document fingerprints from closed syncmers over words, or over characters in short texts.

A run of words is an anchor when its smallest inner run (by hash) lies at one of
its edges. Whether a run is chosen depends on its own words alone, so equal
passages give equal anchors whatever surrounds them, and anchors keep the
text's order. Only built-in column expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import let, words

# Words in an anchor, of which inner runs have two.
ANCHOR_WORDS = 8
_INNER = ANCHOR_WORDS - 1


def anchors(text: Column) -> Column:
    """The text's anchors in order, as 32-bit hashes.

    A text of fewer than ANCHOR_WORDS words, which may be long if it is written
    without spaces, has anchors of so many characters instead. A null, empty or
    blank text has none. In a text hardly longer than an anchor, the smallest
    inner run may lie at no edge of any run; such a text, or a shorter one, has
    one anchor, the hash of the whole.
    """
    def chosen(pairs: Column) -> Column:
        # Anchors start at every word that leaves room for a whole one.
        at_edge = F.filter(
            F.transform(F.sequence(F.lit(1), F.size(pairs) - (_INNER - 1)), lambda i: F.slice(pairs, i, _INNER)),
            lambda run: F.least(run[0], run[_INNER - 1]) == F.array_min(run))
        return F.transform(at_edge, lambda run: F.hash(*[run[i] for i in range(0, _INNER, 2)]))

    def of_tokens(tokens: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(tokens) - 1), lambda i: F.hash(tokens[i - 1], tokens[i]))
        whole = F.array(F.hash(tokens))
        return (F.when(F.size(tokens) >= ANCHOR_WORDS, let(let(pairs, chosen), lambda found: F.when(F.size(found) > 0, found).otherwise(whole)))
                .otherwise(whole))

    def of_words(tokens: Column) -> Column:
        return (F.when(F.size(tokens) >= ANCHOR_WORDS, of_tokens(tokens))
                .when(F.size(tokens) > 0, let(F.split(F.array_join(tokens, " "), ""), of_tokens))
                .otherwise(F.array().cast("array<int>")))

    return let(words(text), of_words)


def _in_order(found: Column) -> Column:
    """The anchors, and every two that follow each other."""
    return F.concat(found, F.transform(F.slice(found, 2, F.size(found)), lambda anchor, i: F.hash(found[i], anchor)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two lists of anchors are, from 0 to 1; 1 for equal lists, so also for two empty ones.

    Distinct anchors and pairs of neighbours that both have, over all that either
    has. So the same passages in another order are less alike than in the same one.
    """
    compared = let(F.struct(_in_order(a).alias("a"), _in_order(b).alias("b")),
                   lambda lists: F.size(F.array_intersect(lists["a"], lists["b"])) / F.size(F.array_union(lists["a"], lists["b"])))
    return F.when(a == b, F.lit(1.0)).otherwise(compared)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(fingerprint.cast("array<string>"), " ")


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text's anchors, for every row; further columns are ignored."""
    return docs.select("doc_id", "text", anchors(F.col("text")).alias("anchors"))


def _bucket(value: Column, bounds: list[int]) -> Column:
    """How many bounds a value lies beyond, found in two steps."""
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    above = lambda limits: F.size(F.filter(limits, lambda b: value > b))
    longs = lambda items: F.array(*[F.lit(b).cast("long") for b in items])
    coarse = above(longs([g[-1] for g in groups]))
    inner = F.get(F.array(*[longs(g) for g in groups]), coarse)
    return coarse * step + F.coalesce(above(inner), F.lit(0))


def with_next(docs: DataFrame, prepare: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """``prepare(docs)``, each row with the named columns of the next by descending doc_id.

    After the last row comes the first. Adds ``next_<column>``. Rows are dealt
    into ranges of doc_id of about equal size, so each is shuffled once and no
    task gets the whole table; only the ranges' first rows cross a border.
    doc_id must be unique and not null; ``prepare`` works row by row and keeps it.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)]).alias("bounds")).first()
    bounds = sorted(set(found.bounds or []))
    key = (_bucket(F.col("doc_id"), bounds) if bounds else F.lit(0)).alias("_range")
    following = F.struct(*[F.col(c) for c in columns])

    # One row per range, so small enough for every executor.
    firsts = F.broadcast(docs.groupBy(key).agg(F.max("doc_id").alias("doc_id")).select("doc_id"))
    order = Window.orderBy(F.desc("doc_id"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = (prepare(docs.join(firsts, "doc_id", "left_semi"))
             .select(key, F.coalesce(F.lead(following).over(order), F.first(following).over(everything)).alias("_head")))

    inside = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    prepared = prepare(docs)
    joined = (prepared.withColumn("_range", key)
              .withColumn("_next", F.lead(following).over(inside))
              .join(heads, "_range", "left"))
    take = F.coalesce(F.col("_next"), F.col("_head"))
    return joined.select(*prepared.columns, *[take[c].alias(f"next_{c}") for c in columns])
