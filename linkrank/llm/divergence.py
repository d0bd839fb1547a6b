"""How sources differ: which words set a source apart, and how far two sources are from each other.

Within a language, every source gives each common term a smoothed share of its
words, in billionths. The difference between two shares p and q counts as
(p - q)**2 / (p + q), rounded down. All arithmetic is in integers, so results
are the same however the rows are spread.

A term's figure depends on two counts only, its own in the source and that in
the language. Terms are therefore grouped into cells by these counts: each cell
is evaluated and ranked once, however many terms it holds, and only cells that
reach the top are opened into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.sources.storage import write_out

# Documents of a language that hold a term, for it to count.
LEAST_DOCUMENTS = 10
# Terms reported for each source.
TOP = 10
# Shares are billionths; each term counts twice more than it occurs.
ONE = 1_000_000_000
EXTRA = 2
# Different terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Shares compared at once in a task.
BLOCK = 1_000_000

# Terms are runs of ASCII letters and non-ASCII characters, with A-Z as a-z.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def pass_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                documents = holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array(found.keys(), pa.string()),
                     pa.array(found.values(), pa.int64()), pa.array([documents[term] for term in found], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            counts.clear()
            holders.clear()

        for batch in batches:
            for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                terms = text.as_py().encode().translate(_LETTERS).split()
                if terms:
                    counts[lang, source].update(terms)
                    holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from pass_on()
        yield from pass_on()

    return (docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one. ``terms`` is the number of kept terms."""
    # Decimals: the product outgrows a long in a large corpus.
    return F.call_function("div", (count + EXTRA).cast("decimal(20,0)") * F.lit(ONE).cast("decimal(10,0)"),
                           (total + EXTRA * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def telling_terms(counted: DataFrame, groups: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, source, item, value, rank): the terms that are most over-represented in each source.

    ``counted`` has lang, source, term, n > 0 and total (the term's count in the language).
    """
    group = ["lang", "source"]
    cells = counted.groupBy(*group, "n", "total").agg(F.count("*").alias("terms")).join(groups, group)
    p, q = share(F.col("n"), F.col("words"), F.col("kept")), share(F.col("total"), F.col("lang_words"), F.col("kept"))
    cells = write_out(cells.withColumn("p", p).withColumn("q", q).where("p > q").select(
        *group, "n", "total", "terms", difference(F.col("p"), F.col("q")).alias("value")), "term-cells")
    # The highest values that, with all their terms, fill the top.
    highest = Window.partitionBy(*group).orderBy(F.col("value").desc())
    values = (cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("at", F.row_number().over(highest)).where(F.col("at") <= top)
              .withColumn("before", F.sum("terms").over(highest) - F.col("terms")).where(F.col("before") < top))
    opened = write_out(cells.join(values.select(*group, "value"), [*group, "value"]).select(*group, "n", "total", "value"), "top-cells")
    order = Window.partitionBy(*group).orderBy(F.col("value").desc(), F.col("item"))
    return (counted.join(opened, [*group, "n", "total"])
            .select(*group, F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def source_distances(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): every other source of the language, the most different first.

    The value sums the differences over all kept terms, those that neither source uses included.
    """
    numbered = write_out(groups.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "numbered-sources")
    words = numbered.groupBy("lang", "kept").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda g: g["words"]).alias("words"))
    # Terms with the same counts in every source are compared once.
    cells = (counted.join(numbered.select("lang", "source", "at"), ["lang", "source"])
             .groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("counts"))
             .groupBy("lang", "counts").agg(F.count("*").alias("terms")))
    shares = cells.join(words, "lang").select(
        "lang", "terms", F.transform("counts", lambda c: c["at"]).alias("at"),
        F.transform("counts", lambda c: share(c["n"], F.get("words", c["at"]), F.col("kept"))).alias("used"),
        F.transform("words", lambda total: share(F.lit(0).cast("long"), total, F.col("kept"))).alias("unused"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = pa.array(np.flatnonzero(langs == lang))
                sources = len(batch.column(4)[rows[0].as_py()])
                for start in range(0, len(rows), max(1, BLOCK // sources)):
                    part = batch.take(rows[start:start + max(1, BLOCK // sources)])
                    p = part.column(4).flatten().to_numpy().reshape(-1, sources).copy()
                    sizes = part.column(2).value_lengths().to_numpy()
                    p[np.repeat(np.arange(len(p)), sizes), part.column(2).flatten().to_numpy()] = part.column(3).flatten().to_numpy()
                    terms = part.column(1).to_numpy()
                    for source in range(sources):
                        own = p[:, source:source + 1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, sources), pa.repeat(source, sources).cast(pa.int32()), pa.array(np.arange(sources, dtype=np.int32)),
                             pa.array(terms @ ((own - p) ** 2 // (own + p)))], names=["lang", "a", "b", "value"])

    sums = shares.mapInArrow(compare, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    own = numbered.select("lang", "source", F.col("at").alias("a"))
    other = numbered.select("lang", F.col("source").alias("item"), F.col("at").alias("b"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    return (own.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(order)))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value and rank: what sets every source of a language apart.

    ``docs`` needs text, lang and source, where null counts as empty; other
    columns are ignored. A language's terms are those in at least
    ``least_documents`` of its documents; repeated rows count each time.

    Part ``pair`` lists every other source of the language by its distance, part
    ``term`` the ``top`` terms that a source uses more than its language does.
    Ranks start from 1, the highest value first, equal ones by the item's UTF-8
    bytes. A source without terms has distances too; in a language without terms
    they are 0. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    every = write_out(term_counts(docs), "term-counts")
    common = (every.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
              .where(F.col("docs") >= least_documents).select("lang", "term", "total"))
    counted = write_out(every.join(common, ["lang", "term"]).select("lang", "source", "term", "n", "total"), "common-terms")
    words = counted.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    kept = counted.select("lang", "term", "total").distinct().groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("total").alias("lang_words"))
    zero = F.lit(0).cast("long")
    groups = write_out(docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("words", "kept", "lang_words")]), "source-groups")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (source_distances(counted, groups).withColumn("part", F.lit("pair")).select(columns)
            .unionAll(telling_terms(counted, groups, top).withColumn("part", F.lit("term")).select(columns)))
