"""From dump lines to a deduplicated link graph.

Each operator takes and returns DataFrames. Parsing runs inside one projection
per line (regex and array functions in the JVM), the article filter runs before
any shuffle, and the only shuffle is the aggregate that keeps one page per
(corpus, title); its partial aggregation absorbs titles that repeat many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text


def extract_titles(dump: DataFrame) -> DataFrame:
    """(line_id, corpus, title): the verbatim title of every line, null if none."""
    return dump.select("line_id", "corpus", text.title_of(F.col("page")).alias("title"))


def is_article(title) -> F.Column:
    """A line is an article when it has a title holding no colon."""
    return title.isNotNull() & ~title.contains(":")


def filter_articles(dump: DataFrame) -> DataFrame:
    """(line_id, corpus, title) of lines that are articles; others are dropped."""
    return extract_titles(dump).where(is_article(F.col("title")))


def rejected_pages(dump: DataFrame) -> DataFrame:
    """(line_id, corpus, reason, title) of lines that are not articles.

    reason is 'no_title' when the line has no title and 'colon' when the title
    holds a colon (namespaced pages such as 'Talk:A', and ordinary titles too).
    """
    titled = extract_titles(dump)
    return (titled.where(~is_article(F.col("title")))
            .select("line_id", "corpus",
                    F.when(F.col("title").isNull(), F.lit("no_title"))
                    .otherwise(F.lit("colon")).alias("reason"),
                    "title"))


def extract_links(dump: DataFrame) -> DataFrame:
    """(line_id, corpus, occurrence, raw): every raw link occurrence, numbered from 1."""
    return (dump.select("line_id", "corpus",
                        F.posexplode(text.raw_links_of(F.col("page"))).alias("pos", "raw"))
            .select("line_id", "corpus",
                    (F.col("pos") + 1).cast("int").alias("occurrence"), "raw"))


def filter_links(occurrences: DataFrame) -> DataFrame:
    """Occurrences that are neither namespaced/inter-wiki (colon) nor section links."""
    return occurrences.where(text.is_kept_link(F.col("raw")))


def normalize_links(kept: DataFrame) -> DataFrame:
    """(line_id, corpus, occurrence, target) for kept occurrences with a non-empty target."""
    return (kept.select("line_id", "corpus", "occurrence",
                        text.link_target(F.col("raw")).alias("target"))
            .where(F.col("target") != ""))


def distinct_links(dump: DataFrame) -> DataFrame:
    """(line_id, corpus, title, links) for article lines: distinct targets, sorted."""
    return (dump.select("line_id", "corpus",
                        text.title_of(F.col("page")).alias("title"),
                        "page")
            .where(is_article(F.col("title")))
            .select("line_id", "corpus", "title",
                    text.link_targets(F.col("page")).alias("links")))


def dedupe_pages(lines: DataFrame) -> DataFrame:
    """(corpus, title, links): one page per title; the smallest links array wins.

    Arrays compare element by element by code point and a proper prefix is
    smaller, so the winner does not depend on row order. Links of lines that
    share a title are never merged.
    """
    return lines.groupBy("corpus", "title").agg(F.min("links").alias("links"))


def out_degrees(pages: DataFrame) -> DataFrame:
    """(corpus, title, out_degree, has_links) for every page."""
    degree = F.size("links").cast("int")
    return pages.select("corpus", "title", degree.alias("out_degree"),
                        (degree > 0).alias("has_links"))


def pages_of(dump: DataFrame) -> DataFrame:
    """The deduplicated article pages of a dump: (corpus, title, links)."""
    return dedupe_pages(distinct_links(dump))


def link_graph(dump: DataFrame) -> DataFrame:
    """(corpus, title, rank, links): every page at starting rank 1.0."""
    return init_ranks(pages_of(dump)).select("corpus", "title", "rank", "links")


def init_ranks(pages: DataFrame) -> DataFrame:
    """Add the starting rank, exactly 1.0 for every page (not 1 / page count)."""
    return pages.withColumn("rank", F.lit(1.0))
