"""Structural reports over the link graph and the raw dump.

Every report is an aggregate or an equi-join on (corpus, key). Counts per
target use partial aggregation, so a hub page that receives a third of all
links costs one row per map task in the shuffle, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.operators import parse
from linkrank.operators.components import components
from linkrank.operators.rank import edges_of, node_titles
from linkrank.sources.storage import materialize, write_out


def edge_list(pages: DataFrame) -> DataFrame:
    """(corpus, src, dst, out_degree): one row per page and distinct target."""
    return edges_of(pages)


def node_set(pages: DataFrame) -> DataFrame:
    """(corpus, node, is_page): page titles and link targets, once each."""
    tagged = (pages.select("corpus", F.col("title").alias("node"), F.lit(1).alias("page"))
              .unionByName(pages.select("corpus", F.explode("links").alias("node"),
                                        F.lit(0).alias("page"))))
    return (tagged.groupBy("corpus", "node")
            .agg((F.max("page") == 1).alias("is_page")))


def numbered_nodes(pages: DataFrame) -> DataFrame:
    """(id, corpus, node) of every node. Numbers are in the order of corpora and titles, with gaps."""
    dealt = node_set(pages).select("corpus", "node").repartitionByRange("corpus", "node").sortWithinPartitions("corpus", "node")
    return write_out(dealt.select(F.monotonically_increasing_id().alias("id"), "corpus", "node"), "numbered-nodes")


def link_counts(pages: DataFrame) -> DataFrame:
    """(corpus, node, in_links): distinct linking pages per target, targets only."""
    return (pages.select("corpus", F.explode("links").alias("node"))
            .groupBy("corpus", "node").agg(F.count(F.lit(1)).alias("in_links")))


def missing_targets(pages: DataFrame) -> DataFrame:
    """(corpus, target, in_links): red links, with how many pages link to each."""
    counts = link_counts(pages)
    titles = pages.select("corpus", F.col("title").alias("node"))
    return (counts.join(titles, ["corpus", "node"], "left_anti")
            .select("corpus", F.col("node").alias("target"), "in_links"))


def dangling_pages(pages: DataFrame) -> DataFrame:
    """(corpus, title) of pages without links; their rank is lost every iteration."""
    return pages.where(F.size("links") == 0).select("corpus", "title")


def in_degrees(pages: DataFrame) -> DataFrame:
    """(corpus, node, in_degree) for every node, zero for nodes nobody links to."""
    nodes = node_titles(pages).withColumnRenamed("title", "node")
    return (nodes.join(link_counts(pages), ["corpus", "node"], "left")
            .select("corpus", "node", F.coalesce("in_links", F.lit(0)).cast("bigint")
                    .alias("in_degree")))


def degree_histogram(pages: DataFrame) -> DataFrame:
    """(corpus, direction, degree, nodes): how many nodes have each degree."""
    ins = in_degrees(pages).select("corpus", F.lit("in").alias("direction"),
                                   F.col("in_degree").alias("degree"))
    outs = pages.select("corpus", F.lit("out").alias("direction"),
                        F.size("links").cast("bigint").alias("degree"))
    return (ins.unionByName(outs).groupBy("corpus", "direction", "degree")
            .agg(F.count(F.lit(1)).alias("nodes")))


def self_links(pages: DataFrame) -> DataFrame:
    """(corpus, title, out_degree) of pages that link to their own title."""
    return (pages.where(F.array_contains("links", F.col("title")))
            .select("corpus", "title", F.size("links").cast("int").alias("out_degree")))


def reciprocal_links(pages: DataFrame) -> DataFrame:
    """(corpus, page_a, page_b): distinct pages that link to each other.

    Each edge is keyed by its unordered pair; a pair seen from both ends is
    reciprocal. One aggregate, no self-join and no pairs within a group.
    """
    edges = edges_of(pages).where(F.col("src") != F.col("dst"))
    return (edges.select("corpus", F.least("src", "dst").alias("page_a"),
                         F.greatest("src", "dst").alias("page_b"))
            .groupBy("corpus", "page_a", "page_b")
            .agg(F.count(F.lit(1)).alias("ends"))
            .where(F.col("ends") == 2)
            .select("corpus", "page_a", "page_b"))


def connected_components(pages: DataFrame) -> DataFrame:
    """(corpus, node, component, size): nodes joined by links in either direction.

    component is the smallest title among them. Every page is linked to itself
    first, so one that nobody links to is a component of its own.
    """
    node = lambda title: F.struct("corpus", F.col(title).alias("title"))
    links = pages.select("corpus", "title", F.explode(F.array_append("links", F.col("title"))).alias("target"))
    found = materialize(components(links.select(node("title").alias("a"), node("target").alias("b")))
                        .select("node.corpus", F.col("node.title").alias("node"), F.col("component.title").alias("component")))
    # Most nodes of a wiki share one component; written out first, the sizes let its rows be split over tasks.
    sizes = write_out(found.groupBy("corpus", "component").agg(F.count("*").alias("size")), "component-sizes")
    return found.join(sizes, ["corpus", "component"]).select("corpus", "node", "component", "size")


def duplicate_titles(dump: DataFrame) -> DataFrame:
    """(corpus, title, lines, distinct_pages, distinct_link_sets) for article
    titles held by two or more lines."""
    # Pages are compared by their SHA-256 digest, so only 32 bytes per line
    # cross the shuffle however long the page is.
    lines = (dump.select("corpus", text.title_of(F.col("page")).alias("title"), "page")
             .where(parse.is_article(F.col("title")))
             .select("corpus", "title", F.sha2("page", 256).alias("page_hash"),
                     text.link_targets(F.col("page")).alias("links")))
    return (lines.groupBy("corpus", "title")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("page_hash").alias("distinct_pages"),
                 F.count_distinct("links").alias("distinct_link_sets"))
            .where(F.col("lines") >= 2))


def namespace_counts(dump: DataFrame) -> DataFrame:
    """(corpus, namespace, lines): titled lines with a colon, by namespace prefix."""
    return (parse.extract_titles(dump).where(F.col("title").contains(":"))
            .groupBy("corpus", text.namespace_of(F.col("title")).alias("namespace"))
            .agg(F.count(F.lit(1)).alias("lines")))


def link_form_profile(dump: DataFrame) -> DataFrame:
    """(corpus, outcome, occurrences): raw links by what the link rules do."""
    return (dump.select("corpus", F.explode(text.raw_links_of(F.col("page"))).alias("raw"))
            .groupBy("corpus", text.link_outcome(F.col("raw")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def lowercase_titles(pages: DataFrame) -> DataFrame:
    """(corpus, title, link_form, link_form_in_links) for pages that no link can
    reach because link targets are capitalised."""
    changed = (pages.select("corpus", "title", text.upper_first(F.col("title")).alias("link_form"))
               .where(F.col("link_form") != F.col("title")))
    counts = link_counts(pages).withColumnRenamed("node", "link_form")
    return (changed.join(counts, ["corpus", "link_form"], "left")
            .select("corpus", "title", "link_form",
                    F.coalesce("in_links", F.lit(0)).cast("bigint").alias("link_form_in_links")))


def corpus_summary(dump: DataFrame) -> DataFrame:
    """Per corpus: lines, article_lines, pages, dangling, edges, self_links,
    nodes and missing (red-link targets). nodes = pages + missing."""
    lines = dump.groupBy("corpus").agg(F.count(F.lit(1)).alias("lines"))
    # Parsed once and written to shared storage: every count below reads it.
    articles = materialize(parse.distinct_links(dump))
    article_lines = articles.groupBy("corpus").agg(F.count(F.lit(1)).alias("article_lines"))
    pages = parse.dedupe_pages(articles)
    page_stats = pages.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.size("links") == 0, 1)).alias("dangling"),
        F.sum(F.size("links")).cast("bigint").alias("edges"),
        F.count(F.when(F.array_contains("links", F.col("title")), 1)).alias("self_links"))
    missing = missing_targets(pages).groupBy("corpus").agg(F.count(F.lit(1)).alias("missing"))
    zero = F.lit(0).cast("bigint")
    out = (lines.join(article_lines, "corpus", "left")
           .join(page_stats, "corpus", "left")
           .join(missing, "corpus", "left")
           .select("corpus", "lines",
                   F.coalesce("article_lines", zero).alias("article_lines"),
                   F.coalesce("pages", zero).alias("pages"),
                   F.coalesce("dangling", zero).alias("dangling"),
                   F.coalesce("edges", zero).alias("edges"),
                   F.coalesce("self_links", zero).alias("self_links"),
                   (F.coalesce("pages", zero) + F.coalesce("missing", zero)).alias("nodes"),
                   F.coalesce("missing", zero).alias("missing")))
    return out
