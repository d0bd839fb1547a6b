"""'See also' suggestions: articles that the same pages link to.

Counting every pair of articles on every page would make a list page with
100,000 links emit ten billion pairs. Pages are therefore split by length:

* Short pages emit their pairs, which are summed up.
* Long pages emit none. Articles are grouped by the set of long pages that link
  to them. For two groups, the number of long pages in common is the same for all
  their members, and for a fixed number the score only falls with the other
  article's own count. So a few least-linked articles per group and number are the
  only ones that could still make a top list; no other pair is looked at.

The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.sources.storage import write_out

SUGGESTIONS = 10
# A page with more links to articles than this is a long one.
LONG_PAGE = 500


def _first(rows: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= k)


def _candidates_on_long_pages(articles: DataFrame, k: int) -> DataFrame:
    """(corpus, title, related, shared): for every article on long pages, those that
    may be among its k best through long pages alone."""
    grouped = articles.where(F.size("long") > 0)
    least_linked = [F.col("linked"), F.col("title")]
    # One more than k, for an article is in its own group.
    members = _first(grouped, ["corpus", "long"], least_linked, k + 1)
    by_page = write_out(members.select("corpus", "long", F.explode("long").alias("page"), "title", "linked"), "long-page-members")
    groups = by_page.select("corpus", F.col("long").alias("own"), "page").distinct()
    common = (groups.join(by_page, ["corpus", "page"]).groupBy("corpus", "own", "title", "linked")
              .agg(F.count("*").alias("shared")))
    best = _first(common, ["corpus", "own", "shared"], least_linked, k + 1)
    return (grouped.select("corpus", F.col("long").alias("own"), "title")
            .join(best.select("corpus", "own", F.col("title").alias("related"), "shared"), ["corpus", "own"])
            .where("title != related").select("corpus", "title", "related", "shared"))


def related_pages(pages: DataFrame, k: int = SUGGESTIONS, long_page: int = LONG_PAGE) -> DataFrame:
    """(corpus, title, position, related, shared, score): every article's k most related ones.

    ``pages`` holds (corpus, title, links) with one row per title. shared counts
    the pages that link to both articles, score divides it by those that link to
    at least one. Equal scores are ordered by title. Targets without a page take
    no part, and an article that is never linked together with another has no row.
    """
    titles = pages.select("corpus", F.col("title").alias("target"))
    links = write_out(pages.select("corpus", F.col("title").alias("page"), F.explode("links").alias("target"))
                      .join(titles, ["corpus", "target"]), "article-links")
    lengths = links.groupBy("corpus", "page").agg(F.count("*").alias("length"))
    long = write_out(lengths.where(F.col("length") > long_page).select("corpus", "page", F.lit(True).alias("is_long")), "long-pages")
    marked = links.join(long, ["corpus", "page"], "left")
    articles = write_out(marked.groupBy("corpus", F.col("target").alias("title")).agg(
        F.count("*").alias("linked"), F.sort_array(F.collect_list(F.when(F.col("is_long"), F.col("page")))).alias("long")), "linked-articles")

    short = (marked.where("is_long is null").groupBy("corpus", "page").agg(F.sort_array(F.collect_list("target")).alias("targets"))
             .select("corpus", F.posexplode("targets").alias("at", "title"), "targets")
             .select("corpus", "title", F.explode(F.slice("targets", F.col("at") + 2, F.size("targets"))).alias("related"))
             .groupBy("corpus", "title", "related").agg(F.count("*").alias("on_short")))
    own = articles.select("corpus", "title", "linked", "long")
    other = articles.select("corpus", F.col("title").alias("related"), F.col("linked").alias("other_linked"), F.col("long").alias("other_long"))
    counted = short.join(own, ["corpus", "title"]).join(other, ["corpus", "related"]).select(
        "corpus", "title", "related", "linked", "other_linked",
        (F.col("on_short") + F.size(F.array_intersect("long", "other_long"))).alias("shared"))
    through_long = _candidates_on_long_pages(articles, k).join(own.drop("long"), ["corpus", "title"]).join(
        other.drop("other_long"), ["corpus", "related"]).select(counted.columns)
    mirrored = counted.select("corpus", F.col("related").alias("title"), F.col("title").alias("related"),
                              F.col("other_linked").alias("linked"), F.col("linked").alias("other_linked"), "shared")
    # A pair found both ways counts with all its pages.
    pairs = (counted.unionAll(mirrored).unionAll(through_long)
             .groupBy("corpus", "title", "related", "linked", "other_linked").agg(F.max("shared").alias("shared"))
             .withColumn("score", F.col("shared") / (F.col("linked") + F.col("other_linked") - F.col("shared"))))
    return _first(pairs, ["corpus", "title"], [F.col("score").desc(), F.col("related")], k).select(
        "corpus", "title", "position", "related", F.col("shared").cast("long").alias("shared"), "score")
