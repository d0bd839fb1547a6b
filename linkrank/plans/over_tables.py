"""Every job of the engine, run over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(dump_lines, page_events, adjacency_lines, rank_state, wiki_corpora,
rank_runs), reads what it needs with declared schemas and returns a DataFrame.
Jobs that write (reports, states, quarantine tables, stream outputs) write to a
fresh folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import (analysis, approx, audit, bow_tie as shape, closeness as nearness, cohesion, communities, depth,
                                graph, mentions, order, parse, rank, redirects, related, search, topics, updates, walks)
from linkrank.plans import jobs, report_diff
from linkrank.sources import adjacency, report, state as state_io
from linkrank.sources.storage import is_folder, materialize, scratch_path, write_out
from linkrank.sources.tables import read_table, table_path
from linkrank.streaming import feed

# Iterations used where a job requires a count and the caller gives none:
# one, the usual default run.
DEFAULT_ITERATIONS = 1
# Further iterations of a run that continues from saved ranks.
FURTHER_ITERATIONS = 3


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return parse.pages_of(_dump(spark, folder))


def _shared_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed pages written once to shared storage, for jobs that read them in
    several branches: the dump is parsed once instead of once per branch."""
    return materialize(_pages(spark, folder))


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_state")


# Dump scanning and parsing.

def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line as it is: (line_id, corpus, page)."""
    return _dump(spark, folder)


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The verbatim title of every dump line, or null: (line_id, corpus, title)."""
    return parse.extract_titles(_dump(spark, folder))


def filter_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines that are articles (titled, no colon in the title): (line_id, corpus, title)."""
    return parse.filter_articles(_dump(spark, folder))


def rejected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back."""
    path = scratch_path(spark, "rejected_pages")
    parse.rejected_pages(_dump(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.schema("line_id bigint, corpus string, reason string, title string").parquet(path)


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw link occurrence of every line, numbered in line order: (line_id, corpus, occurrence, raw)."""
    return parse.extract_links(_dump(spark, folder))


def filter_links(spark: SparkSession, folder: str) -> DataFrame:
    """Raw occurrences that are not namespaced, inter-wiki or same-page section links."""
    return parse.filter_links(parse.extract_links(_dump(spark, folder)))


def normalize_links(spark: SparkSession, folder: str) -> DataFrame:
    """Kept occurrences turned into their target titles, empty ones dropped: (line_id, corpus, occurrence, target)."""
    return parse.normalize_links(parse.filter_links(parse.extract_links(_dump(spark, folder))))


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each article line's distinct, sorted link targets: (line_id, corpus, title, links)."""
    return parse.distinct_links(_dump(spark, folder))


def dedupe_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One page per (corpus, title), the smallest links array winning: (corpus, title, links)."""
    return _pages(spark, folder)


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's number of distinct targets and whether it links anywhere."""
    return parse.out_degrees(_pages(spark, folder))


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus's link graph at starting rank 1.0: (corpus, title, rank, links)."""
    return parse.link_graph(_dump(spark, folder))


def init_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's starting rank of exactly 1.0: (corpus, title, rank)."""
    return parse.init_ranks(_pages(spark, folder)).select("corpus", "title", "rank")


# Graph structure.

def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per page and distinct target, with the page's out-degree."""
    return graph.edge_list(_pages(spark, folder))


def node_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every node that gets a rank (titles and targets), flagged when it is a page."""
    return graph.node_set(_shared_pages(spark, folder))


def missing_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Red links: targets without an article page, with how many pages link to each."""
    return graph.missing_targets(_shared_pages(spark, folder))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without links, whose rank is lost at every iteration."""
    return graph.dangling_pages(_pages(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct pages link to each node, zero included."""
    return graph.in_degrees(_shared_pages(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many nodes have each in-degree and each out-degree, per corpus."""
    return graph.degree_histogram(_shared_pages(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link to their own title, with their out-degree."""
    return graph.self_links(_pages(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct pages that link to each other."""
    return graph.reciprocal_links(_pages(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Article titles held by several lines, with how many distinct pages and link sets share them."""
    return graph.duplicate_titles(_dump(spark, folder))


def namespace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped for a colon in the title, counted per namespace prefix."""
    return graph.namespace_counts(_dump(spark, folder))


def link_form_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw link occurrences per corpus by outcome: kept, colon, section or empty."""
    return graph.link_form_profile(_dump(spark, folder))


def lowercase_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pages no link can reach because link targets are capitalised, with how often the capitalised form is linked."""
    return graph.lowercase_titles(_shared_pages(spark, folder))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus: lines, article lines, pages, dangling pages, edges, self-links, nodes and red links."""
    return graph.corpus_summary(_dump(spark, folder))


# Ranking.

def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's rank after one damped update from the dump, with its report key."""
    return rank.pagerank(_pages(spark, folder), DEFAULT_ITERATIONS)


def rank_with_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after one update with redirects resolved, and how many other names lead to each node."""
    return redirects.rank_with_redirects(_dump(spark, folder), DEFAULT_ITERATIONS)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the ten highest-ranked articles that hold it."""
    dump = _dump(spark, folder)
    return search.search_index(dump, rank.pagerank(parse.pages_of(dump), DEFAULT_ITERATIONS))


def anchor_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Which titles each link label leads to, and from how many pages."""
    return search.anchor_dictionary(_dump(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Islands of each wiki: every node with the smallest title it is joined to, and their number."""
    return graph.connected_components(_pages(spark, folder))


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's rank once its corpus stops moving by more than 1e-4 (at most 100 updates)."""
    return analysis.pagerank_until_converged(_pages(spark, folder))


def rank_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus and iteration (ten): node count, rank total, rank lost at dangling pages and how much ranks moved."""
    return analysis.rank_trace(_pages(spark, folder), 10)


def damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus's top ten under damping 0.5, 0.7, 0.85 and 0.95."""
    return analysis.damping_sweep(_pages(spark, folder), DEFAULT_ITERATIONS)


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """For each corpus's top ten nodes, the three pages that sent them the most rank."""
    return analysis.top_contributors(_pages(spark, folder), DEFAULT_ITERATIONS)


def rank_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus: nodes, rank total, the top ten's share of it and the top node."""
    ranks = rank.pagerank(_pages(spark, folder), DEFAULT_ITERATIONS)
    return analysis.rank_concentration(ranks)


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct link targets per corpus (HyperLogLog++)."""
    return approx.approx_distinct_targets(_pages(spark, folder))


def approx_top_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes receiving at least 1% of their corpus's edges, with estimated in-degrees (frequent-items sketch)."""
    return approx.approx_top_linked(_pages(spark, folder))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile rank per corpus."""
    ranks = rank.pagerank(_pages(spark, folder), DEFAULT_ITERATIONS)
    return approx.approx_rank_quantiles(ranks)


def monte_carlo_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank estimates from random walks started at every node."""
    return walks.monte_carlo_rank(_pages(spark, folder))


# Saved states.

def contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sent along each link of a saved state: rank over the source's link count."""
    return rank.contributions(_state(spark, folder))


def damped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Next rank of every node of a saved state that receives a contribution."""
    return rank.damped_sum(_state(spark, folder))


def merge_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """One full update of a saved state: every node, unlinked pages kept, missing targets added."""
    return rank.merge_ranks(_state(spark, folder))


def quantize_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Report key and report text of every saved node."""
    return order.quantize_ranks(rank.distinct_state(_state(spark, folder)))


def sort_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved node in report order, with positions per corpus."""
    keyed = order.quantize_ranks(rank.distinct_state(_state(spark, folder)))
    return order.sort_ranks(keyed)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest saved nodes per corpus."""
    keyed = order.quantize_ranks(rank.distinct_state(_state(spark, folder)))
    return order.top_k(keyed, 10)


def write_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Write each corpus's report of the saved state; return the lines read back."""
    path = scratch_path(spark, "ranking")
    keyed = order.quantize_ranks(rank.distinct_state(_state(spark, folder)))
    report.write_ranking(keyed, path)
    return report.read_report(spark, path)


def state_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """A saved state written as a typed table and read back unchanged."""
    path = scratch_path(spark, "state")
    state_io.write_state(_state(spark, folder), path)
    return state_io.read_state(spark, path)


def rank_state_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus checks of a saved state: repeats, dangling nodes, unknown targets and rank totals."""
    return audit.rank_state_audit(_state(spark, folder))


def rank_iterations(spark: SparkSession, folder: str) -> DataFrame:
    """A saved state continued by three more updates and saved again."""
    return jobs.rank_iterations(spark, table_path(folder, "rank_state"),
                                scratch_path(spark, "state"), FURTHER_ITERATIONS)


# Adjacency text.

def write_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved state as adjacency text; return the lines written."""
    path = scratch_path(spark, "adjacency")
    lines, rejects = adjacency.write_adjacency(rank.distinct_state(_state(spark, folder)), path)
    rejects.write.mode("overwrite").parquet(path + "-rejects")
    written = adjacency.read_adjacency_text(spark, path)
    return written.select("corpus", F.substring_index("line", "\t", 1).alias("title"), "line")


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Valid adjacency-text lines as typed node rows."""
    valid, _ = adjacency.read_adjacency(read_table(spark, folder, "adjacency_lines"))
    return valid


def adjacency_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid adjacency-text lines with the first rule each breaks."""
    _, rejects = adjacency.read_adjacency(read_table(spark, folder, "adjacency_lines"))
    return rejects


def sort_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus's ordered report from saved adjacency text; bad and conflicting lines quarantined."""
    return jobs.sort_rank_report(read_table(spark, folder, "adjacency_lines"),
                                 scratch_path(spark, "report"), scratch_path(spark, "quarantine"))


def rank_report_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that each title gained or lost between its corpus's two latest saved reports."""
    return report_diff.rank_report_diff(read_table(spark, folder, "report_lines"), scratch_path(spark, "quarantine"))


def resume_from_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """A stopped run continued from its adjacency text by three updates, saved as a typed state."""
    return jobs.resume_from_adjacency(read_table(spark, folder, "adjacency_lines"),
                                      FURTHER_ITERATIONS, scratch_path(spark, "state"),
                                      scratch_path(spark, "quarantine"))


# Articles by the company they keep.

def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For every article, the ten others that pages most often link to together with it."""
    return related.related_pages(_shared_pages(spark, folder))


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that an article's text names without linking to them."""
    dump = _dump(spark, folder)
    return mentions.suggest_links(dump, _shared_pages(spark, folder), search.anchor_dictionary(dump))


def topic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after ten updates as seen from each wiki's largest category."""
    members = topics.largest_categories(topics.categories(_dump(spark, folder)))
    return topics.topic_rank(_pages(spark, folder), members, 10)


# The shape of the link graph.

def closeness(spark: SparkSession, folder: str) -> DataFrame:
    """How near each node is to all articles that lead to it, estimated."""
    return nearness.closeness(_shared_pages(spark, folder))


def link_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How tightly each node's neighbours link among themselves, which exposes groups that prop up each other's rank."""
    return cohesion.link_clustering(_shared_pages(spark, folder))


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The topics of each wiki: communities of nodes that link among themselves far more than to the rest."""
    return communities.link_communities(_shared_pages(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The densely linked heart of each wiki: how deep every node sits in groups that all link to many others."""
    return cohesion.core_numbers(_shared_pages(spark, folder))


def article_depth(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest clicks from each wiki's page with the most links to every node, and a way there."""
    pages = _shared_pages(spark, folder)
    return depth.article_depth(pages, depth.entrances(pages))


def bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Each wiki's core of mutually reachable nodes, what leads into it and what it leads to."""
    return shape.bow_tie(_shared_pages(spark, folder))


# Entry jobs.

def rank_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every corpus of the dump once and write each corpus's full ordered report."""
    return jobs.rank_dump(spark, table_path(folder, "dump_lines"),
                          scratch_path(spark, "report"), DEFAULT_ITERATIONS)


def rank_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest lines of each corpus's written report."""
    return jobs.rank_top10(spark, table_path(folder, "dump_lines"),
                           scratch_path(spark, "report"), DEFAULT_ITERATIONS)


def build_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The dump parsed into the saved graph state at step 0."""
    return jobs.build_link_graph(_dump(spark, folder), scratch_path(spark, "state"))


def rank_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus ranked independently once; each one's top ten."""
    return jobs.rank_corpora(_dump(spark, folder))


def run_requested_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ranking request carried out with its own corpus, iterations, damping and k."""
    return jobs.run_requested_ranks(read_table(spark, folder, "rank_runs"),
                                    read_table(spark, folder, "wiki_corpora"),
                                    _dump(spark, folder), scratch_path(spark, "requests"),
                                    scratch_path(spark, "request-rejects"))


def rank_dump_text_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the dump, keeping an adjacency-text snapshot after the build and each iteration."""
    return jobs.rank_dump_text_snapshots(_dump(spark, folder), DEFAULT_ITERATIONS,
                                         scratch_path(spark, "snapshots"))


# The change feed.

def _feed(spark: SparkSession, folder: str, *outputs: str) -> feed.FeedTables:
    path = table_path(folder, "page_events")
    # A table is a folder of part files, or a single file that its folder is watched for.
    source = (path, "*.parquet") if is_folder(spark, path) else (folder, "page_events.parquet")
    return feed.run_feed(spark, *source, scratch_path(spark, "feed"), outputs=outputs)


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed read as a stream, each event kept once."""
    return feed.distinct_events(spark, _feed(spark, folder, "events"))


def stream_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed change events with the reason they were set aside."""
    return feed.quarantine_table(spark, _feed(spark, folder, "quarantine"))


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events that reached the feed more than an hour after they were made."""
    return feed.late_events(feed.distinct_events(spark, _feed(spark, folder, "events")))


def _current_pages(spark: SparkSession, folder: str) -> DataFrame:
    tables = _feed(spark, folder, "changes", "quarantine")
    merged = feed.current_pages(spark, tables, _dump(spark, folder))
    return feed.write_page_table(merged, tables.pages)


def stream_upsert_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The current page table: the dump merged with the newest valid change per page."""
    return _current_pages(spark, folder)


def _feed_graph(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(parse.pages_of(feed.pages_as_dump(_current_pages(spark, folder))))


def stream_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus's link graph over the current pages."""
    return _feed_graph(spark, folder)


def stream_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-link counts of every node over the current pages."""
    return graph.in_degrees(_feed_graph(spark, folder))


def _refreshed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    ranks = rank.pagerank(_feed_graph(spark, folder), DEFAULT_ITERATIONS)
    path = scratch_path(spark, "ranks")
    ranks.write.mode("overwrite").parquet(path)
    return spark.read.schema("corpus string, title string, rank double, rank_key bigint").parquet(path)


def stream_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks recomputed over the current pages, written as the new ranking."""
    return _refreshed_ranks(spark, folder)


def update_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Converged ranks of the dump, saved, then brought up to date with the change feed and saved again."""
    before = _shared_pages(spark, folder)
    saved = write_out(updates.converged_ranks(before), "converged-ranks")
    updated = write_out(updates.update_ranks(saved, before, _feed_graph(spark, folder)), "converged-ranks")
    return updated.select("corpus", "title", "rank")


def stream_daily_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes per page and UTC day, and how many were edits."""
    return feed.daily_edits(spark, _feed(spark, folder, "daily"))


def stream_edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages changed again and again, each change within an hour of the one before."""
    return feed.write_bursts(spark, _feed(spark, folder, "daily"))


def rank_changes_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's report key before and after the feed was applied."""
    before = rank.pagerank(_pages(spark, folder), DEFAULT_ITERATIONS)
    after = _refreshed_ranks(spark, folder)
    return (before.select("corpus", "title", F.col("rank_key").alias("before_key"))
            .join(after.select("corpus", "title", F.col("rank_key").alias("after_key")),
                  ["corpus", "title"], "full_outer")
            .select("corpus", "title", "before_key", "after_key",
                    (F.col("after_key") - F.col("before_key")).alias("delta")))
