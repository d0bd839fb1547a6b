"""The change feed: dedupe, quarantine, merge order and restart without loss."""

import datetime as dt


from linkrank import schemas
from linkrank.streaming import feed


def event(eid, title, action, rev, t_event, t_ingest, page="<page><title>{}</title>[[B]]</page>", corpus="w"):
    base = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    body = page.format(title) if page is not None and title is not None else page
    return (eid, corpus, title, action, rev, base + dt.timedelta(hours=t_event),
            base + dt.timedelta(hours=t_ingest), body)


EVENTS = [
    event(1, "A", "create", 1, 0, 0),
    event(1, "A", "create", 1, 0, 0),            # redelivered copy
    event(2, "A", "EDIT", 2, 5, 5, page="<page><title>{}</title>[[C]]</page>"),
    event(3, "A", "edit", 3, 2, 30),             # late and older than event 2
    event(4, "B", "delete", 4, 1, 1),
    event(5, None, "edit", 5, 1, 1),             # malformed: no title
    event(6, "C", "move", 6, 1, 1),              # malformed: unknown action
    event(7, "D", "edit", 7, 1, 1, page=None),   # malformed: edit without page
    event(8, "E & F", "Edit ", 8, 30, 31, page="<page><title>E &amp; F</title></page>"),
    event(9, "A", "edit", 9, 48, 260),           # late by more than ten days
]


def write_events(spark, rows, path):
    spark.createDataFrame(rows, schemas.PAGE_EVENTS).coalesce(1).write.mode("overwrite").parquet(path)


def test_feed_outputs(spark, scratch):
    src = f"{scratch}/src"
    write_events(spark, EVENTS, f"{src}/part1")
    tables = feed.run_feed(spark, f"{src}/part1", "*.parquet", f"{scratch}/out")
    events = feed.distinct_events(spark, tables).collect()
    assert sorted(r.event_id for r in events) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    bad = {r.event_id: r.reason for r in feed.quarantine_table(spark, tables).collect()}
    assert bad == {5: "no_title", 6: "bad_action", 7: "no_page"}
    late = {r.event_id: r.delay_seconds for r in feed.late_events(feed.distinct_events(spark, tables)).collect()}
    assert late == {3: 28 * 3600.0, 9: 212 * 3600.0}
    dump = spark.createDataFrame(
        [(1, "w", "<page><title>B</title>old</page>"), (2, "w", "<page><title>Z</title>x</page>"),
         (3, "w", "<page><title>Z</title>x</page>"), (4, "w", "<page><title>Z</title>y</page>"),
         (5, "w", "no title")], schemas.DUMP_LINES)
    pages = {(r.title, r.page, r.rev_id) for r in feed.current_pages(spark, tables, dump).collect()}
    assert pages == {
        ("A", "<page><title>A</title>[[B]]</page>", 9),
        ("E &amp; F", "<page><title>E &amp; F</title></page>", 8),
        ("Z", "<page><title>Z</title>x</page>", None),
        ("Z", "<page><title>Z</title>y</page>", None),
    }
    daily = {(r.title, str(r.day)): (r.changes, r.edits) for r in feed.daily_edits(spark, tables).collect()}
    assert daily == {("A", "2021-03-01"): (3, 2), ("B", "2021-03-01"): (1, 0),
                     ("E &amp; F", "2021-03-02"): (1, 1), ("A", "2021-03-03"): (1, 1)}


def test_restart_neither_loses_nor_repeats(spark, scratch):
    src = f"{scratch}/src"
    # The feed arrives in ingest order; the stop falls between two deliveries.
    in_order = sorted(EVENTS, key=lambda e: e[6])
    first, second = in_order[:5], in_order[5:] + [in_order[0]]
    write_events(spark, first, f"{src}/a")
    out = f"{scratch}/out"
    feed.run_feed(spark, f"{src}/a", "*.parquet", out)
    write_events(spark, second, f"{src}/a-later")
    # The second run sees both files; the checkpoint skips the one already done.
    import shutil
    shutil.copytree(f"{src}/a-later", f"{src}/a", dirs_exist_ok=True)
    tables = feed.run_feed(spark, f"{src}/a", "*.parquet", out)
    ids = [r.event_id for r in feed.distinct_events(spark, tables).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    daily = {(r.title, str(r.day)): r.changes for r in feed.daily_edits(spark, tables).collect()}
    assert daily[("A", "2021-03-01")] == 3


def test_one_file_per_batch_matches_one_batch(spark, scratch):
    in_order = sorted(EVENTS, key=lambda e: e[6])
    src = f"{scratch}/src"
    for n, chunk in enumerate([in_order[:3], in_order[3:6], in_order[6:]]):
        write_events(spark, chunk, f"{src}/part{n}")
    import glob
    import shutil
    flat = f"{scratch}/flat"
    shutil.os.makedirs(flat)
    # Files land in ingest order, as a feed delivers them.
    for n, path in enumerate(sorted(glob.glob(f"{src}/part*/*.parquet"))):
        target = f"{flat}/events-{n}.parquet"
        shutil.copy(path, target)
        shutil.os.utime(target, (1_600_000_000 + 60 * n, 1_600_000_000 + 60 * n))
    batched = feed.run_feed(spark, flat, "*.parquet", f"{scratch}/batched", max_files_per_trigger=1)
    whole = feed.run_feed(spark, flat, "*.parquet", f"{scratch}/whole")
    # One batch per file, plus any empty batch Spark runs to evict expired state.
    assert len(glob.glob(f"{scratch}/batched/events/batch=*")) >= 3
    dump = spark.createDataFrame([], schemas.DUMP_LINES)
    for read in (lambda t: feed.current_pages(spark, t, dump), lambda t: feed.daily_edits(spark, t),
                 lambda t: feed.distinct_events(spark, t), lambda t: feed.quarantine_table(spark, t)):
        assert sorted(read(batched).collect()) == sorted(read(whole).collect())


def test_events_delivered_days_late_in_a_later_file_still_count(spark, scratch):
    import shutil
    in_order = sorted(EVENTS, key=lambda e: e[6])
    src, out = f"{scratch}/src", f"{scratch}/out"
    write_events(spark, in_order[-2:], f"{src}/table")
    feed.run_feed(spark, f"{src}/table", "*.parquet", out)
    write_events(spark, in_order[:-1], f"{src}/late")
    shutil.copytree(f"{src}/late", f"{src}/table", dirs_exist_ok=True)
    tables = feed.run_feed(spark, f"{src}/table", "*.parquet", out)
    assert sorted(r.event_id for r in feed.distinct_events(spark, tables).collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert sum(r.changes for r in feed.daily_edits(spark, tables).collect()) == 6


def test_feed_table_may_be_a_folder_of_part_files(spark, scratch):
    from linkrank.plans import over_tables
    spark.createDataFrame(EVENTS, schemas.PAGE_EVENTS).repartition(3).write.parquet(f"{scratch}/page_events.parquet")
    assert over_tables.stream_dedupe_events(spark, scratch).count() == 9


def test_actions_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("edit\t",), ("\u00a0Create \n",)], "action string")
    assert [r[0] for r in rows.select(feed.normalized_action(rows.action)).collect()] == ["edit", "create"]
