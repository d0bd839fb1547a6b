"""Bursts of edits against a plain pass over each page's changes."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from linkrank import schemas
from linkrank.plans import over_tables
from linkrank.sources.tables import read_table
from linkrank.streaming import feed


def plain_bursts(changes, gap=timedelta(hours=1), fewest=2):
    """changes: (event_id, corpus, title, event_time)."""
    times = defaultdict(list)
    for _, corpus, title, at in set(changes):
        times[corpus, title].append(at)
    rows = []
    for page, found in times.items():
        series = []
        for at in sorted(found):
            if series and at - series[-1][-1] <= gap:
                series[-1].append(at)
            else:
                series.append([at])
        rows += [(*page, s[0], s[-1], len(s)) for s in series if len(s) >= fewest]
    return sorted(rows)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_and_repeated_events_over_two_runs(spark, scratch):
    # The changes are made up for this test; some follow each other after exactly an hour, also past midnight.
    rng = random.Random(3)
    start = datetime(2024, 2, 28, 22)
    changes = [(i, "w", rng.choice("ABC"), start + timedelta(minutes=30 * rng.randrange(300))) for i in range(200)]
    changes += [(1000 + i, "w", "Long", start + timedelta(hours=i)) for i in range(60)]
    changes += [(2000, "w", "Just late", start), (2001, "w", "Just late", start + timedelta(hours=1, microseconds=1))]
    rng.shuffle(changes)
    names = [field.name for field in schemas.PAGE_EVENTS.fields]

    def arrive(some):
        rows = [{"event_id": i, "corpus": c, "title": t, "action": "edit", "rev_id": i, "event_time": at, "ingest_time": at, "page": "p"}
                for i, c, t, at in some]
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.PAGE_EVENTS).write.mode("append").parquet(f"{scratch}/in")
        return as_rows(feed.write_bursts(spark, feed.run_feed(spark, f"{scratch}/in", "*.parquet", f"{scratch}/out", outputs=("daily",))))

    assert arrive(changes[:130]) == plain_bursts(changes[:130])
    assert arrive(changes[100:]) == plain_bursts(changes)


def test_bursts_of_the_whole_feed(spark, tables):
    valid = feed.valid_changes(read_table(spark, tables, "page_events")).select("event_id", "corpus", "title", "event_time")
    expected = plain_bursts([tuple(r) for r in valid.collect()])
    assert expected and as_rows(over_tables.stream_edit_bursts(spark, tables)) == expected
