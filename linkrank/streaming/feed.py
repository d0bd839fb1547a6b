"""The page change feed as a Structured Streaming job.

One streaming query reads the feed with a declared schema. It keeps no state:
files may arrive in any order and at any time, and events delivered again are
dropped where the outputs are read, so nothing is ever too late to count.

Each micro-batch writes, under its own batch id, four outputs: the
events, the quarantined events with their reason, the winning change per page
key, and the valid changes without their pages. Writes replace the batch's own folder,
so a batch replayed after a failure rewrites the same files; the checkpoint
records finished batches, so a restart neither loses nor repeats events.

Readers combine the per-batch outputs with aggregates (partial aggregation
absorbs hub pages that draw a tenth of all events): the current page table is
the dump merged with the newest valid change per (corpus, title).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import schemas
from linkrank.functions import text
from linkrank.sources.storage import path_exists

# Feed files one micro-batch takes at most.
FILES_PER_BATCH = 1000
VALID_ACTIONS = ("create", "edit", "delete")
MICROS_PER_DAY = 86_400_000_000


@dataclass
class FeedTables:
    """Locations of a feed run's outputs, all under one folder."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def bursts(self) -> str:
        return f"{self.root}/bursts"

    @property
    def pages(self) -> str:
        return f"{self.root}/pages"


def normalized_action(action: Column) -> Column:
    return F.lower(F.regexp_replace(action, r"(?U)^\s+|\s+$", ""))


def event_problem() -> Column:
    """Why an event is malformed, or null: no_title, bad_action, no_page."""
    action = normalized_action(F.col("action"))
    return (F.when(F.col("title").isNull(), F.lit("no_title"))
            .when(~action.isin(*VALID_ACTIONS) | action.isNull(), F.lit("bad_action"))
            .when(action.isin("create", "edit") & F.col("page").isNull(), F.lit("no_page")))


def page_key(title: Column) -> Column:
    """The title as it is written inside page markup: '&' becomes '&amp;'."""
    return F.replace(title, F.lit("&"), F.lit("&amp;"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def quarantined(events: DataFrame) -> DataFrame:
    """(event_id, corpus, reason, action, title) of malformed events."""
    return (events.select("event_id", "corpus", event_problem().alias("reason"), "action", "title")
            .where(F.col("reason").isNotNull()))


def valid_changes(events: DataFrame) -> DataFrame:
    """Valid events keyed by page: (event_id, corpus, title, action, event_time, rev_id, page)."""
    return (events.where(event_problem().isNull())
            .select("event_id", "corpus", page_key(F.col("title")).alias("title"),
                    normalized_action(F.col("action")).alias("action"),
                    "event_time", "rev_id", "page"))


def newest_change(changes: DataFrame) -> DataFrame:
    """The deciding change per (corpus, title): greatest event_time, then rev_id."""
    order = F.struct("event_time", "rev_id")
    payload = F.struct("action", "event_time", "rev_id", "page")
    return (changes.groupBy("corpus", "title")
            .agg(F.max_by(payload, order).alias("c"))
            .select("corpus", "title", "c.action", "c.event_time", "c.rev_id", "c.page"))


def daily_counts(changes: DataFrame) -> DataFrame:
    """(corpus, title, day, changes, edits) for valid changes."""
    return (changes.groupBy("corpus", "title", utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("action") == "edit", 1)).alias("edits")))


FEED_OUTPUTS = ("events", "quarantine", "changes", "daily")


def _write_batch(tables: FeedTables, outputs):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            part = f"batch={batch_id}"
            if "events" in outputs:
                batch.write.mode("overwrite").parquet(f"{tables.events}/{part}")
            if "quarantine" in outputs:
                quarantined(batch).write.mode("overwrite").parquet(f"{tables.quarantine}/{part}")
            changes = valid_changes(batch)
            if "changes" in outputs:
                newest_change(changes).write.mode("overwrite").parquet(f"{tables.changes}/{part}")
            if "daily" in outputs:
                changes.drop("page").write.mode("overwrite").parquet(f"{tables.daily}/{part}")
        finally:
            batch.unpersist()
    return write


def run_feed(spark: SparkSession, folder: str, file_glob: str, out_root: str,
             max_files_per_trigger: int = FILES_PER_BATCH, outputs=FEED_OUTPUTS) -> FeedTables:
    """Process every feed file available now, resuming from the checkpoint
    under ``out_root`` if an earlier run stopped; returns the output tables.

    ``outputs`` names the per-batch tables to write (events, quarantine,
    changes, daily); a run that needs fewer writes fewer. Keep the same
    choice for every run of one checkpoint.
    """
    unknown = set(outputs) - set(FEED_OUTPUTS)
    if unknown:
        raise ValueError(f"unknown feed outputs: {sorted(unknown)}")
    tables = FeedTables(out_root)
    reader = (spark.readStream.schema(schemas.PAGE_EVENTS)
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    query = (reader.parquet(folder).writeStream
             .foreachBatch(_write_batch(tables, tuple(outputs)))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return tables


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Per-batch outputs; none yet (an empty feed) reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


EVENT_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAGE_EVENTS.fields)


def distinct_events(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """All events of the feed, each once."""
    return _read_parts(spark, tables.events, EVENT_COLUMNS + ", batch bigint").drop("batch").dropDuplicates(["event_id"])


def quarantine_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Malformed events set aside by the feed: (event_id, corpus, reason, action, title)."""
    return _read_parts(spark, tables.quarantine,
                       "event_id bigint, corpus string, reason string, action string, "
                       "title string, batch bigint").drop("batch").dropDuplicates(["event_id"])


def late_events(events: DataFrame, allowed_seconds: float = 3600.0) -> DataFrame:
    """(event_id, corpus, title, event_time, ingest_time, delay_seconds) of events
    that reached the feed more than ``allowed_seconds`` after they were made."""
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (events.select("event_id", "corpus", "title", "event_time", "ingest_time",
                          delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > allowed_seconds))


def current_pages(spark: SparkSession, tables: FeedTables, dump: DataFrame) -> DataFrame:
    """(corpus, title, page, rev_id): the dump merged with the feed.

    Per (corpus, title) with a valid change, the newest change decides: a
    delete leaves no row, a create or edit gives its page and rev_id. Keys
    without changes keep their dump lines, one row per distinct page text.
    """
    changes = _read_parts(spark, tables.changes,
                          "corpus string, title string, action string, event_time timestamp, "
                          "rev_id bigint, page string, batch bigint").drop("batch")
    decided = newest_change(changes)
    kept = (decided.where(F.col("action") != "delete")
            .select("corpus", "title", "page", "rev_id"))
    untouched = (dump.select("corpus", text.title_of(F.col("page")).alias("title"), "page")
                 .where(F.col("title").isNotNull())
                 .join(decided.select("corpus", "title"), ["corpus", "title"], "left_anti")
                 .distinct()
                 .select("corpus", "title", "page", F.lit(None).cast("bigint").alias("rev_id")))
    return kept.unionByName(untouched)


def write_page_table(pages: DataFrame, path: str) -> DataFrame:
    """Write the merged page table, replacing the previous one, and read it back."""
    pages.write.mode("overwrite").partitionBy("corpus").parquet(path)
    return (pages.sparkSession.read
            .schema("title string, page string, rev_id bigint, corpus string").parquet(path)
            .select("corpus", "title", "page", "rev_id"))


def change_times(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Valid changes of every batch without their pages, each event once."""
    changes = _read_parts(spark, tables.daily,
                          "event_id bigint, corpus string, title string, action string, "
                          "event_time timestamp, rev_id bigint, batch bigint")
    return changes.dropDuplicates(["event_id"])


def daily_edits(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """(corpus, title, day, changes, edits) over every batch, each event counted once."""
    return daily_counts(change_times(spark, tables))


def _join_close(series: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Join each key's series that start at most the gap after the one before has ended."""
    in_order = Window.partitionBy(*keys).orderBy("burst_start")
    gap = F.unix_micros("burst_start") - F.lag(F.unix_micros("burst_end")).over(in_order)
    return (series.withColumn("apart", (gap > F.lit(int(gap_seconds * 1e6))).cast("int"))
            .withColumn("series", F.sum(F.coalesce("apart", F.lit(0))).over(in_order))
            .groupBy(*keys, "series")
            .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("changes").alias("changes"))
            .drop("series"))


def edit_bursts(changes: DataFrame, gap_seconds: float = 3600.0, fewest: int = 2) -> DataFrame:
    """(corpus, title, burst_start, burst_end, changes): a page's longest series of
    ``fewest`` or more changes, each at most the gap after the one before.

    A page's days are put together one by one and then with each other, so a page
    that draws a large share of all changes isn't sorted in one task. A change
    without a time is in no burst.
    """
    times = (changes.where("event_time is not null").groupBy("corpus", "title", F.col("event_time").alias("burst_start"))
             .agg(F.count("*").alias("changes"))
             .withColumn("burst_end", F.col("burst_start")).withColumn("day", utc_day(F.col("burst_start"))))
    by_day = _join_close(times, ["corpus", "title", "day"], gap_seconds).drop("day")
    return (_join_close(by_day, ["corpus", "title"], gap_seconds).where(F.col("changes") >= fewest)
            .select("corpus", "title", "burst_start", "burst_end", "changes"))


def write_bursts(spark: SparkSession, tables: FeedTables, gap_seconds: float = 3600.0, fewest: int = 2) -> DataFrame:
    """Write the bursts of all changes so far, replacing the previous table, and read it back."""
    bursts = edit_bursts(change_times(spark, tables), gap_seconds, fewest)
    bursts.write.mode("overwrite").parquet(tables.bursts)
    return spark.read.schema(bursts.schema).parquet(tables.bursts)


def pages_as_dump(pages: DataFrame) -> DataFrame:
    """Current pages in dump form, so the dump operators apply to them."""
    return pages.select(F.monotonically_increasing_id().alias("line_id"), "corpus", "page")
