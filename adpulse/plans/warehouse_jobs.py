"""Jobs that write: ingest into the event store, merge rollups, extract, load,
archive and emit JSON.

Each job works on the warehouse it is given, or on a new one under the cluster's
shared checkpoint folder. It does its writes when called and returns a DataFrame
read back from what it wrote, so collecting the result twice gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.joins import maybe_among
from adpulse.operators import audiences, extract, ingest, maintenance, partials, reports, rollups
from adpulse.session import new_warehouse, now_utc, use_utc
from adpulse.sources import archive, report_json, tables
from adpulse.sources.store import Warehouse

#: Before any event arrived.
BEGINNING = dt.datetime(1970, 1, 1)
DEFAULT_RANGE = (dt.date(2026, 3, 10), dt.date(2026, 3, 12))
DEFAULT_WINDOW = (dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 11))


def open_warehouse(spark: SparkSession, name: str, store: str | None = None) -> Warehouse:
    """The warehouse in the folder ``store``, or a new one named after its job.

    What a crashed run left unfinished in an existing store is completed first.
    """
    use_utc(spark)
    wh = Warehouse(spark, store or new_warehouse(spark, name))
    wh.init_tables()
    if store:
        partials.record_missing(wh)
    return wh


def _run_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def ingest_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate, default and deduplicate the landing feed into an event store
    partitioned by event date; return the stored clean events. Running it again on
    the same store adds nothing."""
    wh = open_warehouse(spark, "ingest", store)
    raw = tables.landing_events(spark, root, with_position=True)
    maintenance.ingest_landing(wh, raw, now_utc(), _run_id("feed"))
    return wh.clean_events()


def init_warehouse(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Create the raw and reporting tables where they don't exist, take over the
    stored rollups, and list every table with its columns, location and row count."""
    wh = open_warehouse(spark, "init", store)
    if not store:
        wh.adopt_rollup("campaign_metrics", tables.stored_daily(spark, root))
        wh.adopt_rollup("hourly_stats", tables.stored_hourly(spark, root).withColumn("date", F.to_date("hour")))
    listing = wh.init_tables()
    readers = {
        ("raw", "events"): wh.events,
        ("raw", "rejected"): wh.rejected,
        ("raw", "ingestion_log"): wh.ingestion_log,
        ("marks", "extract"): wh.marks,
        ("state", "partials"): wh.partials,
    }
    frames = []
    for ns, name, path in listing:
        rows = readers[ns, name]() if (ns, name) in readers else wh.rollup(name)
        frames.append(
            rows.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"),
                F.lit(", ".join(rows.columns)).alias("columns"), F.lit(path).alias("location"), "rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def upsert_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge a fresh daily rollup of the clean events into the stored daily table."""
    wh = open_warehouse(spark, "upsert-daily", store)
    if not store:
        wh.adopt_rollup("campaign_metrics", tables.stored_daily(spark, root))
    as_of = now_utc()
    fresh = rollups.daily_metrics(ingest.clean_events(tables.landing_events(spark, root), as_of), as_of)
    wh.merge_rollup("campaign_metrics", fresh)
    return wh.rollup("campaign_metrics")


def upsert_hourly(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge a fresh hourly rollup of the clean events into the stored hourly table."""
    wh = open_warehouse(spark, "upsert-hourly", store)
    if not store:
        wh.adopt_rollup("hourly_stats", tables.stored_hourly(spark, root).withColumn("date", F.to_date("hour")))
    fresh = rollups.hourly_stats(ingest.clean_events(tables.landing_events(spark, root), now_utc()))
    wh.merge_rollup("hourly_stats", fresh)
    return wh.rollup("hourly_stats")


def refresh_date_range(
    spark: SparkSession, root: str, first_date: dt.date = DEFAULT_RANGE[0], last_date: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Recompute the stored daily rows of an inclusive range of event dates
    from the event store; rows of other dates are not rewritten."""
    wh = open_warehouse(spark, "refresh-range")
    wh.adopt_rollup("campaign_metrics", tables.stored_daily(spark, root))
    as_of = now_utc()
    maintenance.ingest_landing(wh, tables.landing_events(spark, root, with_position=True), as_of, _run_id("feed"))
    days = [first_date + dt.timedelta(days=i) for i in range((last_date - first_date).days + 1)]
    maintenance.refresh_dates(wh, days, as_of, ("campaign_metrics",))
    return wh.rollup("campaign_metrics")


def rebuild_rollups(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the daily, hourly, publisher and advertiser rollups from the
    stored clean events and report each table's rows and totals."""
    wh = open_warehouse(spark, "rebuild", store)
    as_of = now_utc()
    maintenance.ingest_landing(wh, tables.landing_events(spark, root, with_position=True), as_of, _run_id("feed"))
    maintenance.rebuild(wh, as_of)
    measures = {
        "campaign_metrics": ("impressions", "clicks", "total_spend"),
        "hourly_stats": ("impressions", "clicks", "spend"),
        "publisher_metrics": ("impressions", "clicks", "spend"),
        "advertiser_summary": ("total_impressions", "total_clicks", "total_spend"),
    }
    frames = []
    for name, (imp, clk, spend) in measures.items():
        frames.append(
            wh.rollup(name).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(imp), F.lit(0)).cast("long").alias("impressions"),
                F.coalesce(F.sum(clk), F.lit(0)).cast("long").alias("clicks"),
                F.coalesce(F.sum(spend), F.lit(0)).cast("decimal(30,4)").alias("spend"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extract_window(
    spark: SparkSession, root: str, low: dt.datetime = DEFAULT_WINDOW[0], high: dt.datetime = DEFAULT_WINDOW[1]
) -> DataFrame:
    """Clean events that arrived in (low, high], late ones included; events
    whose arrival time was not supplied are left out."""
    use_utc(spark)
    # A copy that arrived after the window never wins over one inside it.
    arrived = tables.landing_events(spark, root, with_position=True).where(F.col("created_at") <= F.lit(high))
    if low > BEGINNING:
        # Of what arrived before, only copies of ids that arrived again can matter.
        event_id, recent = F.lower("event_id"), F.col("created_at") > F.lit(low)
        again = maybe_among(arrived, event_id, arrived.where(recent).select(event_id), "again")
        arrived = again.where(recent | F.col("again")).drop("again")
    events = ingest.clean_events(arrived, now_utc(), keep_supplied_flag=True)
    kept = extract.arrival_window(events.where("created_at_supplied"), low, high)
    return ingest.with_event_date(kept.select(*schemas.CLEAN_EVENT_COLUMNS))


def load_window(wh: Warehouse, batch: DataFrame, low: dt.datetime, high: dt.datetime) -> bool:
    """Load one extracted window into the warehouse event table once.

    A window already recorded by its high mark is skipped; otherwise events
    not stored before are appended under the window's load id and the mark is
    recorded. Returns whether anything was loaded.
    """
    if wh.window_loaded(low, high):
        return False
    load_id = f"window-{low:%Y%m%dT%H%M%S}-{high:%Y%m%dT%H%M%S}"
    maintenance.store_new_events(wh, batch, load_id)
    rows = wh.events().where(F.col("load_id") == load_id).count()
    wh.record_mark(low, high, rows, now_utc())
    return True


def load_extract(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the default window into an empty warehouse event table, then the
    same window again (which adds nothing); return the table."""
    wh = open_warehouse(spark, "load", store)
    low, high = DEFAULT_WINDOW
    batch = extract_window(spark, root, low, high)
    load_window(wh, batch, low, high)
    load_window(wh, batch, low, high)
    return wh.clean_events()


def archive_window(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Archive the default window's events by year/month/day of the event
    date, twice (the rerun leaves one copy); return the archive."""
    wh = open_warehouse(spark, "archive", store)
    low, high = DEFAULT_WINDOW
    batch = extract_window(spark, root, low, high)
    path = wh.path("archive", "events")
    batch_id = f"{low:%Y%m%dT%H%M%S}-{high:%Y%m%dT%H%M%S}"
    archive.archive_batch(batch, path, batch_id)
    archive.archive_batch(batch, path, batch_id)
    return archive.read_archive(spark, path)


def archive_every_day(spark: SparkSession, root: str, path: str) -> None:
    """Archive all clean events with a supplied arrival time, one batch per day of arrival."""
    use_utc(spark)
    feed = tables.landing_events(spark, root, with_position=True)
    events = ingest.clean_events(feed, now_utc(), keep_supplied_flag=True).where("created_at_supplied")
    archive.archive_batch(events, path, F.date_format("created_at", "yyyyMMdd"))


def restore_archive(wh: Warehouse, path: str) -> None:
    """Fill the event table from an archive alone and rebuild the four rollups.

    Restoring into a store that has the events already adds nothing.
    """
    events = archive.read_archive(wh.spark, path).select(*schemas.CLEAN_EVENT_COLUMNS)
    maintenance.store_new_events(wh, events, _run_id("archive"))
    maintenance.rebuild(wh, now_utc())


def restore_from_archive(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Archive the feed day by day, then rebuild a lost store from the archive; return
    the restored event table."""
    path = f"{new_warehouse(spark, 'archive')}/events"
    archive_every_day(spark, root, path)
    wh = open_warehouse(spark, "restored", store)
    restore_archive(wh, path)
    return wh.clean_events()


def recover_rejected(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest the feed, repair what its quarantine holds only for misspelt types, and return the
    events that this adds."""
    wh = open_warehouse(spark, "recover", store)
    as_of, run = now_utc(), _run_id("repaired")
    maintenance.refresh_after_load(wh, tables.landing_events(spark, root, with_position=True), as_of, _run_id("feed"))
    maintenance.recover_rejected(wh, as_of, run)
    return wh.load_events(run).select(*schemas.CLEAN_EVENT_COLUMNS, "event_date")


def reach_of_advertisers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Devices that each advertiser reached within its flights, from device summaries that every
    load keeps up to date; no event is read for the answer."""
    wh = open_warehouse(spark, "reach", store)
    feed = tables.landing_events(spark, root, with_position=True)
    maintenance.refresh_after_load(wh, feed, now_utc(), _run_id("feed"), ("device_sketches",))
    return audiences.advertiser_reach(wh.rollup("device_sketches"), tables.campaigns(spark, root))


def campaign_list_json(spark: SparkSession, root: str) -> DataFrame:
    """The stored campaign list as JSON lines (null fields kept), written to a
    folder and read back as (campaign_id, json)."""
    wh = open_warehouse(spark, "report-json")
    rows = report_json.as_json(reports.campaign_list(tables.stored_daily(spark, root)), "campaign_id")
    path = wh.path("reports", "campaign_list")
    report_json.write_json_lines(rows, path)
    return report_json.read_json_lines(spark, path, "campaign_id")


def hourly_run(
    spark: SparkSession,
    root: str,
    windows: list[tuple[dt.datetime, dt.datetime]] | None = None,
    store: str | None = None,
) -> DataFrame:
    """The warehouse's hourly cycle, once per arrival window: extract the clean
    events that arrived, load them once, rebuild the four rollups from the
    store, archive the batch, and retrain the click model on stored events.

    Without windows there are two runs: the first takes everything that arrived up to
    the feed's last full hour, the second the rest.

    Returns one row per window and step with the rows it handled.
    """
    from adpulse.operators import click_model

    if windows is None:
        use_utc(spark)
        last = tables.landing_events(spark, root).agg(F.date_trunc("hour", F.max("created_at"))).first()[0]
        windows = [(BEGINNING, last), (last, last + dt.timedelta(hours=1))] if last else []
    wh = open_warehouse(spark, "hourly-run", store)
    archive_path = wh.path("archive", "events")
    steps = []
    for low, high in windows:
        as_of = now_utc()
        batch = extract_window(spark, root, low, high).persist()
        try:
            extracted = batch.count()
            loaded = load_window(wh, batch, low, high)
            archive.archive_batch(batch, archive_path, f"{low:%Y%m%dT%H%M%S}-{high:%Y%m%dT%H%M%S}")
        finally:
            batch.unpersist()
        maintenance.rebuild(wh, as_of)
        stored = wh.clean_events()
        trained = click_model.train(click_model.feature_rows(stored), as_of)
        click_model.save(spark, trained, wh.path("models", "ctr"))
        label = f"{low:%Y-%m-%dT%H:%M}/{high:%Y-%m-%dT%H:%M}"
        steps += [
            (label, "extract", extracted, None),
            (label, "load", wh.events().where(F.col("load_id").startswith("window-")).count(), str(loaded)),
            (label, "rebuild", wh.rollup("campaign_metrics").count(), "campaign_metrics"),
            (label, "archive", archive.read_archive(spark, archive_path).count(), None),
            (label, "retrain", trained.train_rows, trained.version),
        ]
    return spark.createDataFrame(steps, "window string, step string, rows bigint, detail string")
