"""Streams, shared stores and crashes: no event is lost or counted twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import maintenance, partials
from adpulse.plans import analytics, warehouse_jobs
from adpulse.session import now_utc
from adpulse.sources import tables
from adpulse.sources.dated_table import DatedTable
from adpulse.sources.store import Warehouse
from adpulse.streaming.feed import run_feed_rollups


def same_rows(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def store(spark, tmp_path) -> str:
    return str(tmp_path / "store")


def halves(spark, root: str, folder) -> list[str]:
    """The landing feed as two folders of one file each."""
    feed = tables.read_table(spark, root, "ad_events")
    first = F.xxhash64(F.struct("*")) % 2 == 0
    paths = [str(folder / name) for name in ("a", "b")]
    for path, part in zip(paths, (feed.where(first), feed.where(~first)), strict=True):
        part.coalesce(1).write.parquet(path)
    return paths


def test_two_streams_and_a_new_checkpoint_keep_every_event(spark, sf0001, store, tmp_path):
    wh = warehouse_jobs.open_warehouse(spark, "shared", store)
    a, b = halves(spark, sf0001, tmp_path)
    for folder, checkpoint in ((a, "one"), (b, "two"), (a, "three")):
        run_feed_rollups(spark, wh, folder, str(tmp_path / "checkpoints" / checkpoint))
    expected = analytics.daily_campaign_metrics(spark, sf0001)
    totals = [F.sum("impressions"), F.sum("clicks"), F.sum("total_spend")]
    supplied = tables.landing_events(spark, sf0001).where("event_id is not null").select(F.lower("event_id").alias("event_id"))
    valid = analytics.clean_events(spark, sf0001).join(supplied.distinct(), "event_id")
    assert wh.events().join(supplied.distinct(), "event_id").count() == valid.count()
    refreshed = wh.rollup("campaign_metrics").agg(*totals).first()
    from_events = wh.clean_events().agg(
        F.count_if(F.col("event_type") == "impression"), F.count_if(F.col("event_type") == "click"), F.sum("bid_price")
    ).first()
    assert tuple(refreshed) == tuple(from_events)
    assert refreshed[0] >= expected.agg(F.sum("impressions")).first()[0]


def test_rerun_after_a_crash_before_the_partials(spark, sf0001, store, monkeypatch):
    def crash(*_):
        raise RuntimeError("made up for the test: the driver dies here")

    with monkeypatch.context() as patched:
        patched.setattr(partials, "record", crash)
        with pytest.raises(RuntimeError):
            warehouse_jobs.ingest_feed(spark, sf0001, store)
    stored = warehouse_jobs.ingest_feed(spark, sf0001, store)
    wh = Warehouse(spark, store)
    partials.fold(wh, maintenance.event_dates(stored), now_utc(), ("hourly_stats",))
    same_rows(wh.rollup("hourly_stats"), analytics.hourly_campaign_stats(spark, sf0001))


def with_clicks(rows, n: int):
    return rows.withColumn("clicks", F.lit(n).cast("long"))


def test_a_merge_that_crashed_never_comes_back(spark, sf0001, store, monkeypatch):
    wh = warehouse_jobs.open_warehouse(spark, "merge", store)
    wh.adopt_rollup("hourly_stats", tables.stored_hourly(spark, sf0001))
    before = wh.rollup("hourly_stats")
    fresh = spark.createDataFrame(before.orderBy("campaign_id", "hour").limit(1).collect(), before.schema)

    def crash(*_):
        raise RuntimeError("made up for the test: the rows are written, the driver dies before they count")

    with monkeypatch.context() as patched:
        patched.setattr(DatedTable, "_record", crash)
        with pytest.raises(RuntimeError):
            wh.merge_rollup("hourly_stats", with_clicks(fresh, -1))
    same_rows(wh.rollup("hourly_stats"), before)
    wh.merge_rollup("hourly_stats", with_clicks(fresh, -2))
    reopened = warehouse_jobs.open_warehouse(spark, "merge", store).rollup("hourly_stats")
    assert reopened.count() == before.count()
    assert [r.clicks for r in reopened.where("clicks < 0").collect()] == [-2]


def test_two_writers_on_one_date_lose_nothing(spark, sf0001, store, monkeypatch):
    wh = warehouse_jobs.open_warehouse(spark, "writers", store)
    wh.adopt_rollup("hourly_stats", tables.stored_hourly(spark, sf0001))
    day = wh.rollup("hourly_stats").groupBy(F.to_date("hour").alias("d")).count().orderBy(F.desc("count")).first().d
    rows = wh.rollup("hourly_stats").where(F.to_date("hour") == F.lit(day)).orderBy("campaign_id", "hour").limit(2)
    one, two = (with_clicks(spark.createDataFrame([r], rows.schema), -n) for n, r in enumerate(rows.collect(), 1))
    record, tries = DatedTable._record, []

    def after_the_other(table, number, folders):
        tries.append(number)
        if len(tries) == 1:
            Warehouse(spark, store).merge_rollup("hourly_stats", two)
        return record(table, number, folders)

    monkeypatch.setattr(DatedTable, "_record", after_the_other)
    wh.merge_rollup("hourly_stats", one)
    assert sorted(r.clicks for r in wh.rollup("hourly_stats").where("clicks < 0").collect()) == [-2, -1]
    assert len(tries) == 3 and tries[0] == tries[1] < tries[2]


def test_restore_from_the_archive_alone(spark, sf0001, store):
    restored = warehouse_jobs.restore_from_archive(spark, sf0001, store)
    supplied = tables.landing_events(spark, sf0001).where("created_at is not null and event_id is not null")
    ids = supplied.select(F.lower("event_id").alias("event_id")).distinct()
    kept = restored.join(ids, "event_id", "left_semi")
    expected = warehouse_jobs.ingest_feed(spark, sf0001)
    late = now_utc() - dt.timedelta(hours=6)
    same_rows(kept, expected.where(F.col("created_at") < F.lit(late)).join(ids, "event_id", "left_semi"))
    before = restored.count()
    assert warehouse_jobs.restore_from_archive(spark, sf0001, store).count() == before
    rollup = Warehouse(spark, store).rollup("hourly_stats")
    assert rollup.agg(F.sum("clicks")).first()[0] == restored.where("event_type = 'click'").count()


def test_tables_and_catalog_of_an_empty_store(spark, sf0001, store):
    listed = {(r.namespace, r.table_name): r for r in warehouse_jobs.init_warehouse(spark, sf0001, store).collect()}
    assert {"event_id", "event_date", "load_id"} <= set(listed["raw", "events"].columns.split(", "))
    assert {"campaign_metrics", "hourly_stats", "publisher_metrics", "advertiser_summary"} == {
        name for namespace, name in listed if namespace == "transformed"
    }
    Warehouse(spark, store).register_catalog("raw_test", "reports_test")
    try:
        assert {t.name for t in spark.catalog.listTables("raw_test")} == {"events", "rejected", "ingestion_log"}
        assert spark.table("reports_test.campaign_metrics").columns[-1] == "date"
        assert spark.table("raw_test.events").count() == 0
    finally:
        for database in ("raw_test", "reports_test"):
            spark.sql(f"DROP DATABASE {database} CASCADE")


def test_one_busy_day_is_written_by_several_tasks(spark, store):
    wh = warehouse_jobs.open_warehouse(spark, "busy", store)
    rows = spark.range(200_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("campaign_id"), F.lit(dt.date(2026, 3, 1)).alias("date"),
        *[F.col("id").alias(c) for c in ("impressions", "clicks")], F.lit(None).cast("decimal(24,4)").alias("ctr"),
        F.lit(1).cast("decimal(20,4)").alias("total_spend"), F.lit(1).cast("decimal(10,4)").alias("avg_bid_price"),
        *[F.col("id").alias(c) for c in ("unique_devices", "ctv_impressions")], F.current_timestamp().alias("updated_at"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        wh.overwrite_rollup("campaign_metrics", rows)
    finally:
        spark.conf.unset(size)
    assert wh.rollup("campaign_metrics").select(F.input_file_name()).distinct().count() > 1
