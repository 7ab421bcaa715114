"""Hand-built events with known answers: metric rules, rounding, UTC buckets,
late batches, upserts, validation and deduplication.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import labels
from adpulse.functions.metrics import ctr, exact_mean
from adpulse.operators import ingest, maintenance, messages, reports, rollups
from adpulse.plans.warehouse_jobs import open_warehouse

AS_OF = dt.datetime(2026, 4, 1)


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def ev(ts, etype, campaign, content, device, price, publisher="pub_001", device_type="roku", region="west",
       event_id=None, created=None, advertiser="adv_001"):
    price = None if price is None else D(str(price))
    return (event_id, ts, etype, campaign, advertiser, publisher, content, device, device_type, price, region, created)


@pytest.fixture
def make(spark):
    def _make(rows):
        return spark.createDataFrame(rows, schemas.LANDING_EVENTS)

    return _make


def daily_of(make, rows):
    clean = ingest.clean_events(make(rows), AS_OF)
    return {r.campaign_id: r for r in rollups.daily_metrics(clean, AS_OF).collect()}


R6 = [
    ev(t(1, 10), "impression", "camp_001", "ctv", "dev_a1", 2.50),
    ev(t(1, 10, 5), "impression", "camp_001", "ctv", "dev_a2", 3.00, device_type="smart_tv"),
    ev(t(1, 10, 10), "click", "camp_001", "ctv", "dev_a3", 2.00),
    ev(t(1, 11), "impression", "camp_001", "mobile", "dev_a1", 1.50, publisher="pub_002", device_type="desktop",
       region="northeast"),
]


def test_daily_rows_of_small_campaigns(make):
    rows = [
        ev(t(1, 10), "impression", "r1", "ctv", "dev_aaa", 2.00),
        ev(t(1, 10, 5), "click", "r1", "ctv", "dev_bbb", 3.00),
        ev(t(1, 10), "impression", "r2", "mobile", "dev_ccc", 1.00),
        ev(t(1, 10, 1), "impression", "r2", "mobile", "dev_ddd", 1.00),
        ev(t(1, 10, 2), "click", "r2", "mobile", "dev_eee", 1.00),
        ev(t(1, 10), "impression", "r3", "ctv", "dev_x1", 2.00),
        ev(t(1, 10, 1), "impression", "r3", "ctv", "dev_x1", 2.00),
        ev(t(1, 10, 2), "impression", "r3", "ctv", "dev_x2", 2.00),
    ] + R6
    d = daily_of(make, rows)
    got = {k: (r.impressions, r.clicks, r.ctr, r.total_spend, r.avg_bid_price, r.unique_devices, r.ctv_impressions)
           for k, r in d.items()}
    assert got["r1"] == (1, 1, D("1.0000"), D("5.0000"), D("2.5000"), 2, 1)
    assert got["r2"] == (2, 1, D("0.5000"), D("3.0000"), D("1.0000"), 3, 0)
    assert got["r3"] == (3, 0, D("0.0000"), D("6.0000"), D("2.0000"), 2, 3)
    assert got["camp_001"] == (3, 1, D("0.3333"), D("9.0000"), D("2.2500"), 3, 2)


def test_no_events_give_no_rows(make):
    assert daily_of(make, []) == {}


def test_hourly_rows_and_series(make):
    clean = ingest.clean_events(make(R6), AS_OF)
    hourly = rollups.hourly_stats(clean)
    series = [tuple(r) for r in reports.hourly_series(hourly, "camp_001").collect()]
    assert series == [(t(1, 10), 2, 1, D("7.5000")), (t(1, 11), 1, 0, D("1.5000"))]
    assert reports.hourly_series(hourly, "does_not_exist").count() == 0


def test_list_detail_kpis_and_split(make):
    daily = rollups.daily_metrics(ingest.clean_events(make(R6), AS_OF), AS_OF)
    listed = reports.campaign_list(daily).collect()
    assert [tuple(r) for r in listed] == [("camp_001", 3, 1, D("0.3333"), D("9.00"))]
    detail = reports.campaign_detail(daily)
    k = reports.campaign_kpis(detail).first()
    assert (k.impressions_label, k.clicks_label, k.ctr_label, k.spend_label, k.ctv_label) == (
        "3", "1", "33.33%", "$9.00", "66.7%")
    split = {r.segment: r.impressions for r in reports.ctv_split(detail).collect()}
    assert split == {"CTV": 2, "Non-CTV": 1}
    assert reports.campaign_detail(daily, "does_not_exist").count() == 0


def test_day_without_impressions_keeps_its_row(make):
    d = daily_of(make, [ev(t(1, 10), "click", "e1", "ctv", "d1", 1.00), ev(t(1, 11), "bid", "e1", "ctv", "d2", 2.00)])
    r = d["e1"]
    assert (r.impressions, r.clicks, r.ctr, r.total_spend) == (0, 1, None, D("3.0000"))
    daily = rollups.daily_metrics(ingest.clean_events(make(
        [ev(t(1, 10), "click", "e1", "ctv", "d1", 1.00)]), AS_OF), AS_OF)
    k = reports.campaign_kpis(reports.campaign_detail(daily)).first()
    assert (k.ctv_pct, k.ctv_label, k.ctr_label) == (0.0, "0%", None)
    assert reports.ctv_split(reports.campaign_detail(daily)).count() == 0


def test_rates_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (3, 20000), (3, 2), (0, 0)], "c long, i long")
    got = [r[0] for r in df.select(ctr(F.col("c"), F.col("i"))).collect()]
    assert got == [D("0.0313"), D("0.0002"), D("1.5000"), None]


def test_mean_price_is_rounded_once(spark):
    # 10,000 prices of 1.0001 and 10,001 of 1.0000: the exact mean 1.000049997... rounds to 1.0000.
    prices = spark.range(20001).select(
        F.when(F.col("id") < 10000, F.lit(D("1.0001"))).otherwise(F.lit(D("1.0000"))).cast("decimal(10,4)").alias("p")
    )
    mean = prices.agg(exact_mean(F.sum("p"), F.count("p")).cast("decimal(10,4)")).first()[0]
    assert mean == D("1.0000")


def test_all_time_ctr_and_mean_of_daily_means(make):
    rows = [
        ev(t(1, 10), "impression", "e4", "ctv", "d1", 1.00),
        ev(t(1, 11), "click", "e4", "ctv", "d1", 1.00),
        ev(t(2, 10), "impression", "e4", "ctv", "d1", 3.00),
        ev(t(2, 11), "impression", "e4", "ctv", "d1", 3.00),
        ev(t(2, 12), "impression", "e4", "ctv", "d1", 3.00),
    ]
    daily = rollups.daily_metrics(ingest.clean_events(make(rows), AS_OF), AS_OF)
    r = reports.campaign_detail(daily).first()
    assert (r.ctr, r.avg_daily_bid_price, r.total_device_days) == (D("0.2500"), D("2.0000"), 2)
    assert (r.start_date, r.end_date) == (dt.date(2026, 3, 1), dt.date(2026, 3, 2))


def test_ctv_share_rounds_like_python(spark):
    df = spark.createDataFrame([(1, 16), (1, 2000), (3, 2000), (2, 3), (0, 5), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(labels.share_pct(F.col("a"), F.col("b"))).collect()]
    assert got == [round(1 / 16 * 100, 1), round(1 / 2000 * 100, 1), round(3 / 2000 * 100, 1),
                   round(2 / 3 * 100, 1), 0.0, 0.0]
    assert got[:3] == [6.2, 0.1, 0.1]


def test_buckets_are_utc(spark, make):
    ts = spark.range(1).select(F.to_timestamp(F.lit("2026-03-01T23:30:00-05:00")).alias("ts")).first().ts
    clean = ingest.clean_events(make([ev(ts, "impression", "e6", "ctv", "d1", 1.00)]), AS_OF)
    assert rollups.daily_metrics(clean, AS_OF).first().date == dt.date(2026, 3, 2)
    assert rollups.hourly_stats(clean).first().hour == dt.datetime(2026, 3, 2, 4, 0)


def test_late_event_in_a_later_batch_is_counted(spark, make):
    wh = open_warehouse(spark, "test-late")
    batches = [
        [ev(t(1, 10), "impression", "e7", "ctv", "d1", 1.00, created=t(1, 10, 1))],
        [ev(t(3, 10), "impression", "e7", "ctv", "d2", 1.00, created=t(3, 10, 1))],
        [ev(t(1, 10, 30), "impression", "e7", "ctv", "d3", 1.00, created=t(3, 11))],
    ]
    for i, rows in enumerate(batches):
        maintenance.refresh_after_load(wh, make(rows), AS_OF, f"b{i}")
    hourly = {r.hour: r.impressions for r in wh.rollup("hourly_stats").collect()}
    daily = {r.date: r.impressions for r in wh.rollup("campaign_metrics").collect()}
    assert hourly[t(1, 10)] == 2 and hourly[t(3, 10)] == 1
    assert daily == {dt.date(2026, 3, 1): 2, dt.date(2026, 3, 3): 1}


def test_upsert_replaces_and_keeps(spark):
    wh = open_warehouse(spark, "test-upsert")
    row = ("A", dt.date(2026, 3, 1), 10, 1, D("0.1000"), D("5.0000"), D("1.0000"), 3, 2, dt.datetime(2026, 3, 2))
    stored = spark.createDataFrame([row, ("B",) + row[1:]], schemas.DAILY_METRICS)
    wh.adopt_rollup("campaign_metrics", stored)
    fresh = spark.createDataFrame([("A",) + (row[1], 4, 2) + row[4:]], schemas.DAILY_METRICS)
    wh.merge_rollup("campaign_metrics", fresh)
    wh.merge_rollup("campaign_metrics", fresh)
    got = {r.campaign_id: (r.impressions, r.clicks) for r in wh.rollup("campaign_metrics").collect()}
    assert got == {"A": (4, 2), "B": (10, 1)}


def test_rejected_rows_carry_every_reason(make):
    long_id = "c" * 51
    rows = [
        ev(t(1, 10), "impression", None, "ctv", "d1", 1.00),
        ev(t(1, 10), "view", "e9", "ctv", "d1", 1.00),
        ev(t(1, 10), "impression", long_id, "ctv", "d1", 1.00),
        ev(t(1, 10), "impression", "e9", "ctv", "d1", 1000000),
        ev(None, "impression", "e9", "ctv", "d1", 1.00),
        ev(t(1, 10), "impression", "e9", "ctv", "d1", -1),
        ev(t(1, 10), "impression", "e9", "ctv", "d1", "1.00005"),
        ev(t(1, 10), " impression", "e9", "CTV", None, 999999.99995, event_id="not-a-uuid"),
    ]
    checked = [r.reasons for r in ingest.validate(make(rows)).collect()]
    assert checked[:7] == [["missing_campaign_id"], ["bad_event_type"], ["too_long_campaign_id"],
                           ["price_out_of_range"], ["missing_timestamp"], [], []]
    assert checked[7] == sorted(["bad_event_id", "bad_event_type", "bad_content_type", "missing_device_id",
                                 "price_out_of_range"])
    clean = ingest.clean_events(make(rows), AS_OF).collect()
    assert sorted(r.bid_price for r in clean) == [D("-1.0000"), D("1.0001")]


def test_duplicates_by_id_only(make):
    uid = "0a0a0a0a-1111-4222-8333-444455556666"
    rows = [
        ev(t(1, 10), "impression", "e10", "ctv", "d1", 1.00, event_id=uid, created=t(1, 10, 2)),
        ev(t(1, 10), "impression", "e10", "ctv", "d1", 2.00, event_id=uid.upper(), created=t(1, 10, 1)),
        ev(t(1, 11), "click", "e10", "ctv", "d2", 1.00, event_id=None),
        ev(t(1, 11), "click", "e10", "ctv", "d2", 1.00, event_id=None),
    ]
    clean = ingest.clean_events(make(rows), AS_OF).collect()
    assert len(clean) == 3
    kept = [r for r in clean if r.event_id == uid]
    assert len(kept) == 1 and kept[0].bid_price == D("2.0000")
    assert len({r.event_id for r in clean}) == 3


def test_missing_arrival_counts_as_latest_and_ties_take_smallest_values(make):
    uid = "0b0b0b0b-1111-4222-8333-444455556666"
    rows = [
        ev(t(1, 10), "impression", "z", "ctv", "d1", 1.00, event_id=uid, created=None),
        ev(t(1, 10), "impression", "y", "ctv", "d1", 1.00, event_id=uid, created=t(1, 12)),
        ev(t(1, 10), "impression", "x", "ctv", "d1", 1.00, event_id=uid, created=t(1, 12)),
    ]
    valid, _ = ingest.split_valid(make(rows))
    out = ingest.dedupe_valid(ingest.normalize(valid)).first()
    assert (out.campaign_id, out.copies) == ("x", 3)
    only_null = ingest.dedupe_valid(ingest.normalize(ingest.split_valid(make(rows[:1]))[0])).first()
    assert only_null.created_at is None


def test_topic_payload_faults(spark):
    good = ('{"event_id": "%s", "timestamp": "2026-03-01T10:00:00-05:00", "event_type": "click", '
            '"campaign_id": "c", "advertiser_id": "a", "publisher_id": "p", "content_type": "ctv", '
            '"device_id": "d", "device_type": "roku", "bid_price": %s, "geo_region": "west", "extra": 1}')
    uid = "0c0c0c0c-1111-4222-8333-444455556666"
    # Made-up topic records, some deliberately broken.
    records = [
        (0, 0, "c", good % (uid, "1.5"), t(1, 16)),
        (0, 0, "c", good % (uid, "1.5"), t(1, 16)),
        (0, 1, "c", good % (uid.upper(), "1.5"), t(1, 17)),
        (1, 0, "c", good % (uid, '"1.5"'), t(1, 15)),
        (1, 1, "c", good.replace('"2026-03-01T10:00:00-05:00"', '"yesterday"') % ("x", "1.5"), t(1, 15)),
        (1, 2, "c", None, t(1, 15)),
        (1, 3, "c", "", t(1, 15)),
        (1, 4, "c", '{"timestamp": "2026-03-01T10:00:00Z"', t(1, 15)),
        (1, 5, "c", "[1, 2]", t(1, 15)),
        (2, 0, "c", good.replace('"event_id": "%s", ', "") % "2", t(1, 18)),
    ]
    df = spark.createDataFrame(records, schemas.TOPIC_RECORDS)
    parsed = messages.parse_records(messages.distinct_positions(df))
    reasons = {(r.kafka_partition, r.kafka_offset): r.reasons for r in parsed.collect()}
    assert len(reasons) == 9
    assert reasons[(1, 0)] == ["bad_price"]
    assert reasons[(1, 1)] == ["bad_event_id", "bad_timestamp"]
    assert reasons[(1, 2)] == ["null_payload"] and reasons[(1, 3)] == ["null_payload"]
    assert reasons[(1, 4)] == ["not_json"] and reasons[(1, 5)] == ["not_json"]
    events, log = messages.settle(parsed, None, AS_OF)
    status = {(r.kafka_partition, r.kafka_offset): r.status for r in log.collect()}
    assert status[(0, 0)] == "success" and status[(0, 1)] == "skipped" and status[(2, 0)] == "success"
    stored = {(r.kafka_partition, r.kafka_offset): r for r in events.collect()}
    assert stored[(0, 0)].timestamp == dt.datetime(2026, 3, 1, 15, 0)
    assert stored[(0, 0)].created_at == t(1, 16)
    again = {r.event_id for r in messages.settle(parsed, None, AS_OF)[0].collect()}
    assert stored[(2, 0)].event_id in again
