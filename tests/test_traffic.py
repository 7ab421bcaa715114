"""The reach plan and the search for automated traffic."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from adpulse.operators.audiences import reach_plan
from adpulse.operators.invalid_traffic import invalid_traffic
from adpulse.plans import analytics

EVENT = "device_id string, publisher_id string, event_type string, timestamp timestamp, bid_price decimal(10,4)"


def greedy(pairs: set) -> list:
    """The plan by a plain search: (rank, publisher, devices, new devices, reach)."""
    audience, reached, plan = defaultdict(set), set(), []
    for device, publisher in pairs:
        audience[publisher].add(device)
    while True:
        new, publisher = min((-len(devices - reached), p.encode()) for p, devices in audience.items())
        if not new:
            return plan
        publisher = publisher.decode()
        reached |= audience[publisher]
        plan.append((len(plan) + 1, publisher, len(audience[publisher]), -new, len(reached)))


def test_plan_equals_a_plain_search(spark, sf0001):
    events = analytics.clean_events(spark, sf0001).select("device_id", "publisher_id").distinct()
    expected = greedy({tuple(r) for r in events.collect()})
    rows = sorted(analytics.plan_of_reach(spark, sf0001).collect())
    assert [tuple(r)[:5] for r in rows] == expected
    assert rows[-1].reach_share == 1


def test_ties_and_empty_ids_in_a_plan(spark):
    pairs = {("d1", "b"), ("d2", "b"), ("d1", "a"), ("d2", "a"), ("", "c"), ("d3", ""), ("d3", "c")}
    events = spark.createDataFrame(sorted(pairs), "device_id string, publisher_id string")
    assert [tuple(r)[:5] for r in sorted(reach_plan(events).collect())] == [(1, "a", 2, 2, 2), (2, "c", 2, 2, 4)]
    assert reach_plan(events.limit(0)).count() == 0


def test_automated_traffic_is_found_and_ordinary_traffic_left_alone(spark):
    """The events are made up: 200 ordinary devices, and one for each way to be suspicious."""
    start = datetime(2024, 5, 1)
    add = lambda device, publisher, kind, minutes: (device, publisher, kind, start + timedelta(minutes=minutes), Decimal("0.5"))
    events = [add(f"d{i}", f"p{i % 3}", "click" if n == i % 20 else "impression", 60 * n + i) for i in range(200) for n in range(10)]
    events += [add("burst", "p0", "impression", 7)] * 20
    events += [add("sleepless", "p1", "impression", 60 * n) for n in range(22)]
    events += [add("clicker", "farm", "click", 60 * n) for n in range(12)]
    found = {(r.kind, r.id): r for r in invalid_traffic(spark.createDataFrame(events, EVENT)).collect()}
    assert {key: r.reasons for key, r in found.items()} == {
        ("device", "burst"): ["burst"], ("device", "sleepless"): ["around_the_clock"], ("device", "clicker"): ["clicks"],
        ("publisher", "farm"): ["clicks", "suspicious_devices"],
    }
    assert (found["device", "burst"].events, found["device", "burst"].spend, found["device", "burst"].busiest_minute) == (20, 10, 20)
    assert found["publisher", "farm"].suspicious_share == 1
    assert invalid_traffic(spark.createDataFrame([], EVENT)).count() == 0
