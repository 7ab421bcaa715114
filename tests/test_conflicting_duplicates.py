"""Copies of one event id are compared, at the cost of the ids that repeat."""

from __future__ import annotations

import datetime as dt

from adpulse.operators import audit
from tests.made_up import UUID, event, events_of, plan_of


def test_only_repeated_ids_have_their_copies_compared(spark):
    other = UUID.replace("0123abcd", "99999999")
    rows = [event(UUID), event(UUID.upper(), "2.0"), event(UUID, "2.0", None), event(other), event("no-uuid"), event("no-uuid")]
    out = audit.conflicting_duplicates(events_of(spark, rows))
    first = dt.datetime(2026, 3, 10, 1)
    assert [tuple(r) for r in out.collect()] == [(UUID, 3, 2, 2, first, first)]
    plan = plan_of(out)
    assert plan.index("Expand") < plan.index("LeftSemi")
