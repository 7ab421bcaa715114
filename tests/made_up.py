"""Made-up landing events for tests, and the plan of a query over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse import schemas

# Made up for the tests, as are the events.
UUID = "0123abcd-0123-4567-89ab-0123456789ab"


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def event(event_id, price="1.0", arrived=1):
    at = dt.datetime(2026, 3, 10)
    return (event_id, at, "click", "c", "a", "p", "ctv", f"dev_{UUID}", "roku", price, "west", arrived and at + dt.timedelta(hours=arrived))


def events_of(spark, rows):
    text = spark.createDataFrame(rows, ", ".join(f"{f.name} {'timestamp' if 'time' in f.dataType.typeName() else 'string'}" for f in schemas.LANDING_EVENTS))
    return text.withColumn("bid_price", F.col("bid_price").cast(schemas.PRICE))
