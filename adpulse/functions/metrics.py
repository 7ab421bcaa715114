"""Column builders for the campaign metrics.

All money and rate arithmetic stays in exact decimals: a ratio is computed as a
decimal quotient and then rounded half away from zero (Spark's ``round`` on a
decimal), never through a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse import schemas

_COUNT = "decimal(20,0)"


def ctr(clicks: Column, impressions: Column, scale: int = 4) -> Column:
    """clicks / impressions rounded half away from zero; null without impressions.

    Clicks are not tied to impressions, so the rate may exceed 1.
    """
    ratio = clicks.cast(_COUNT) / impressions.cast(_COUNT)
    return F.when(impressions > 0, F.round(ratio, scale)).cast(schemas.RATE)


def exact_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """Mean of a decimal from its exact sum and count, rounded once.

    ``F.avg`` on decimals rounds its result before a second ``round`` can see
    it, which is off by one unit in the last place on ties; dividing the exact
    sum avoids that double rounding.
    """
    return F.when(count > 0, F.round(total / count.cast(_COUNT), scale))


def count_when(condition: Column) -> Column:
    """Number of rows where ``condition`` is true."""
    return F.count_if(condition)


def is_impression() -> Column:
    return F.col("event_type") == F.lit("impression")


def is_click() -> Column:
    return F.col("event_type") == F.lit("click")


def is_ctv_impression() -> Column:
    return is_impression() & (F.col("content_type") == F.lit("ctv"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.date_trunc("hour", ts)


def round_price(price: Column) -> Column:
    """A landing price rounded half away from zero to the stored 4 places."""
    return F.round(price, 4)
