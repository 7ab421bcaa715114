"""The event rules as column expressions.

Each rule is a boolean column that is true when a row breaks it. ``reasons``
turns them into one sorted array of rule names per row, so a row can be kept
with everything that is wrong with it instead of being dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.metrics import round_price

# Accepted event and content types; compared exactly (no trimming, no case folding).
EVENT_TYPES = ["impression", "click", "bid"]
CONTENT_TYPES = ["ctv", "mobile", "desktop"]

# Character limits of the stored text columns.
TEXT_LIMITS = {
    "campaign_id": 50,
    "advertiser_id": 50,
    "publisher_id": 50,
    "device_id": 100,
    "device_type": 50,
    "geo_region": 50,
}

# A stored price must stay below this in absolute value after rounding to 4 places.
PRICE_LIMIT = 1000000

# 8-4-4-4-12 hexadecimal UUID text, any case; no newline may follow.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# A well-formed device id: dev_ followed by a lower-case UUID.
DEVICE_ID_PATTERN = r"^dev_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid(col: Column) -> Column:
    return col.rlike(UUID_PATTERN)


def rule_columns() -> list[tuple[str, Column]]:
    """(rule name, broken?) for every rule, over the landing columns.

    A null event_id or created_at breaks no rule: both are defaulted later.
    """
    c = F.col
    rules: list[tuple[str, Column]] = [
        ("bad_event_id", c("event_id").isNotNull() & ~is_uuid(c("event_id"))),
        ("missing_timestamp", c("timestamp").isNull()),
        ("bad_event_type", c("event_type").isNull() | ~c("event_type").isin(EVENT_TYPES)),
        ("bad_content_type", c("content_type").isNull() | ~c("content_type").isin(CONTENT_TYPES)),
    ]
    for name, limit in TEXT_LIMITS.items():
        rules.append((f"missing_{name}", c(name).isNull()))
        rules.append((f"too_long_{name}", F.length(c(name)) > limit))
    rules.append(("missing_bid_price", c("bid_price").isNull()))
    rules.append(("price_out_of_range", F.abs(round_price(c("bid_price"))) >= F.lit(PRICE_LIMIT)))
    return rules


def reasons(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Sorted names of the broken rules; empty when the row is valid."""
    rules = rule_columns() if rules is None else rules
    flagged = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return F.sort_array(F.array_compact(flagged))


def is_valid(reasons_col: Column) -> Column:
    return F.size(reasons_col) == 0


def breaks_none(rules: list[tuple[str, Column]] | None = None) -> Column:
    """True when a row breaks no rule: one boolean expression, no array built."""
    rules = rule_columns() if rules is None else rules
    broken = F.lit(False)
    for _, cond in rules:
        broken = broken | F.coalesce(cond, F.lit(False))
    return ~broken
