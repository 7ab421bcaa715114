"""Topic records and manual submissions into clean events and audit-log rows.

A topic record is (partition, offset, key, payload, broker time). Redelivered
copies of a position count once. The payload must be a JSON object; it is
parsed once into a VARIANT, and each field is read with ``try_variant_get``,
so a wrong kind of value (a price in quotes, a time that is not ISO-8601)
is detected instead of being coerced. A record without an event id gets one
fixed by its position, so a replay produces the same id.

Every consumed position gets one log row: ``failed`` with the broken rules,
``skipped`` when its event id was already taken, ``success`` otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import ids, validation
from adpulse.functions.metrics import round_price

POSITION = ["kafka_partition", "kafka_offset"]
#: Which of the records that share an event id counts: the smallest. No two records have one position.
_FIRST = ["created_at", *POSITION]
_TEXT_FIELDS = [c for c in schemas.EVENT_FIELDS if c not in ("timestamp", "bid_price")]

# ISO-8601 date and time with an optional fraction and an optional Z or offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Kind reported for a JSON null value.
_JSON_NULL = "VOID"

# JSON kinds a number parses into.
_NUMBER_KIND = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(POSITION)


def _field(v: Column, name: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{name}", kind)


def _kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def parse_object(rows: DataFrame) -> DataFrame:
    """``rows`` with their payload as a variant ``_v``, and ``_object``: whether it is one JSON object and nothing else.

    The parser stops after the first value and ignores what follows, so the payload
    is parsed as the only element of a list in an object with one key. Each step is a column
    that later ones read, so that a payload is parsed once and not again for every field.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":['), F.col("payload"), F.lit("]}")))
    alone = F.try_variant_get("_wrapped", "$.v[1]", "variant").isNull() & (
        F.size(F.try_variant_get("_wrapped", "$", "map<string,variant>")) == 1
    )
    found = rows.withColumn("_wrapped", wrapped).select(
        *rows.columns, F.try_variant_get("_wrapped", "$.v[0]", "variant").alias("_v"), alone.alias("_alone")
    )
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT") & F.col("_alone"), F.lit(False))
    return found.withColumn("_object", is_object).drop("_alone")


def parse_records(positions: DataFrame) -> DataFrame:
    """Payload fields as event columns plus ``reasons`` (empty when valid).

    ``null_payload`` and ``not_json`` stand alone; otherwise the event rules
    apply, with ``bad_timestamp`` for time text that is not ISO-8601 and
    ``bad_price`` for a price that is not a JSON number.
    """
    v = F.col("_v")
    null_payload = F.col("payload").isNull() | (F.col("payload") == F.lit(""))
    ts_text, price_kind = F.col("_ts_text"), F.col("_price_kind")
    price_is_number = F.coalesce(price_kind.rlike(_NUMBER_KIND), F.lit(False))
    fields = parse_object(positions).select(
        *POSITION,
        "broker_time",
        null_payload.alias("_null_payload"),
        "_object",
        _field(v, "event_id").alias("_payload_id"),
        _field(v, "timestamp").alias("_ts_text"),
        _kind(v, "timestamp").alias("_ts_kind"),
        *[_field(v, c).alias(c) for c in _TEXT_FIELDS],
        _field(v, "bid_price", "decimal(38,30)").alias("_price"),
        _kind(v, "bid_price").alias("_price_kind"),
    )
    parsed = fields.select(
        *POSITION,
        "broker_time",
        "_null_payload",
        "_object",
        "_payload_id",
        F.when((F.col("_ts_kind") == "STRING") & ts_text.rlike(ISO_TIMESTAMP), ts_text.try_cast("timestamp")).alias("timestamp"),
        (F.col("_ts_kind").isNull() | (F.col("_ts_kind") == _JSON_NULL)).alias("_ts_missing"),
        *_TEXT_FIELDS,
        F.when(price_is_number, F.col("_price")).alias("bid_price"),
        (price_kind.isNull() | (price_kind == _JSON_NULL)).alias("_price_missing"),
        price_is_number.alias("_price_number"),
    )
    c = F.col
    rules: list[tuple[str, Column]] = [
        ("bad_event_id", c("_payload_id").isNotNull() & ~validation.is_uuid(c("_payload_id"))),
        ("missing_timestamp", c("_ts_missing")),
        ("bad_timestamp", ~c("_ts_missing") & c("timestamp").isNull()),
        ("bad_event_type", c("event_type").isNull() | ~c("event_type").isin(validation.EVENT_TYPES)),
        ("bad_content_type", c("content_type").isNull() | ~c("content_type").isin(validation.CONTENT_TYPES)),
    ]
    for name, limit in validation.TEXT_LIMITS.items():
        rules.append((f"missing_{name}", c(name).isNull()))
        rules.append((f"too_long_{name}", F.length(c(name)) > limit))
    rules.append(("missing_bid_price", c("_price_missing")))
    rules.append(("bad_price", ~c("_price_missing") & ~c("_price_number")))
    rules.append(
        (
            "price_out_of_range",
            c("_price_number")
            & (c("bid_price").isNull() | (F.abs(round_price(c("bid_price"))) >= F.lit(validation.PRICE_LIMIT))),
        )
    )
    reasons = (
        F.when(c("_null_payload"), F.array(F.lit("null_payload")))
        .when(~c("_object"), F.array(F.lit("not_json")))
        .otherwise(validation.reasons(rules))
    )
    return parsed.withColumn("reasons", reasons)


def as_events(parsed_valid: DataFrame) -> DataFrame:
    """Valid parsed records as clean events with their positions."""
    event_id = F.coalesce(
        F.lower(F.col("_payload_id")), ids.position_event_id(F.col("kafka_partition"), F.col("kafka_offset"))
    )
    return parsed_valid.select(
        event_id.alias("event_id"),
        *[
            round_price(F.col(c)).cast(schemas.PRICE).alias(c) if c == "bid_price" else F.col(c)
            for c in schemas.EVENT_FIELDS
        ],
        F.col("broker_time").alias("created_at"),
        *POSITION,
    )


def settle(parsed: DataFrame, taken_ids: DataFrame | None, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(events to store, log rows) of parsed records.

    Among valid records sharing an event id the earliest broker time wins,
    ties to the lower partition then offset; the others are skipped, as are
    records whose id is in ``taken_ids`` (already stored).
    """
    valid = as_events(parsed.where(F.size("reasons") == 0))
    failed = parsed.where(F.size("reasons") > 0)
    if taken_ids is not None:
        taken = taken_ids.select("event_id").distinct().withColumn("_taken", F.lit(True))
        valid = valid.join(taken, "event_id", "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    else:
        valid = valid.withColumn("_taken", F.lit(False))
    contenders = valid.where(~F.col("_taken"))
    winners = contenders.groupBy("event_id").agg(
        F.min(F.struct(*_FIRST)).alias("_w")
    )
    settled = valid.join(winners, "event_id", "left").withColumn(
        "status",
        F.when(
            ~F.col("_taken")
            & (F.col("_w.kafka_partition") == F.col("kafka_partition"))
            & (F.col("_w.kafka_offset") == F.col("kafka_offset")),
            F.lit("success"),
        ).otherwise(F.lit("skipped")),
    )
    events = contenders.groupBy("event_id").agg(F.min(F.struct(*_FIRST, *schemas.EVENT_FIELDS)).alias("_w")).select(
        "event_id", *[F.col(f"_w.{c}").alias(c) for c in (*schemas.EVENT_FIELDS, "created_at", *POSITION)]
    )
    processed = F.lit(as_of).cast("timestamp")
    ok_log = settled.select(
        ids.position_log_id(F.col("kafka_partition"), F.col("kafka_offset")).alias("log_id"),
        *POSITION,
        "event_id",
        processed.alias("processed_at"),
        "status",
        F.lit(None).cast("string").alias("error_message"),
    )
    bad_log = failed.select(
        ids.position_log_id(F.col("kafka_partition"), F.col("kafka_offset")).alias("log_id"),
        *POSITION,
        F.lit(None).cast("string").alias("event_id"),
        processed.alias("processed_at"),
        F.lit("failed").alias("status"),
        F.concat_ws(", ", F.col("reasons")).alias("error_message"),
    )
    return events, ok_log.unionByName(bad_log)


def manual_events(submissions: DataFrame) -> DataFrame:
    """Submissions as landing-shaped rows: no event id, created_at = submitted_at."""
    return submissions.select(
        "request_id",
        F.lit(None).cast("string").alias("event_id"),
        *schemas.EVENT_FIELDS,
        F.col("submitted_at").alias("created_at"),
    )


def settle_manual(submissions: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(events to store, log rows, per-submission outcome) of manual submissions.

    Every valid submission is its own event, double submissions included, with
    an id fixed by its request id.
    """
    rows = manual_events(submissions).withColumn("reasons", validation.reasons())
    ok = F.size("reasons") == 0
    event_id = ids.submission_event_id(F.col("request_id"))
    outcome = rows.select(
        "request_id",
        F.when(ok, F.lit("manual")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, event_id).alias("event_id"),
        *[
            F.when(ok, round_price(F.col(c)).cast(schemas.PRICE) if c == "bid_price" else F.col(c)).alias(c)
            for c in schemas.EVENT_FIELDS
        ],
        F.when(ok, F.col("created_at")).alias("created_at"),
        F.col("reasons"),
    )
    events = outcome.where(F.col("status") == "manual").select(*schemas.CLEAN_EVENT_COLUMNS)
    log = outcome.select(
        ids.submission_log_id(F.col("request_id")).alias("log_id"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
        "event_id",
        F.lit(as_of).cast("timestamp").alias("processed_at"),
        "status",
        F.when(F.size("reasons") > 0, F.concat_ws(", ", F.col("reasons"))).alias("error_message"),
    )
    return events, log, outcome.drop("reasons")
