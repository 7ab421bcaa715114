"""Identifier builders.

Ids that must come out the same on a replay are derived from where a record
came from (topic position, submission id) instead of drawn at random.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_based_uuid(*parts: Column) -> Column:
    """A UUID-shaped id (version 5 layout) from a SHA-256 of the parts.

    The same parts always give the same id; different parts give different
    ids unless SHA-256 collides.
    """
    h = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def position_event_id(partition: Column, offset: Column) -> Column:
    """Event id of a topic record that carries none: fixed by its position."""
    return name_based_uuid(F.lit("topic"), partition, offset)


def submission_event_id(request_id: Column) -> Column:
    """Event id of a manual submission: fixed by its request id."""
    return name_based_uuid(F.lit("manual"), request_id)


# Bits of a log id left for the offset; partitions use the bits above them.
_OFFSET_BITS = 47


def position_log_id(partition: Column, offset: Column) -> Column:
    """64-bit audit-log id of a topic position, equal on every replay.

    Distinct for partitions below 2**16 and offsets below 2**47.
    """
    return F.shiftleft(partition.cast("long"), _OFFSET_BITS).bitwiseOR(offset.cast("long"))


def submission_log_id(request_id: Column) -> Column:
    """Audit-log id of a manual submission; negative, so never a topic id."""
    return F.lit(-1).cast("long") - request_id.cast("long")


# Any text that ends in a lower-case UUID, such as an event id or a device id.
_ENDS_IN_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed(text: Column) -> Column:
    """Any text as bytes, from which ``unpacked`` restores it; a UUID at its end takes 16 bytes instead of 36."""
    digits = F.unhex(F.translate(F.right(text, F.lit(36)), "-", ""))
    before = F.substr(text, F.lit(1), F.length(text) - 36).cast("binary")
    return F.when(text.rlike(_ENDS_IN_UUID), F.concat(F.unhex(F.lit("01")), digits, before)).otherwise(
        F.concat(F.unhex(F.lit("00")), text.cast("binary"))
    )


def unpacked(data: Column) -> Column:
    """The text that ``packed`` turned into bytes."""
    digits = F.lower(F.hex(F.substring(data, 2, 16)))
    uuid = F.concat_ws("-", *[F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    rest = lambda start: F.substr(data, F.lit(start)).cast("string")
    return F.when(F.substring(data, 1, 1) == F.unhex(F.lit("01")), F.concat(rest(18), uuid)).otherwise(rest(2))
