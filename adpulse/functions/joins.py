"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a key filter. They lie in at most 2**19 numbers, so a filter stays small whatever it was made from.
_FILTER_BITS = 2**25


def present_in(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Distinct ``on`` values of ``keys`` that also occur in ``big``.

    Only the probe columns of ``big`` are read. The join carries no hint: Spark
    broadcasts the keys when it finds them small and shuffles otherwise.
    """
    return big.select(*on).join(keys.select(*on).distinct(), on=on, how="left_semi").distinct()


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS))


def maybe_among(rows: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that is true for every key in ``wanted``, and for few others.

    ``wanted`` has the keys in its only column. It is sent to the rows as a filter of bounded
    size, so the rows stay where they are. With very many keys more others are let through.
    """
    bit = wanted.select(_bit(F.col(wanted.columns[0])).alias("bit"))
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("_word")).agg(F.bit_or(ones).alias("_bits"))
    found = rows.withColumn("_word", F.shiftright(_bit(key), 6)).join(F.broadcast(words), "_word", "left")
    hit = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), (_bit(key) % 64).cast("int")) == 1
    return found.withColumn(name, hit).drop("_word", "_bits")
