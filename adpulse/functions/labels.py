"""Dashboard number formatting as column expressions.

The dashboard shows each KPI as a number and a label. These builders produce
the same text as Python's format specifications on the driver would, but run
as Spark expressions over every campaign at once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(col: Column) -> Column:
    """Integer with comma thousands separators: 1234 -> '1,234'."""
    return F.format_number(col, 0)


def money(col: Column) -> Column:
    """'$' and the amount with separators and two places: '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(col, 2))


def percent_of_rate(rate: Column) -> Column:
    """A rate as a percentage with exactly two places: 0.3333 -> '33.33%'.

    The rate has 4 places, so times 100 it is exact at 2 places and needs no
    rounding; no thousands separators are used.
    """
    return F.concat((rate * 100).cast("decimal(30,2)").cast("string"), F.lit("%"))


def share_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double rounded to one place, 0 when whole is 0.

    The quotient is a double and is rounded half to even on its exact binary
    value, as Python's ``round`` does, so 1/16 gives 6.2. ``format_number``
    rounds that way; its separators are removed before the cast back.
    """
    q = part.cast("double") / whole.cast("double") * F.lit(100.0)
    rounded = F.regexp_replace(F.format_number(q, 1), ",", "").cast("double")
    return F.when(whole > 0, rounded).otherwise(F.lit(0.0))


def pct_label(pct: Column, whole: Column) -> Column:
    """Shortest decimal text of a one-place percentage plus '%', '0%' when whole is 0."""
    return F.when(whole > 0, F.concat(pct.cast("string"), F.lit("%"))).otherwise(F.lit("0%"))
