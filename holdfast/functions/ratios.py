"""Exact means and percentages that avoid double rounding and return null on division by zero.

Spark's ``avg`` and decimal division round to six places, so rounding their result again can change
the last digit. These helpers use integer division instead, rounding half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, signum, try_divide

from holdfast.functions.columns import ColumnOrName, as_column

_EXACT_DECIMAL_TYPE = "decimal(38,2)"


def integer_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer or monetary total by a count, rounding to the nearest ``bigint``."""
    total = as_column(total).cast(_EXACT_DECIMAL_TYPE)
    count = nullifzero(count)
    return call_function(
        "div", total * 2 + signum(total).cast("int") * count, count * 2
    )


def rounded_ratio(total: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Divide an integer or monetary total by a count, as a double with ``places`` decimals."""
    scale = 10**places
    return (
        integer_ratio(as_column(total).cast(_EXACT_DECIMAL_TYPE) * scale, count) / scale
    )


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Aggregate the non-null values to their exact mean, rounded to ``places`` decimals."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def percent(
    part: ColumnOrName, total: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded only if ``places`` is given."""
    if places is None:
        return try_divide(as_column(part) * 100.0, total)
    return rounded_ratio(as_column(part).cast(_EXACT_DECIMAL_TYPE) * 100, total, places)
