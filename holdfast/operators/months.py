"""Monthly series without gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    explode,
    lit,
    months_between,
    sequence,
    transform,
)


def cross_join_months(groups: DataFrame, dated_df: DataFrame) -> DataFrame:
    """Cross join ``groups`` with every ``month_start`` from the first to the last in ``dated_df``.

    The result is empty if ``dated_df`` has no months. Finding the range scans ``dated_df``, so it
    should be materialized.
    """
    bounds = dated_df.agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last")
    )
    offsets = sequence(lit(0), months_between("last", "first").cast("int"))
    months = bounds.select(
        transform(offsets, lambda offset: add_months("first", offset))
    ).scalar()
    return groups.withColumn("months", months).select(
        *groups.columns, explode("months").alias("month_start")
    )
