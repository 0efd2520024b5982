"""Approximate aggregates from mergeable sketches. Each takes one scan and shuffles only sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from holdfast.functions.bands import credit_segment
from holdfast.functions.dates import utc_month
from holdfast.operators.changefeed import is_upsert
from holdfast.sources.schemas import MONEY
from holdfast.sources.tables import Source, scan_table

BALANCE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Sketch sizes. The standard error of a distinct count is 0.6 percent, the rank error of a quantile
# is below 0.1 percent, and the count of a frequent id is off by under 0.1 percent of all rows.
_DISTINCT_LOG_BUCKETS = 15
_QUANTILE_SKETCH_SIZE = 4096
_FREQUENT_ITEMS_SKETCH_SIZE = 3000

# An id is overused if it appears in at least one percent of rows. The reporting threshold is
# slightly lower so that sketch error cannot cause false negatives; at most 125 ids can reach it.
_MIN_REPORTED_SHARE = 0.008
_MAX_REPORTED_ITEMS = 200

_MERGE_BUCKETS = 256


def approx_customers_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers with account changes per credit segment, by month and overall."""
    monthly_sketches = (
        scan_table(spark, source, "churn_updates")
        .where(is_upsert())
        .groupBy(utc_month("changed_at").alias("month"), credit_segment())
        .agg(hll_sketch_agg("customer_id", _DISTINCT_LOG_BUCKETS).alias("sketch"))
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period", "credit_score_segment")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"))
    )


def approx_balance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate balance percentiles of exited and retained accounts, per credit segment.

    The sketch stores integer cents, so each estimate is a balance that occurs in the data.
    """
    group_columns = ("credit_score_segment", "exited")
    balance_cents = (col("balance") * 100).cast("bigint")
    sketches = (
        scan_table(spark, source, "churn")
        .where(isnotnull("balance") & col("exited").isin(0, 1))
        .select(
            credit_segment(), "exited", balance_cents.alias("cents"), _merge_bucket()
        )
        .groupBy(*group_columns, "lane")
        .agg(kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_columns)
        .agg(kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    ranks = lit([percentile / 100 for percentile in BALANCE_PERCENTILES])
    quantiles = map_from_arrays(
        lit(list(BALANCE_PERCENTILES)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return sketches.select(
        *group_columns,
        explode(quantiles).alias("pct", "cents"),
        kll_sketch_get_n_bigint("sketch").alias("accounts"),
    ).select(
        *group_columns,
        "pct",
        "accounts",
        (col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("approx_balance"),
    )


def approx_overused_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find placeholder and shared ids that appear in about one percent or more of a table's rows."""

    def scan_customer_ids(table_name: str) -> DataFrame:
        rows_with_id = scan_table(spark, source, table_name).where(
            isnotnull("customer_id")
        )
        return rows_with_id.select(
            lit(table_name).alias("table_name"), "customer_id", _merge_bucket()
        )

    def top_k(
        step: str, column: str, size: int = _FREQUENT_ITEMS_SKETCH_SIZE
    ) -> Column:
        return call_function(f"approx_top_k_{step}", col(column), lit(size))

    return (
        scan_customer_ids("churn")
        .union(scan_customer_ids("churn_updates"))
        .groupBy("table_name", "lane")
        .agg(
            count("*").alias("rows"), top_k("accumulate", "customer_id").alias("sketch")
        )
        .groupBy("table_name")
        .agg(F.sum("rows").alias("rows"), top_k("combine", "sketch").alias("sketch"))
        .select(
            "table_name",
            "rows",
            inline(top_k("estimate", "sketch", _MAX_REPORTED_ITEMS)),
        )
        .where(col("count") >= _MIN_REPORTED_SHARE * col("rows"))
        .withColumnsRenamed({"item": "customer_id", "count": "approx_rows"})
        .drop("rows")
    )


def _merge_bucket() -> Column:
    """Assign each partition to a bucket so that no single task has to merge all partial sketches."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
