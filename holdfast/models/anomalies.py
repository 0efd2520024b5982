"""Anomaly detection for account balances, relative to peer groups of similar customers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    percentile_approx,
    sqrt,
)

from holdfast.bank import Bank
from holdfast.functions.bands import age_bracket
from holdfast.operators.joins import broadcast_if_small, null_safe_join
from holdfast.operators.pairing import (
    aggregate_per_customer,
    single_value_or_null,
    join_subtotals,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source

# Columns that define a peer group, ordered from most to least predictive of balance.
PEER_GROUP_COLUMNS = ("salary_band", "geography_id", "num_of_products", "age_bracket")

# Number of accounts at which a peer group's own statistics weigh as much as its parent group's.
PEER_PRIOR_WEIGHT = 200

# Balances are clipped to these quantiles during fitting so that outliers cannot mask each other.
CLIP_QUANTILES = (0.005, 0.995)

ANOMALY_SCORE_THRESHOLD = 4.0


def score_unusual_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Score each balance by its absolute z-score within its peer group.

    Peers share a salary band, age bracket, region and product count. ``is_unusual`` flags accounts
    for review, and ``expected_balance`` is the smoothed peer mean. Returns one row per account row
    with a non-null balance. An attribute that conflicts across a customer's rows is set to null.
    """
    bank = Bank(spark, source)
    attribute_cols = ("geography_id", "age", "estimated_salary")
    customers = aggregate_per_customer(
        bank.customers, **{name: single_value_or_null(name) for name in attribute_cols}
    )
    output_cols = (
        "customer_id",
        *attribute_cols,
        "num_of_products",
        "balance",
        "exited",
    )
    # Each salary band spans a factor of about 1.4. Null and zero salaries share a separate band.
    salary_band = floor(2 * log2("estimated_salary")).alias("salary_band")
    accounts = materialize(
        join_subtotals(bank.accounts, customers, "left")
        .where(isnotnull("balance"))
        .select(*output_cols, salary_band, age_bracket())
    )
    peer_stats = materialize(_compute_peer_stats(accounts))
    score = F.abs(col("balance") - col("expected_balance")) / col("usual_deviation")
    return null_safe_join(
        accounts, broadcast_if_small(peer_stats), PEER_GROUP_COLUMNS
    ).select(
        *output_cols,
        "peers",
        "expected_balance",
        score.alias("score"),
        (score > ANOMALY_SCORE_THRESHOLD).alias("is_unusual"),
    )


def _compute_peer_stats(accounts: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of balances in each peer group.

    Uses hierarchical shrinkage: grouping columns are added one at a time, and each group's
    estimates are shrunk towards its parent's. A customer with few peers is therefore effectively
    compared with a broader group. The window functions run over one row per peer group, so their
    input does not grow with the number of accounts.
    """
    balance = col("balance").cast("double")
    clip_bounds = accounts.agg(percentile_approx(balance, CLIP_QUANTILES)).scalar()
    clipped = col("clipped")
    group_totals = materialize(
        accounts.withColumn(
            "clipped", least(greatest(balance, clip_bounds[0]), clip_bounds[1])
        )
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            count("*").alias("peers"),
            F.sum(clipped).alias("total"),
            F.sum(clipped * clipped).alias("squares"),
        )
    )

    def shrunk_mean(sum_col: str) -> Column:
        mean = group_totals.agg(F.sum(sum_col) / F.sum("peers")).scalar()
        for depth in range(1, len(PEER_GROUP_COLUMNS) + 1):
            window = Window.partitionBy(*PEER_GROUP_COLUMNS[:depth])
            group_size = F.sum("peers").over(window)
            mean = (F.sum(sum_col).over(window) + PEER_PRIOR_WEIGHT * mean) / (
                group_size + PEER_PRIOR_WEIGHT
            )
        return mean

    moments = group_totals.select(
        *PEER_GROUP_COLUMNS,
        "peers",
        shrunk_mean("total").alias("expected_balance"),
        shrunk_mean("squares").alias("expected_square"),
    )
    # Floor the standard deviation at one currency unit to keep scores finite for identical balances.
    variance = greatest(col("expected_square") - F.pow("expected_balance", 2), lit(1.0))
    return moments.withColumn("usual_deviation", sqrt(variance)).drop("expected_square")
