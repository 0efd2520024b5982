"""Near-term churn prediction from account behaviour.

Training features are a point-in-time snapshot of the customers who were open one prediction
horizon before the cutoff. The label is whether they churned between that snapshot and the cutoff,
so no data from the cutoff onwards leaks into the model.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from holdfast.bank import Bank
from holdfast.concurrency import run_concurrently
from holdfast.functions.dates import SECONDS_PER_DAY, add_days
from holdfast.models.risk import fold_quality
from holdfast.models.scorecards import KNOTS, impute_features, ramps
from holdfast.operators.changefeed import UPDATE_ORDER_COLUMNS
from holdfast.operators.logistic import fit_cross_validated
from holdfast.operators.matrices import map_batches
from holdfast.operators.pairing import aggregate_per_customer, single_value_or_null
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source

_ACCOUNT_FEATURES = (
    "credit_score",
    "tenure",
    "balance",
    "num_of_products",
    "is_active_member",
)

# Knots of each feature's linear spline, as in the scorecards.
_KNOTS = {
    **{name: KNOTS[name] for name in ("age", *_ACCOUNT_FEATURES[:-1])},
    "is_active_member": (0, 1),
    "updates_a_year": (0, 1, 3, 6, 12, 25, 60, 200),
    "days_since_update": (0, 15, 60, 180),
    "share_of_peak_balance": (0, 0.5, 0.9, 1),
    "credit_score_drop": (0, 20, 100),
    "products_given_up": (0, 1),
    "earlier_exits": (0, 1),
}
_L2_PENALTY = 1.0


def predict_exits_ahead(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2024-10-01T00:00:00Z",
    days_ahead: int = 90,
) -> DataFrame:
    """Predict the risk of churn within ``days_ahead`` for each customer open at the cutoff.

    Publishes ``scores``, including the actual ``is_leaver`` label, and their ``quality`` metrics.
    Returns ``scores``. If the training set is empty, every risk defaults to 0.5.
    """
    bank = Bank(spark, source)
    cutoff_ts = lit(cutoff).cast("timestamp")
    updates_df = (
        bank.raw("churn_updates").drop("sent_at").where(isnotnull("customer_id"))
    )
    build_snapshot = partial(
        _get_open_customers_as_of, bank, materialize(updates_df.distinct()), days_ahead
    )
    train_df, scoring_df = run_concurrently(
        spark,
        partial(build_snapshot, add_days(cutoff_ts, -days_ahead)),
        partial(build_snapshot, cutoff_ts),
    )
    features = impute_features(_KNOTS)
    expand_basis = partial(ramps, knots=_KNOTS)
    no_folds_or_groups = {"fold": lit(-1), "folds": 1, "group": lit(0), "groups": 1}
    (model,) = fit_cross_validated(
        train_df,
        "is_leaver",
        features,
        expand_basis,
        penalty=_L2_PENALTY,
        **no_folds_or_groups,
    )

    def predict_risk(batch: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-expand_basis(batch) @ model[:-1] - model[-1]))

    risk = lit(0.5) if model is None else map_batches(features, predict_risk)
    scores_df = scoring_df.select(
        "customer_id", "earlier_updates", "is_leaver", risk.alias("risk")
    )
    with Store(spark, output).publish() as version:
        scores_df = version.write("scores", scores_df)
        labeled_df = scores_df.withColumns(
            {"fold": lit(0), "exited": col("is_leaver").cast("int")}
        )
        version.write("quality", fold_quality(labeled_df).drop("fold"))
    return scores_df


def _get_open_customers_as_of(
    bank: Bank, updates: DataFrame, days_ahead: int, moment: Column
) -> DataFrame:
    """Return customers open just before ``moment``, with as-of features and the churn label."""
    changed_at = col("changed_at")
    is_exit = ~col("is_delete") & (col("exited") == 1)
    initial_state_df = aggregate_per_customer(
        bank.accounts,
        is_delete=lit(False),
        exited=F.max(when(col("exited") == 1, 1)),
        **{name: single_value_or_null(name) for name in _ACCOUNT_FEATURES},
    )
    prior_updates_df = updates.where(changed_at < moment)
    customers_df = aggregate_per_customer(
        prior_updates_df.unionByName(initial_state_df, allowMissingColumns=True),
        last=F.max(
            struct(*UPDATE_ORDER_COLUMNS, "is_delete", "exited", *_ACCOUNT_FEATURES)
        ),
        earlier_updates=count("update_id"),
        earlier_exits=count_if(is_exit),
        **{
            f"peak_{name}": F.max(name)
            for name in ("balance", "credit_score", "num_of_products")
        },
    ).select("*", "last.*")
    in_horizon = (changed_at >= moment) & (changed_at < add_days(moment, days_ahead))
    churned_df = aggregate_per_customer(
        updates.where(is_exit & in_horizon), is_leaver=lit(True)
    )

    def days_since(timestamp: Column) -> Column:
        return (unix_seconds(moment) - unix_seconds(timestamp)) / SECONDS_PER_DAY

    def drop_from_peak(name: str) -> Column:
        return zeroifnull(try_subtract(f"peak_{name}", name))

    feed_days = greatest(
        days_since(prior_updates_df.agg(F.min(changed_at)).scalar()), lit(1)
    )
    share_of_peak = when(col("peak_balance") > 0, col("balance") / col("peak_balance"))
    derived_cols = {
        "is_leaver": isnotnull("is_leaver"),
        "updates_a_year": 365 * col("earlier_updates") / feed_days,
        "days_since_update": coalesce(days_since(changed_at), feed_days),
        "share_of_peak_balance": coalesce(share_of_peak, lit(1.0)),
        "credit_score_drop": drop_from_peak("credit_score"),
        "products_given_up": drop_from_peak("num_of_products"),
    }
    return materialize(
        customers_df.where(~col("is_delete") & ~col("exited").eqNullSafe(1))
        .join(
            aggregate_per_customer(bank.customers, age=single_value_or_null("age")),
            "customer_id",
            "left",
        )
        .join(churned_df, "customer_id", "left")
        .withColumns(derived_cols)
        .select("customer_id", "earlier_updates", "is_leaver", *_KNOTS)
    )
