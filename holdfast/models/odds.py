"""Churn odds ratios per feature, estimated by logistic regression."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.bank import Bank
from holdfast.models.features import (
    PREDICTORS,
    measure_scales,
    model_customers,
    standardized,
)
from holdfast.operators.logistic import fit_logistic
from holdfast.sources.scratch import materialize, create_small_dataframe
from holdfast.sources.tables import Source


def fit_churn_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each feature's churn odds ratio per standard deviation, holding the others fixed.

    The ``intercept`` row gives the odds for an average customer. The ratio is null for a constant
    feature, and all ratios are null if features are collinear or perfectly separate the classes.
    """
    customers_df = materialize(
        model_customers(Bank(spark, source))
        .where(col("exited").isin(0, 1))
        .select("exited", *(col(name).cast("double") for name in PREDICTORS))
        .dropna()
    )
    customer_count, scales = measure_scales(customers_df, PREDICTORS)
    non_constant_cols = [name for name in PREDICTORS if scales[name].deviation]
    coefficients = fit_logistic(
        standardized(customers_df, scales), "exited", non_constant_cols
    )
    odds_ratios = (
        {}
        if coefficients is None
        else dict(zip([*non_constant_cols, "intercept"], map(math.exp, coefficients)))
    )
    return create_small_dataframe(
        spark,
        [
            (term, odds_ratios.get(term), customer_count)
            for term in ("intercept", *PREDICTORS)
        ],
        "term string, odds_ratio double, customers bigint",
    )
