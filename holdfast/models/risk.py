"""Out-of-fold churn risk scores: no customer is scored by a model trained on their own label."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    try_divide,
)

from holdfast.bank import Bank
from holdfast.models.features import model_customers
from holdfast.models.scorecards import Scorecards
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source

_SCORE_COLUMNS = ("customer_id", "fold", "exited", "risk")
_RISK_STEPS = 10_000


def score_churn_risk(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score every customer with a model trained on the other four folds.

    Publishes ``models``, ``scores`` and ``fold_quality``, and returns ``scores``. The risk is
    null only if the other folds contain no labeled customers.
    """
    customers_df = materialize(_load_customers(spark, source))
    scorecards = Scorecards.train(customers_df)
    with Store(spark, output).publish() as version:
        written = version.write_all(
            models=scorecards.to_table(spark),
            scores=scorecards.score(customers_df).select(*_SCORE_COLUMNS),
        )
        version.write("fold_quality", fold_quality(written["scores"]))
    return written["scores"]


def score_with_stored_models(
    spark: SparkSession, source: Source, models: str
) -> DataFrame:
    """Score customers with the models that ``score_churn_risk`` published at ``models``."""
    scorecards = Scorecards.from_table(Store(spark, models).read("models"))
    return scorecards.score(_load_customers(spark, source)).select(*_SCORE_COLUMNS)


def balance_at_risk_by_region(
    spark: SparkSession, source: Source, models: str | None = None
) -> DataFrame:
    """Estimate the number of customers and the deposits at risk of churn in each region.

    Each retained customer is weighted by their risk, and negative balances count as zero. The
    models are retrained unless ``models`` points to an output of ``score_churn_risk``.
    """
    customers_df = _load_customers(spark, source)
    if models:
        scorecards = Scorecards.from_table(Store(spark, models).read("models"))
    else:
        customers_df = materialize(customers_df)
        scorecards = Scorecards.train(customers_df)
    deposit = greatest("balance", lit(0))
    return (
        scorecards.score(customers_df.where(col("exited") == 0))
        .groupBy("geography_id")
        .agg(
            count("*").alias("customers"),
            F.sum("risk").alias("customers_at_risk"),
            F.sum(deposit).cast("double").alias("deposits"),
            F.round(F.sum(deposit * col("risk")), 2).alias("deposits_at_risk"),
        )
    )


def fold_quality(scores_df: DataFrame) -> DataFrame:
    """Compute calibration and ranking metrics for the held-out scores of each fold.

    ROC AUC is computed on risks binned to four decimal places, to avoid sorting individual scores.
    """
    risk_bins_df = (
        scores_df.where(col("exited").isin(0, 1) & isnotnull("risk"))
        .groupBy("fold", floor(col("risk") * _RISK_STEPS).alias("step"))
        .agg(
            F.sum("exited").alias("leavers"),
            F.sum(1 - col("exited")).alias("stayers"),
            F.sum("risk").alias("risk"),
            F.sum(F.pow(col("risk") - col("exited"), 2)).alias("error"),
        )
    )
    cumulative_retained = F.sum("stayers").over(
        Window.partitionBy("fold").orderBy("step")
    )
    customer_count = F.sum("leavers") + F.sum("stayers")
    mean_outranked = try_divide(
        F.sum(col("leavers") * col("outranked")), F.sum("leavers")
    )
    return (
        risk_bins_df.withColumn("outranked", cumulative_retained - col("stayers") / 2)
        .groupBy("fold")
        .agg(
            customer_count.alias("customers"),
            (F.sum("leavers") / customer_count).alias("exited_share"),
            (F.sum("risk") / customer_count).alias("mean_risk"),
            (F.sum("error") / customer_count).alias("brier_score"),
            try_divide(mean_outranked, F.sum("stayers")).alias("roc_auc"),
        )
    )


def _load_customers(spark: SparkSession, source: Source) -> DataFrame:
    return model_customers(Bank(spark, source)).drop(
        "surname", "bank_doj", "is_active_member"
    )
