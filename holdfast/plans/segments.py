"""Jobs that segment customers by balance, age and credit score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, count_if

from holdfast.bank import Bank
from holdfast.functions.bands import (
    CORRECTED_RULES,
    CREDIT_SCORE_BANDS,
    LEGACY_RULES,
    SegmentRules,
    age_bracket,
    credit_segment,
)
from holdfast.functions.ratios import percent
from holdfast.operators.pairing import SubtotalSpec, join_customer_accounts
from holdfast.sources.tables import Source


def segment_subtotals(rules: SegmentRules = LEGACY_RULES) -> SubtotalSpec:
    """Return the subtotal spec for each customer's distinct account labels."""
    return SubtotalSpec({}, labels=rules.account_labels())


def segments_by_balance_and_age(
    spark: SparkSession, source: Source, rules: SegmentRules = LEGACY_RULES
) -> DataFrame:
    """Count customers per balance range and life stage, using the legacy rules by default.

    Those rules have known flaws, documented at ``BALANCE_BANDS`` and ``LEGACY_RULES``. Use this
    report to compare with historical figures, and ``segments_corrected`` for new work.
    """
    return (
        Bank(spark, source)
        .customers_with(segment_subtotals(rules))
        .groupBy("balance_range", rules.stage().alias("age_bucket"))
        .agg(count_distinct("customer_id").alias("number_of_customers"))
        .orderBy(rules.balance.sort_key("balance_range"), "age_bucket")
    )


def segments_corrected(
    spark: SparkSession, source: Source, rules: SegmentRules = CORRECTED_RULES
) -> DataFrame:
    """Return customer counts and churn per balance range and life stage.

    The default rules use gapless balance bands and derive the life stage from age.
    """
    subtotal_spec = SubtotalSpec(
        {"has_left": "bool_or(exited = 1)"}, labels=rules.account_labels()
    )
    return (
        Bank(spark, source)
        .customers_with(subtotal_spec)
        .groupBy("customer_id", "balance_range", rules.stage().alias("age_bucket"))
        .agg(bool_or("has_left").alias("has_left"))
        .groupBy("balance_range", "age_bucket")
        .agg(
            count("*").alias("number_of_customers"),
            count_if("has_left").alias("churned_customers"),
        )
        .withColumn(
            "churn_rate", percent("churned_customers", "number_of_customers", 2)
        )
        .orderBy(
            rules.balance.sort_key("balance_range"),
            rules.life_stage.sort_key("age_bucket"),
        )
    )


def label_customer_segments(
    spark: SparkSession, source: Source, rules: SegmentRules = LEGACY_RULES
) -> DataFrame:
    """Label each customer account with the four segments used by the legacy reports."""
    bank = Bank(spark, source)
    accounts_df = bank.accounts.select("*", *rules.account_labels())
    return join_customer_accounts(bank.customers, accounts_df).select(
        "customer_id",
        credit_segment(),
        CREDIT_SCORE_BANDS.position("credit_score").alias("credit_position"),
        age_bracket(),
        "balance_range",
        rules.stage().alias("life_stage"),
    )


def segment_rule_impact(
    spark: SparkSession,
    source: Source,
    old: SegmentRules = LEGACY_RULES,
    new: SegmentRules = CORRECTED_RULES,
) -> DataFrame:
    """Summarize the accounts, customers and balances a rule change would move between segments.

    Returns one row per observed pair of old and new segments, including unchanged ones.
    """
    subtotal_spec = SubtotalSpec(
        {
            "accounts": "count(*)",
            "has_left": "bool_or(exited = 1)",
            "total": "sum(balance)",
        },
        labels=old.account_labels("old_") + new.account_labels("new_"),
    )
    transition_cols = [
        "old_balance_range",
        "old_life_stage",
        "new_balance_range",
        "new_life_stage",
    ]
    return (
        Bank(spark, source)
        .customers_with(subtotal_spec)
        .withColumns(
            {"old_life_stage": old.stage("old_"), "new_life_stage": new.stage("new_")}
        )
        .groupBy("customer_id", *transition_cols)
        .agg(
            F.sum("accounts").alias("accounts"),
            bool_or("has_left").alias("has_left"),
            F.sum("total").alias("total"),
        )
        .groupBy(*transition_cols)
        .agg(
            F.sum("accounts").alias("accounts"),
            count("*").alias("customers"),
            count_if("has_left").alias("churned_customers"),
            F.sum("total").alias("total_balance"),
        )
    )
