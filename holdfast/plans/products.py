"""Reports on the products and credit cards that customers hold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from holdfast.bank import Bank
from holdfast.functions.bands import AGE_BANDS, BandScheme
from holdfast.functions.ratios import rounded_mean, rounded_ratio
from holdfast.operators.pairing import SubtotalSpec
from holdfast.sources.tables import Source

CARDHOLDER_SUBTOTALS = SubtotalSpec({"cards": "count(*)"}, "has_cr_card = 1")


def avg_products_of_cardholders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of products on accounts with a credit card, as a single row."""
    cardholders_df = Bank(spark, source).accounts.where(col("has_cr_card") == 1)
    avg_products = rounded_mean("num_of_products", 4)
    return cardholders_df.agg(avg_products.alias("avg_num_product_with_creditcard"))


def top_product_count_of_churned(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most common product count among churned customers, or the smallest if tied."""
    return (
        Bank(spark, source)
        .accounts.where(col("exited") == 1)
        .groupBy("num_of_products")
        .agg(count_distinct("customer_id").alias("num_customers"))
        .orderBy(desc("num_customers"), "num_of_products")
        .limit(1)
    )


def age_buckets_below_avg_cards(
    spark: SparkSession, source: Source, bands: BandScheme = AGE_BANDS
) -> DataFrame:
    """Return the age buckets whose credit card count is below the average across buckets."""
    bank = Bank(spark, source)
    buckets_df = (
        bank.customers_with(CARDHOLDER_SUBTOTALS)
        .groupBy(bands.label("age").alias("age_bucket"))
        .agg(
            F.sum("cards").alias("credit_card_count"),
            count_distinct("customer_id").alias("total_customers"),
        )
    )
    global_window = Window.partitionBy()
    return (
        buckets_df.withColumns(
            {
                "all_cards": F.sum("credit_card_count").over(global_window),
                "brackets": count("*").over(global_window),
            }
        )
        .where(col("credit_card_count") * col("brackets") < col("all_cards"))
        .select(
            *buckets_df.columns,
            rounded_ratio("all_cards", "brackets", 4).alias("avg_credit_card")
        )
    )
