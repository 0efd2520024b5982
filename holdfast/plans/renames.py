"""Backward compatibility for reports that read a stored table with a renamed column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from holdfast.bank import Bank
from holdfast.concurrency import map_concurrently
from holdfast.plans import audits, churn_rates, products
from holdfast.plans.cleaning import write_renamed_accounts
from holdfast.sources.store import Store
from holdfast.sources.tables import Source, with_renamed_columns

CARD_COLUMN_NAMES = {"has_creditcard": "has_cr_card"}

# Maps each job that uses the credit card column to the output column summed as its control total.
CARD_OUTPUTS = {
    audits.audit_nulls_churn: "has_cr_card",
    products.avg_products_of_cardholders: "avg_num_product_with_creditcard",
    churn_rates.churn_by_card_ownership: "churn_rate",
    products.age_buckets_below_avg_cards: "credit_card_count",
}


def report_after_card_rename(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    column_names: Mapping = CARD_COLUMN_NAMES,
) -> DataFrame:
    """Publish ``churn_renamed`` and the audit and three reports that read its card column.

    ``column_names`` maps the stored column names to the expected ones. Returns the row count and
    a control total for each of the four outputs.
    """
    bank = Bank(spark, source)
    with Store(spark, output).publish() as version:
        write_renamed_accounts(bank.raw("churn"), version)
        stored_tables = {
            name: bank.raw(name) for name in ("customerinfo", "creditcard")
        }
        stored_tables["churn"] = version.read("churn_renamed")
        tables = with_renamed_columns(spark, stored_tables, churn=column_names)
        outputs = map_concurrently(
            spark,
            lambda job: version.write(job.__name__, job(spark, tables)),
            CARD_OUTPUTS,
        )
    control_totals = (
        df.select(
            lit(job.__name__).alias("output_name"),
            count("*").alias("row_count"),
            F.sum(CARD_OUTPUTS[job]).cast("double").alias("control_total"),
        )
        for job, df in outputs.items()
    )
    return reduce(DataFrame.union, control_totals)
