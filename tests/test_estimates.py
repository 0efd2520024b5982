"""Verify that sketches stay within their error bounds on inputs too large to store exactly."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    date_format,
    explode,
    lit,
    sequence,
)

from holdfast.functions.bands import credit_segment
from holdfast.functions.dates import utc_month
from holdfast.plans import estimates
from holdfast.sources.tables import scan_table
from tests.support.compare import rows


@pytest.fixture(scope="module")
def tables(spark, medium_bank, awkward_bank) -> dict:
    """Replicate realistic rows with scaled IDs and balances, then add edge-case rows."""

    def scale_up_table(name: str):
        copy_index = col("copy")
        customer_id = col("customer_id")
        return (
            scan_table(spark, medium_bank, name)
            .withColumn("copy", explode(sequence(lit(0), lit(5))))
            .withColumn("customer_id", customer_id * (1 + copy_index))
            .withColumn(
                "balance", (col("balance") * (1 + copy_index)).cast("decimal(18,2)")
            )
            .drop("copy")
            .unionByName(scan_table(spark, awkward_bank, name))
            .repartition(5)
        )

    return {name: scale_up_table(name) for name in ("churn", "churn_updates")}


def test_approx_distinct_customer_counts_are_within_five_percent(spark, tables):
    month = date_format(utc_month("changed_at"), "yyyy-MM")
    exact_df = (
        tables["churn_updates"]
        .where("NOT is_delete AND customer_id IS NOT NULL")
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy("period", credit_segment())
        .agg(count_distinct("customer_id"))
    )
    actual, expected = (
        {(period, segment): count for period, segment, count in rows(df)}
        for df in (estimates.approx_customers_by_period(spark, tables), exact_df)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantiles_are_observed_balances_within_half_percent_rank_error(spark, tables):
    accounts_df = tables["churn"].where("balance IS NOT NULL AND exited IN (0, 1)")
    groups_df = accounts_df.groupBy(credit_segment(), "exited").agg(
        collect_list("balance")
    )
    actual = rows(estimates.approx_balance_quantiles(spark, tables).orderBy("pct"))
    assert len(actual) == groups_df.count() * len(estimates.BALANCE_PERCENTILES)
    for segment, exited, balances in rows(groups_df):
        quantiles = [row[2:] for row in actual if row[:2] == (segment, exited)]
        assert [row[2] for row in quantiles] == sorted(row[2] for row in quantiles)
        for pct, count, estimate in quantiles:
            assert count == len(balances) and estimate in balances
            assert (
                sum(value < estimate for value in balances)
                <= (pct / 100 + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in balances)
                >= (pct / 100 - 0.005) * count - 1
            )


def test_detects_all_heavy_hitters_and_excludes_infrequent_ids(spark, tables):
    heavy_hitters = rows(estimates.approx_overused_ids(spark, tables))
    for name, df in tables.items():
        counts = dict(rows(df.groupBy("customer_id").count().dropna()))
        total = sum(counts.values())
        actual = {
            key: estimate
            for table_name, key, estimate in heavy_hitters
            if table_name == name
        }
        required_ids = {key for key, count in counts.items() if count >= 0.01 * total}
        assert required_ids and required_ids <= actual.keys()
        for key, estimate in actual.items():
            assert counts[key] >= 0.005 * total
            assert estimate == pytest.approx(counts[key], abs=0.005 * total)


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_customers_by_period,
        estimates.approx_balance_quantiles,
        estimates.approx_overused_ids,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_bank, job):
    assert rows(job(spark, empty_bank)) == []
