"""Scalability tests for query plans, broadcast size checks and hot key handling."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from holdfast.bank import JoinedTables
from holdfast.concurrency import map_concurrently
from holdfast.models import anomalies
from holdfast.operators.joins import broadcast_if_small, join_skewed_to_summary
from holdfast.operators.pairing import (
    aggregate_per_customer,
    find_duplicate_ids,
    deduplicate_dropping_conflicts,
)
from holdfast.operators.skew import HOT_KEY_ROWS_SETTING, plan_salt_grids
from holdfast.operators.timelines import Timelines
from holdfast.plans import (
    activity,
    balances,
    churn_rates,
    cleaning,
    correlations,
    dashboards,
    factors,
    products,
    salaries,
    segments,
    study,
)
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.scratch import materialize, create_small_dataframe
from holdfast.sources.tables import scan_table
from tests.support.compare import assert_matches_sql, rows
from tests.support.tables import account, add_file, customer

HOT_KEY_ROWS = 100_000

# These settings make the planner treat the test tables as skewed and too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def one_hot_id(spark, empty_bank) -> dict[str, DataFrame]:
    """Return tables where all customers and accounts share one ID, joining to ten billion rows."""

    def generate_table(name: str, *exprs: str) -> DataFrame:
        columns = (
            f"{expr} AS {column}" for expr, column in zip(exprs, SCHEMAS[name].names)
        )
        return (
            spark.range(HOT_KEY_ROWS, numPartitions=8)
            .selectExpr(*columns)
            .to(SCHEMAS[name])
        )

    return {name: scan_table(spark, empty_bank, name) for name in SCHEMAS} | {
        "customerinfo": generate_table(
            "customerinfo",
            "id div 1000000",
            "'Pool'",
            "20 + id % 50",
            "1",
            "id",
            "1",
            "'5/3/2019'",
        ),
        "churn": generate_table(
            "churn",
            "id div 1000000",
            "500 + id % 350",
            "6",
            "id",
            "1",
            "1",
            "1",
            "id % 2",
        ),
    }


@pytest.mark.parametrize("job", study.REPORTS + study.RAW_AUDITS + study.CLEANED_AUDITS)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, small_bank, job):
    plan = get_query_plan(job(spark, small_bank))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_predicate_pushdown_and_column_pruning(spark, small_bank):
    plan = get_query_plan(activity.active_long_tenure_by_region(spark, small_bank))
    assert "GreaterThan(tenure,5)" in plan
    assert "ReadSchema: struct<customer_id:bigint,geography_id:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        balances.balance_by_region,
        churn_rates.region_churn_rank,
        correlations.corr_salary_balance_all,
    ],
)
def test_each_table_is_shuffled_by_id_only_once(spark, small_bank, configure, job):
    configure(LARGE_SCALE_SETTINGS)
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", get_query_plan(job(spark, small_bank), "simple")
    )
    assert sum("customer_id" in shuffle for shuffle in shuffles) == 2


def test_reports_read_shared_join_instead_of_source_tables(spark, small_bank):
    tables = {name: scan_table(spark, small_bank, name) for name in SCHEMAS}
    joined = JoinedTables(
        tables, [segments.segment_subtotals(), activity.long_tenure_subtotals()]
    )
    for job in (
        segments.segments_by_balance_and_age,
        activity.active_long_tenure_by_region,
    ):
        assert not any(
            "churn.parquet" in file for file in job(spark, joined).inputFiles()
        )
    fallback_df = activity.active_long_tenure_by_region(spark, joined, tenure_over=2)
    assert rows(fallback_df) == rows(
        activity.active_long_tenure_by_region(spark, tables, 2)
    )


def test_correlations_are_unchanged_by_extra_grouping_columns_in_shared_join(
    spark, awkward_bank
):
    tables = {
        name: scan_table(spark, awkward_bank, name)
        for name in ("customerinfo", "churn")
    }
    subtotals_by_job = correlations.SALARY_REPORT_SUBTOTALS
    joined = JoinedTables(
        tables, [segments.segment_subtotals(), *subtotals_by_job.values()]
    )
    for job in subtotals_by_job:
        report_df = job(spark, joined)
        assert not any(awkward_bank in file for file in report_df.inputFiles())
        assert_matches_sql(report_df, job, awkward_bank)


def test_deduplication_compares_full_rows_only_for_duplicate_ids(spark, small_bank):
    customers_df = scan_table(spark, small_bank, "customerinfo")
    duplicate_ids_plan = get_query_plan(find_duplicate_ids(customers_df))
    assert (
        "ReadSchema: struct<customer_id:bigint>" in duplicate_ids_plan
        and "Sort" not in duplicate_ids_plan
    )
    _, _, child_plan = get_query_plan(
        deduplicate_dropping_conflicts(customers_df), "simple"
    ).rpartition("SortAggregate")
    assert re.findall(r"Join .*(Inner|Outer)", child_plan) == ["Inner"]


def test_cleaning_and_its_counts_read_each_raw_row_once(spark, small_bank):
    tables = {
        name: scan_table(spark, small_bank, name) for name in cleaning.BANK_TABLES
    }
    large_tables = ("customerinfo", "churn")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = {
        name: tables[name].mapInArrow(count_rows, tables[name].schema)
        for name in large_tables
    }
    cleaning.clean_bank_tables(spark, tables | instrumented).collect()
    assert rows_read.value == sum(tables[name].count() for name in large_tables)


def test_peer_group_statistics_avoid_unpartitioned_windows(
    spark, small_bank, monkeypatch
):
    plans = []

    def capture_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(anomalies, "materialize", capture_plan)
    anomalies.score_unusual_accounts(spark, small_bank)
    first_partition_keys = re.findall(r"windowspecdefinition\((\w+)", "".join(plans))
    assert set(first_partition_keys) == {anomalies.PEER_GROUP_COLUMNS[0]}


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, small_bank, configure, monkeypatch
):
    configure(LARGE_SCALE_SETTINGS)
    assert "Broadcast" in get_query_plan(
        churn_rates.credit_score_by_exit_status(spark, small_bank)
    )
    monkeypatch.setattr("holdfast.operators.joins.MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        churn_rates.credit_score_by_exit_status(spark, small_bank)
    )


def test_table_of_unknown_size_gets_no_broadcast_hint(spark):
    df = spark.range(10**12)
    assert broadcast_if_small(df) is df


def test_reports_aggregate_ten_billion_pairs_without_join_explosion(spark, one_hot_id):
    pair_count = HOT_KEY_ROWS**2
    expected = {
        activity.active_long_tenure_by_region: (
            "total_active_customer",
            pair_count // 2,
        ),
        balances.balance_by_region: ("average_balance", (HOT_KEY_ROWS - 1) / 2),
        balances.balance_outliers: ("count(*)", 0),
        balances.balance_percentiles_by_region: ("p50", (HOT_KEY_ROWS - 1) / 2),
        churn_rates.churn_rate_by_gender_latest_year: ("churn_rate", 50),
        churn_rates.churned_tenure_by_age_bracket: ("sum(total_churn_customer)", 3),
        churn_rates.region_churn_rank: ("avg_balance", HOT_KEY_ROWS / 2),
        correlations.correlation_matrix: ("max(pair_count)", pair_count),
        dashboards.churn_dashboard_cube: ("max(customers)", 1),
        factors.card_effect_within_segments: ("accounts", pair_count),
        factors.churn_factor_lift: ("max(churned)", pair_count // 2),
        products.age_buckets_below_avg_cards: (
            "credit_card_count",
            pair_count * 11 // 50,
        ),
        salaries.churn_by_salary_decile: ("max(accounts)", pair_count // 10),
        salaries.salary_by_gender_and_activity: (
            "avg_salary_active_inactive",
            "50000 , 50000",
        ),
        segments.segments_by_balance_and_age: ("max(number_of_customers)", 1),
        segments.segments_corrected: ("max(number_of_customers)", 1),
    }

    def compute_metric(job) -> tuple:
        expression, _ = expected[job]
        ((value,),) = rows(job(spark, one_hot_id).selectExpr(expression))
        return expression, value

    assert map_concurrently(spark, compute_metric, expected) == expected


def test_skew_join_applies_between_two_aggregations_on_the_join_key(
    one_hot_id, configure
):
    configure(LARGE_SCALE_SETTINGS)
    accounts_df = one_hot_id["churn"]
    joined_df = join_skewed_to_summary(
        accounts_df,
        aggregate_per_customer(accounts_df, top=F.max("balance")),
        ["customer_id"],
    )
    max_diff_df = aggregate_per_customer(
        joined_df, most=F.max(col("top") - col("balance"))
    )
    assert max_diff_df.collect() == [(0, HOT_KEY_ROWS - 1)]
    assert "skew=true" in get_query_plan(max_diff_df, "simple")


@pytest.mark.parametrize("copied", ["customerinfo", "churn"])
@pytest.mark.parametrize(
    "job", [segments.label_customer_segments, balances.rank_accounts_by_balance]
)
def test_duplicate_rows_are_distributed_across_partitions(
    spark, bank, configure, job, copied
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    tables = {"customerinfo": [customer(1)], "churn": [account(1)]}
    data_dir = bank(**tables)
    for _ in range(24):
        add_file(data_dir, copied, tables[copied] * 100)
    partition_sizes = rows(
        job(spark, data_dir).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_sizes) == 2_401
    assert max(partition_sizes) < (800,)


def rows_per_task(df: DataFrame) -> list[int]:
    return [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]


@pytest.mark.parametrize("copied", ["customerinfo", "churn"])
@pytest.mark.parametrize(
    "job", [segments.label_customer_segments, balances.rank_accounts_by_balance]
)
def test_duplicates_in_one_file_stay_distributed_with_aqe(
    spark, bank, configure, job, copied
):
    configure({"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "50000"})
    tables = {"customerinfo": [customer(1)], "churn": [account(1)]}
    tables[copied] *= HOT_KEY_ROWS
    partition_sizes = rows_per_task(job(spark, bank(**tables)))
    assert sum(partition_sizes) == HOT_KEY_ROWS
    assert max(partition_sizes) < HOT_KEY_ROWS / 6


def test_key_with_few_rows_but_high_join_fan_out_is_distributed(spark, bank, configure):
    configure({"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "50000"})
    data_dir = bank(customerinfo=[customer(1)] * 4_000, churn=[account(1)] * 4_000)
    partition_sizes = rows_per_task(segments.label_customer_segments(spark, data_dir))
    assert sum(partition_sizes) == 4_000**2
    assert max(partition_sizes) < 4_000**2 / 6


def test_salt_grids_scale_with_key_row_counts_on_each_side(spark):
    def make_df(**row_counts: int) -> DataFrame:
        keys = [(key,) for key, count in row_counts.items() for _ in range(count)]
        return create_small_dataframe(spark, keys, "key string")

    left_df = make_df(tall=1_600, square=40, wide=1, rare=2)
    right_df = make_df(square=40, wide=3_200, rare=2)
    grids = sorted(plan_salt_grids(left_df, right_df, "key"))
    assert grids == [("square", 4, 4), ("tall", 16, 1), ("wide", 1, 32)]


def test_hot_key_timeline_is_partitioned_evenly_with_identical_timestamps(spark):
    events_df = spark.range(8_000).selectExpr(
        "7L AS customer_id", "timestamp'2024-01-01' AS changed_at", "id AS update_id"
    )
    timelines = Timelines.of(events_df)
    partition_sizes = rows(
        timelines.busy.groupBy(spark_partition_id()).count(), "count"
    )
    assert timelines.ordinary.isEmpty()
    assert len(partition_sizes) == 8 and max(partition_sizes) < (1_500,)
