"""Rows per task stay bounded regardless of the session's shuffle partition count."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from holdfast.operators.timelines import NearestValue, Timelines
from holdfast.plans import journeys, merges, movements
from holdfast.session import configured
from tests.support.compare import rows
from tests.support.tables import account, account_update, customer, customer_update, day

NUM_CUSTOMERS = 1_200


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    with configured(spark, {"spark.holdfast.taskRows": "100"}):
        yield


@pytest.fixture
def crowded_bank(bank) -> str:
    ids = range(NUM_CUSTOMERS)
    return bank(
        customerinfo=[customer(n) for n in ids],
        churn=[account(n) for n in ids],
        churn_updates=[
            account_update(2 * n + k, n, day(k)) for n in ids for k in (0, 1)
        ],
        customerinfo_updates=[customer_update(n, 2 * n, day(1), age=40) for n in ids],
    )


@pytest.fixture
def timeline_of(spark, crowded_bank, monkeypatch) -> Callable[..., DataFrame]:
    """Return a function that runs a job and captures the events its window functions output."""
    captured_dfs = []
    original_events = Timelines.events

    def capture_events(timelines: Timelines) -> DataFrame:
        captured_dfs.append(original_events(timelines))
        return captured_dfs[-1]

    def run_job(job: Callable[..., DataFrame]) -> DataFrame:
        job(spark, crowded_bank)
        return captured_dfs.pop()

    monkeypatch.setattr(Timelines, "events", capture_events)
    return run_job


def max_task_share(df: DataFrame) -> float:
    counts = [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(counts) / sum(counts)


def test_drawdowns_bound_task_size(timeline_of):
    assert max_task_share(timeline_of(journeys.balance_drawdowns)) < 0.1


def test_hot_key_partitions_are_not_coalesced(spark):
    events_df = spark.range(4_000).selectExpr(
        "7L AS customer_id", "timestamp_seconds(id) AS changed_at", "id AS update_id"
    )
    lagged_df = (
        Timelines.of(events_df)
        .look(previous=NearestValue("update_id", "before"))
        .events()
    )
    consecutive_df = lagged_df.where("previous = update_id - 1")
    assert consecutive_df.count() == 3_999
    assert max_task_share(consecutive_df) < 0.2


def test_region_lookup_bounds_task_size(timeline_of):
    assert max_task_share(timeline_of(journeys.updates_by_region_as_of)) < 0.1


def test_product_changes_bound_task_size(timeline_of):
    assert max_task_share(timeline_of(journeys.exits_after_product_change)) < 0.1


def test_merge_bounds_task_size(spark, crowded_bank, output):
    merged_df = merges.merge_customerinfo_updates(spark, crowded_bank, output)
    assert dict(rows(merged_df.groupBy("age").count())) == {
        35: NUM_CUSTOMERS // 2,
        40: NUM_CUSTOMERS,
    }
    assert max(rows(merged_df.groupBy(input_file_name()).count(), "count")) < (150,)


def test_replicated_hot_key_updates_do_not_duplicate_rows(spark, bank):
    data_dir = bank(
        customerinfo=[customer(1)] * 50 + [customer(None)] * 50 + [customer(2)] * 50,
        customerinfo_updates=[
            customer_update(1, 1, day(1), age=41),
            customer_update(2, 2, day(1), is_delete=True),
            customer_update(3, 2, day(2), age=42),
            customer_update(4, 3, day(1), age=43),
        ],
    )
    counts_df = (
        merges.merge_customerinfo_updates(spark, data_dir)
        .groupBy("customer_id", "age")
        .count()
    )
    assert set(rows(counts_df)) == {(1, 41, 50), (None, 35, 50), (2, 42, 1), (3, 43, 1)}


def test_winback_bounds_task_size(timeline_of):
    assert max_task_share(timeline_of(journeys.winback_by_exit_month)) < 0.1


def test_average_deposits_bound_task_size(timeline_of):
    assert max_task_share(timeline_of(movements.average_deposits_by_month)) < 0.1


@pytest.fixture
def pooled_run(spark, bank, monkeypatch) -> Callable[..., tuple[DataFrame, int]]:
    """Return a function that runs a job on a single pooled account (a hot key).

    The function returns the job's result and the maximum number of events prepared by one task.
    The account is updated once a minute, cycling through one product, two products and exited.
    """
    states = [{}, {"num_of_products": 2}, {"num_of_products": 2, "exited": 1}]
    updates = [
        account_update(n, 7, day(0, minutes=n), **states[n % 3]) for n in range(2_400)
    ]
    data_dir = bank(
        customerinfo=[customer(7)],
        churn=[account(7)],
        churn_updates=updates + updates[:100],
        customerinfo_updates=[customer_update(1, 7, day(1), geography_id=2)],
    )
    captured_dfs = []
    original_of = Timelines.of
    original_events = Timelines.events

    def build_with_partition_id(
        *args, prepare: Callable[[DataFrame], DataFrame]
    ) -> Timelines:
        partition_id = spark_partition_id()
        return original_of(
            *args, prepare=lambda df: prepare(df).withColumn("task", partition_id)
        )

    def capture_events(timelines: Timelines) -> DataFrame:
        captured_dfs.append(original_events(timelines))
        return captured_dfs[-1]

    def run_job(job: Callable[..., DataFrame]) -> tuple[DataFrame, int]:
        result_df = job(spark, data_dir)
        return (
            result_df,
            max(rows(captured_dfs.pop().groupBy("task").count(), "count"))[0],
        )

    monkeypatch.setattr(Timelines, "of", build_with_partition_id)
    monkeypatch.setattr(Timelines, "events", capture_events)
    return run_job


def test_region_lookup_bounds_task_size_for_hot_key(pooled_run):
    enriched_df, max_task_rows = pooled_run(journeys.updates_by_region_as_of)
    counts_df = enriched_df.groupBy("geography_id", "region_source").count()
    assert set(rows(counts_df)) == {(1, "base", 1_440), (2, "update", 960)}
    assert max_task_rows < 150


def test_hot_key_task_sizing_leaves_session_config_unchanged(spark):
    events_df = spark.range(400).selectExpr(
        "7L AS customer_id", "timestamp_seconds(id) AS changed_at", "id AS update_id"
    )
    original_conf = spark.conf.getAll
    timelines = Timelines.of(events_df).look(
        previous=NearestValue("update_id", "before")
    )
    assert timelines.busy_tasks > 1
    assert spark.conf.getAll == original_conf


def test_product_changes_bound_task_size_for_hot_key(pooled_run):
    outcomes_df, max_task_rows = pooled_run(journeys.exits_after_product_change)
    changes = rows(outcomes_df, "from_products", "to_products", "recent_changes")
    assert set(changes) == {(1, 2, 800), (2, 1, 799)}
    assert max_task_rows < 150


def test_winback_bounds_task_size_for_hot_key(pooled_run):
    monthly_df, max_task_rows = pooled_run(journeys.winback_by_exit_month)
    assert rows(monthly_df, "exits", "returned") == [(800, 799)]
    assert max_task_rows < 150


def test_average_deposits_bound_task_size_for_hot_key(pooled_run):
    monthly_df, max_task_rows = pooled_run(movements.average_deposits_by_month)
    expected_average = pytest.approx(1_000 * 1_600 / (31 * 1_440))
    assert rows(monthly_df, "closing_deposits", "average_deposits") == [
        (0.0, expected_average)
    ]
    assert max_task_rows < 150
