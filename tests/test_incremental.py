"""Tests for incremental jobs with late-arriving data, duplicate batches and interrupted runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, timestamp_add

from holdfast.plans.editions import refresh_credit_segment_report
from holdfast.plans.extracts import load_customer_extracts
from holdfast.plans.history import build_account_history
from holdfast.plans.merges import merge_churn_updates, merge_customerinfo_updates
from holdfast.sources.increments import Increment, narrowed_to
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.store import Store
from holdfast.sources.tables import scan_table, table_path
from holdfast.streaming.tables import stream_account_state
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, rows, sorted_rows
from tests.support.tables import account, account_update, customer, customer_update, day


def scan_metrics(executed_df: DataFrame) -> tuple[int, int]:
    """Return the row and file counts read by an already collected, single-scan DataFrame."""
    metrics = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
    )
    return metrics.apply("numOutputRows").value(), metrics.apply("numFiles").value()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (merge_churn_updates, "churn_updates"),
        (merge_customerinfo_updates, "customerinfo_updates"),
        (build_account_history, "churn_updates"),
        (load_customer_extracts, "customer_extracts"),
    ],
)
def test_overlapping_batches_with_crash_match_single_full_run(
    spark, bank, output, crashing, job, feed
):
    tables = generate_edge_case_tables(seed=2)
    one_third = len(tables[feed]) // 3
    first_batch_dir = bank(**tables | {feed: tables[feed][: 2 * one_third]})
    second_batch_dir = bank(**tables | {feed: tables[feed][one_third:]})
    store = Store(spark, output)

    job(spark, first_batch_dir, output)
    versions_before_crash = store.versions()
    with crashing():
        job(spark, second_batch_dir, output)
    assert store.versions() == versions_before_crash
    assert_matches_sql(job(spark, second_batch_dir, output), job, bank(**tables))


@pytest.mark.parametrize(
    "job", [merge_churn_updates, merge_customerinfo_updates, build_account_history]
)
def test_small_batch_writes_only_deltas_until_compaction(
    spark, bank, output, monkeypatch, job
):
    monkeypatch.setattr("holdfast.sources.increments.CHANGES_BEFORE_COMPACTION", 1)

    def write_batch(update_ids: range) -> str:
        return bank(
            churn=map(account, range(300)),
            customerinfo=map(customer, range(300)),
            churn_updates=[
                account_update(n, n % 200, day(n), tenure=n) for n in update_ids
            ],
            customerinfo_updates=[
                customer_update(n, n % 200, day(n), age=n) for n in update_ids
            ],
        )

    def run_and_count_written_rows(update_ids: range) -> int:
        result_df = job(spark, write_batch(update_ids), output)
        assert_matches_sql(result_df, job, write_batch(range(update_ids.stop)))
        files = Path(Store(spark, output).latest().path).glob("*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    job(spark, write_batch(range(200)), output)
    assert run_and_count_written_rows(range(200, 201)) <= 4
    assert run_and_count_written_rows(range(201, 202)) > 200


def test_lookup_scan_size_stays_bounded_as_history_grows(spark, output, monkeypatch):
    monkeypatch.setattr("holdfast.sources.increments.RUNS_PER_MERGE", 3)
    store = Store(spark, output)
    rows_per_day = 60_000
    metrics_by_day = {}
    for day_index in range(11):
        previous_versions = store.versions()
        with store.publish() as version:
            increment = Increment(store, previous_versions, version)
            if day_index in (4, 10):
                keys_df = create_small_dataframe(
                    spark, [(0,), (day_index - 1,)], "day int"
                )
                matched_df = narrowed_to(increment.stored("updates"), keys_df)
                assert matched_df.toArrow().num_rows == 2 * rows_per_day
                metrics_by_day[day_index] = scan_metrics(matched_df)
            batch_df = spark.range(rows_per_day, numPartitions=8).withColumn(
                "day", lit(day_index)
            )
            increment.append("updates", batch_df, by="day")
    assert (
        max(rows_scanned for rows_scanned, _ in metrics_by_day.values())
        <= 3 * rows_per_day
    )
    assert metrics_by_day[10][1] <= 2 * 8


def test_micro_batch_with_old_duplicate_scans_only_matching_days(
    spark, bank, output, monkeypatch
):
    input_dir = bank()
    rows_per_day = 25_000
    lookup_dfs = []
    base_df = scan_table(
        spark, bank(churn_updates=[account_update(0, 0, day(0))]), "churn_updates"
    )

    def capture_lookup(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        lookup_dfs.append(narrowed_to(stored_df, keys_df))
        return lookup_dfs[-1]

    def ingest_and_count_updates(first_id: int, last_id: int, step: int = 1) -> int:
        ids = explode(
            sequence(lit(first_id), lit(last_id), lit(step)).cast("array<long>")
        )
        sent_at = timestamp_add(
            "DAY", floor(col("update_id") / rows_per_day), "sent_at"
        )
        batch_df = base_df.withColumn("update_id", ids).withColumn("sent_at", sent_at)
        batch_df.write.parquet(table_path(input_dir, "churn_updates"), mode="append")
        return stream_account_state(spark, input_dir, output).first().update_count

    monkeypatch.setattr("holdfast.streaming.batches.narrowed_to", capture_lookup)
    rows_scanned, first_id = [], 0
    for num_days in (3, 12):
        latest_id = num_days * rows_per_day
        ingest_and_count_updates(first_id, latest_id - 1)
        assert ingest_and_count_updates(0, latest_id, step=latest_id) == latest_id + 1
        lookup_dfs[-1].toArrow()
        rows_scanned.append(scan_metrics(lookup_dfs[-1])[0])
        first_id = latest_id + 1
    assert max(rows_scanned) <= 2 * rows_per_day


def test_late_update_does_not_overwrite_newer_update_or_undo_delete(
    spark, bank, output
):
    newer = [
        account_update(1, 1, day(5), tenure=9),
        account_update(2, 2, day(5), is_delete=True),
    ]
    late = [account_update(3, 1, day(4), tenure=8), account_update(4, 2, day(4))]
    for updates in (newer, late, newer):
        input_dir = bank(
            churn=[account(1), account(2), account(3)], churn_updates=updates
        )
        merged_df = merge_churn_updates(spark, input_dir, output)
        actual = sorted_rows(merged_df, "customer_id", "tenure", "last_update_id")
        assert actual == [(1, 9, 1), (3, 4, None)]


def test_late_delete_discards_earlier_values(spark, bank, output):
    def merge_update(update: dict) -> list[tuple]:
        input_dir = bank(
            customerinfo=[customer(1), customer(1)], customerinfo_updates=[update]
        )
        return rows(
            merge_customerinfo_updates(spark, input_dir, output), "surname", "age"
        )

    assert (
        merge_update(customer_update(1, 1, day(5), surname=None, age=36))
        == [("Okafor", 36)] * 2
    )
    assert merge_update(customer_update(2, 1, day(4), is_delete=True)) == [(None, 36)]


def test_late_update_splits_existing_scd2_version(spark, bank, output):
    def update_history(*updates: dict) -> list[tuple]:
        history_df = build_account_history(spark, bank(churn_updates=updates), output)
        return sorted_rows(history_df, "valid_from", "valid_to", "tenure")

    assert update_history(
        account_update(1, 1, day(1)), account_update(2, 1, day(9))
    ) == [(day(1), None, 4)]
    assert update_history(account_update(3, 1, day(5), tenure=5)) == [
        (day(1), day(5), 4),
        (day(5), day(9), 5),
        (day(9), None, 4),
    ]


def test_refresh_appends_monthly_snapshots_without_changing_earlier_ones(
    spark, bank, output, crashing
):
    accounts = [account(customer_id) for customer_id in range(4)]
    first_batch = [account_update(1, 1, day(10), exited=1)]
    second_batch = [
        account_update(2, 2, day(11), exited=1),
        account_update(3, 3, day(40), exited=1),
    ]
    refresh_credit_segment_report(
        spark, bank(churn=accounts, churn_updates=first_batch), output
    )
    with crashing():
        refresh_credit_segment_report(
            spark, bank(churn=accounts, churn_updates=second_batch), output
        )
    for updates in (second_batch, first_batch + second_batch):
        input_dir = bank(churn=accounts, churn_updates=updates)
        assert sorted_rows(refresh_credit_segment_report(spark, input_dir, output)) == [
            (date(2024, 1, 1), "Good", 4, 25.0),
            (date(2024, 2, 1), "Good", 4, 75.0),
        ]


def test_rejected_lines_are_quarantined_with_raw_text_and_first_error(
    spark, bank, output
):
    # The malformed lines are synthetic.
    lines = [
        "customer_id,surname,age,gender_id,estimated_salary,geography_id,bank_doj",
        '1,"O""Neil, Jr?",35,,10.5,2,5/3/2019',
        ",, ,",
        "2,Okafor,35",
        "3,Okafor,old,1,10,2,never",
        "4,Okafor,35,1,10,2,5.3.2019",
    ]
    extract_rows = [
        ("branch.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    load_customer_extracts(spark, bank(customer_extracts=extract_rows * 2), output)
    store = Store(spark, output)
    assert rows(store.read("accepted"), "surname", "gender_id", "estimated_salary") == [
        ('O"Neil, Jr', None, 10.5)
    ]
    assert sorted_rows(store.read("quarantine"), "line_no", "status", "line_text") == [
        (4, "bad_shape", lines[3]),
        (5, "bad_number", lines[4]),
        (6, "bad_date", lines[5]),
    ]
