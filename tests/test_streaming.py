"""Streaming jobs produce the same tables regardless of batching, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from holdfast.sources.files import create_empty_file
from holdfast.sources.schemas import SchemaMismatchError
from holdfast.sources.store import Store
from holdfast.streaming import alerts, monitors, tables
from holdfast.streaming.batches import run_stream
from holdfast.streaming.feeds import Pace, read_change_feed
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, rows, sorted_rows
from tests.support.tables import account_update, add_file, day

SINGLE_FILE_TRIGGER = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (tables.stream_clean_customer_updates, ["customerinfo_updates"]),
        (tables.stream_account_state, ["churn_updates"]),
        (monitors.stream_churn_rate_by_region, ["churn"]),
        (monitors.stream_weekly_exits, ["churn_updates"]),
        (monitors.stream_quality_monitor, ["churn_updates"]),
        (alerts.stream_credit_score_alerts, ["churn_updates"]),
        (
            alerts.stream_exits_after_profile_change,
            ["churn_updates", "customerinfo_updates"],
        ),
    ],
)
def test_matches_sql_after_out_of_order_batches_and_crash(
    spark, bank, output, crashing, job, feeds
):
    source_tables = generate_edge_case_tables(seed=3)
    data_dir = bank(
        **source_tables | {feed: source_tables[feed][::3] for feed in feeds}
    )
    job(spark, data_dir, output)
    for feed in feeds:
        add_file(data_dir, feed, source_tables[feed][1::3])
        add_file(data_dir, feed, source_tables[feed][2::3])
    with crashing():
        job(spark, data_dir, output, SINGLE_FILE_TRIGGER)
    assert_matches_sql(job(spark, data_dir, output, SINGLE_FILE_TRIGGER), job, data_dir)
    assert len(Store(spark, output).versions()) == 3


def test_batch_published_before_crash_is_not_reapplied(
    spark, bank, output, monkeypatch
):
    def publish_then_fail(*args) -> None:
        create_empty_file(*args)
        raise OSError("simulated crash")

    data_dir = bank(churn_updates=[account_update(1, 1, day(0), exited=1)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr("holdfast.sources.store.create_empty_file", publish_then_fail)
        monitors.stream_quality_monitor(spark, data_dir, output)
    assert rows(
        monitors.stream_quality_monitor(spark, data_dir, output), "row_count"
    ) == [(1,)]
    assert rows(Store(spark, output).read_appended("faulty_rows"), "update_id") == [
        (1,)
    ]


def test_late_scores_update_and_retract_alerts_across_compaction(
    spark, bank, output, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.increments.CHANGES_BEFORE_COMPACTION", 1)
    data_dir = bank(churn_updates=[account_update(1, 1, day(1), credit_score=820)])

    def ingest_score(update_id: int, score: int) -> list[tuple]:
        update = account_update(update_id, 1, day(update_id), credit_score=score)
        add_file(data_dir, "churn_updates", [update])
        alerts_df = alerts.stream_credit_score_alerts(spark, data_dir, output)
        return sorted_rows(alerts_df, "update_id", "from_band", "to_band")

    assert ingest_score(9, 700) == [(9, "Excellent", "Good")]
    assert ingest_score(3, 750) == [
        (3, "Excellent", "Very good"),
        (9, "Very good", "Good"),
    ]
    assert ingest_score(5, 600) == [
        (3, "Excellent", "Very good"),
        (5, "Very good", "Fair"),
    ]
    assert Store(spark, output).latest().holds("alerts")
    assert ingest_score(2, 740) == [
        (2, "Excellent", "Very good"),
        (5, "Very good", "Fair"),
    ]


def test_tombstone_survives_compaction(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr("holdfast.sources.increments.CHANGES_BEFORE_COMPACTION", 0)
    (tmp_path / "churn_updates.parquet").mkdir()

    def ingest_updates(*updates: dict) -> list[tuple]:
        for update in updates:
            add_file(tmp_path, "churn_updates", [update])
        accounts_df = tables.stream_account_state(spark, str(tmp_path), output)
        return rows(accounts_df, "customer_id", "changed_at", "update_count")

    assert ingest_updates() == []
    assert ingest_updates(account_update(1, 7, day(5), is_delete=True)) == []
    assert ingest_updates(account_update(2, 7, day(4))) == []
    assert ingest_updates(account_update(3, 7, day(6))) == [(7, day(6), 3)]


def test_unparseable_dates_are_quarantined_once_with_raw_value(
    spark, awkward_bank, output
):
    cleaned_df = tables.stream_clean_customer_updates(spark, awkward_bank, output)
    quarantined_df = Store(spark, output).read_appended("unreadable_dates")
    flagged_df = cleaned_df.where("bad_date")
    assert sorted_rows(quarantined_df, "update_id") == sorted_rows(
        flagged_df, "update_id"
    )
    assert ("2019-03-05",) in rows(quarantined_df, "bank_doj")


def test_running_stream_ingests_new_files_until_stopped(spark, bank, output):
    data_dir = bank(churn_updates=[account_update(1, 1, day(0))])
    store = Store(spark, output)

    def wait_for_versions(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(store.versions()) < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(every="1 second")
        future = pool.submit(
            tables.stream_account_state, spark, data_dir, output, trigger
        )
        try:
            wait_for_versions(1)
            add_file(data_dir, "churn_updates", [account_update(2, 2, day(0))])
            wait_for_versions(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(future.result(), "customer_id") == [(1,), (2,)]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="churn_updates"):
        tables.stream_account_state(spark, str(tmp_path))


def test_feed_with_missing_column_raises_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("update_id").write.parquet(
        str(tmp_path / "churn_updates.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="customer_id is missing"):
        tables.stream_account_state(spark, str(tmp_path))


def test_resuming_existing_output_without_checkpoint_raises(spark, empty_bank, output):
    with Store(spark, output).publish() as version:
        version.write("accounts", spark.range(1))
    with pytest.raises(RuntimeError, match="no checkpoint"):
        tables.stream_account_state(spark, empty_bank, output)


def test_stream_lists_versions_once_regardless_of_batch_count(spark, bank, output):
    data_dir = bank()
    for n in range(3):
        add_file(data_dir, "churn_updates", [account_update(n, n, day(n))])
    store, histories = Store(spark, output), []
    store.versions = Mock(wraps=store.versions)
    feed = read_change_feed(spark, data_dir, "churn_updates", SINGLE_FILE_TRIGGER)
    run_stream(
        feed,
        store,
        lambda batch: histories.append(list(batch.earlier)),
        SINGLE_FILE_TRIGGER,
    )
    assert store.versions.call_count == 1
    assert histories == [store.versions()[:count] for count in range(4)]
