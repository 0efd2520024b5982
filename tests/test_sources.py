"""Test schema validation on read, scratch storage and versioned publishing."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from holdfast.sources.files import compute_listing_digest
from holdfast.sources.schemas import SchemaMismatchError
from holdfast.sources.scratch import materialize, scratch_space, get_shared_folder
from holdfast.sources.store import Store
from holdfast.sources.tables import scan_table, with_renamed_columns, write_snapshot
from tests.support.compare import sorted_rows
from tests.support.tables import add_file


def test_schema_mismatch_error_lists_all_differences(spark, empty_bank):
    invalid_df = (
        scan_table(spark, empty_bank, "churn")
        .withColumnRenamed("tenure", "years")
        .withColumn("balance", col("balance").cast("double"))
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        scan_table(spark, {"churn": invalid_df}, "churn")
    assert str(exc_info.value) == (
        "churn: tenure is missing; years is not declared; balance is double, not decimal(18,2)"
    )


def test_columns_are_returned_in_schema_order(spark, empty_bank):
    gender_df = scan_table(spark, empty_bank, "gender")
    reordered = {"gender": gender_df.select("gender_category", "gender_id")}
    assert scan_table(spark, reordered, "gender").columns == [
        "gender_id",
        "gender_category",
    ]


def test_source_columns_can_be_renamed_on_read(spark, tmp_path):
    source_df = spark.sql("SELECT 1L AS code, 'x' AS gender_category")
    source_df.write.parquet(f"{tmp_path}/gender.parquet")
    renamed = with_renamed_columns(spark, str(tmp_path), gender={"code": "gender_id"})
    assert sorted_rows(scan_table(spark, renamed, "gender")) == [(1, "x")]
    with pytest.raises(SchemaMismatchError):
        scan_table(spark, str(tmp_path), "gender")
    with pytest.raises(ValueError, match="no column id"):
        with_renamed_columns(spark, str(tmp_path), gender={"id": "gender_id"})
    with pytest.raises(ValueError, match="one name"):
        with_renamed_columns(spark, str(tmp_path), gender={"code": "gender_category"})


def test_scratch_space_cleans_up_only_its_own_files(spark):
    existing_df = materialize(spark.range(1))
    with scratch_space(spark) as scratch_dir:
        assert all(
            scratch_dir in file for file in materialize(spark.range(3)).inputFiles()
        )
    assert not Path(scratch_dir).exists()
    assert sorted_rows(existing_df) == sorted_rows(materialize(existing_df)) == [(0,)]


def test_write_snapshot_does_not_overwrite(spark, output):
    snapshot_df = write_snapshot(spark.range(2), output)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_snapshot(spark.range(5), output)
    assert sorted_rows(snapshot_df) == [(0,), (1,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = Mock(**{"sparkContext.master": "yarn", "conf.get.return_value": None})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_read_returns_latest_version_and_read_appended_returns_all(spark, tmp_path):
    store = Store(spark, tmp_path / "a folder with spaces")
    for start in (0, 10):
        with store.publish() as version:
            version.write("numbers", spark.range(start, start + 1))
    assert sorted_rows(store.read("numbers")) == [(10,)]
    assert sorted_rows(store.read_appended("numbers")) == [(0,), (10,)]


def test_failed_run_is_not_published(spark, output):
    store = Store(spark, output)
    with pytest.raises(KeyboardInterrupt), store.publish() as version:
        version.write("numbers", spark.range(3))
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_publish_fails_if_concurrent_run_commits_first(spark, output):
    store = Store(spark, output)
    with pytest.raises(RuntimeError, match="in the meantime"), store.publish():
        with store.publish() as concurrent_version:
            concurrent_version.write("numbers", spark.range(1))
    assert store.versions() == [concurrent_version]


def test_recovers_output_only_from_interrupted_run_with_unchanged_inputs(
    spark, bank, output, crashing
):
    data_dir, store = bank(), Store(spark, output)
    original_digest = compute_listing_digest(spark, [data_dir])
    with crashing(), store.publish(original_digest) as version:
        version.write("report", spark.range(3))
    with crashing(), store.publish(
        compute_listing_digest(spark, [data_dir])
    ) as retry_version:
        pass
    assert retry_version.salvage("report").count() == 3
    assert retry_version.salvage("another_report") is None

    add_file(data_dir, "churn", [])
    with store.publish(
        compute_listing_digest(spark, [data_dir])
    ) as changed_input_version:
        assert changed_input_version.salvage("report") is None
    with store.publish(original_digest) as later_version:
        assert later_version.salvage("report") is None
