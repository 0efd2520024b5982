"""Tests for the command-line interface."""

import pytest

from holdfast import cli
from holdfast.catalog import discover_jobs
from holdfast.sources.store import Store
from tests.support.compare import rows
from tests.support.tables import account_update, add_file, customer, day


@pytest.fixture
def holdfast(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_help_lists_every_job_and_every_job_has_help(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for name in discover_jobs():
        assert name in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["score_with_stored_models", "tables"])
    assert "--models" in capsys.readouterr().err


def test_job_output_can_be_input_to_next_job(spark, holdfast, bank, tmp_path, caplog):
    # The corrupted surname is synthetic.
    raw_dir = bank(customerinfo=[customer(1, surname="Maso?n"), customer(2)])
    cleaned_dir = str(tmp_path / "cleaned")
    report_dir = str(tmp_path / "report")
    holdfast("clean_customerinfo", raw_dir, "--output", cleaned_dir, "--strict")
    holdfast(
        "top_salaries_in_quarter",
        cleaned_dir,
        "--output",
        report_dir,
        "--quarter",
        "1",
        "--top",
        "1",
    )
    assert rows(Store(spark, report_dir).read("top_salaries_in_quarter")) == [
        (1, "Mason", 50_000)
    ]
    assert f"Published {report_dir}/" in caplog.text


def test_stream_respects_files_per_batch_option(spark, holdfast, bank, output):
    input_dir = bank(churn_updates=[account_update(1, 1, day(0))])
    add_file(input_dir, "churn_updates", [account_update(2, 1, day(1))])
    holdfast(
        "stream_account_state", input_dir, "--output", output, "--files-per-batch", "1"
    )
    assert len(Store(spark, output).versions()) == 2
