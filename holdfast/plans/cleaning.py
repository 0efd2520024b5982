"""Jobs that clean the raw tables and publish the result.

The raw tables are never modified. Each job publishes to the store at ``output``, or to a new
directory under ``spark.checkpoint.dir``, and returns a DataFrame read back from that location.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from holdfast.bank import Bank
from holdfast.concurrency import map_concurrently, run_concurrently
from holdfast.functions.text import has_corruption_marker
from holdfast.operators.cleaning import (
    is_exited_but_active,
    has_blank_key,
    has_invalid_date,
    joining_date,
    require_no_violations,
)
from holdfast.operators.schema import describe_table, rename_column
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.store import Store, Version
from holdfast.sources.tables import Source

LOOKUP_TABLES = (
    "geographies",
    "gender",
    "exitcustomer",
    "creditcard",
    "activecustomer",
)
BANK_TABLES = ("customerinfo", "churn", *LOOKUP_TABLES)

_LOG_SCHEMA = "rule_name string, table_name string, rows_in long, rows_affected long, rows_out long"


def clean_customerinfo(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish ``customerinfo`` with parsed join dates and surnames stripped of corruption markers.

    Rows with an unparseable date are kept with a null date and copied with their raw text to
    ``unreadable_dates``. With ``strict``, any such row fails the job and nothing is published.
    """
    bank = Bank(spark, source)
    raw = bank.raw("customerinfo")
    invalid_date_rows = raw.where(has_invalid_date(raw))
    if strict:
        require_no_violations(invalid_date_rows, "have an unreadable joining date")
    with Store(spark, output).publish() as version:
        cleaned, _ = run_concurrently(
            spark,
            partial(write_cleaned, bank, version, "customerinfo"),
            partial(version.write, "unreadable_dates", invalid_date_rows),
        )
    return cleaned


def repair_active_flag(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``churn`` with the active flag cleared for exited customers."""
    with Store(spark, output).publish() as version:
        return write_cleaned(Bank(spark, source), version, "churn")


def drop_blank_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``activecustomer`` with blank-key rows dropped and the key cast to an integer."""
    with Store(spark, output).publish() as version:
        return write_cleaned(Bank(spark, source), version, "activecustomer")


def clean_bank_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all seven cleaned tables as one version and report the rows affected per rule.

    Input and affected row counts are collected as observed metrics during the write.
    """
    tables = map_concurrently(spark, Bank(spark, source).raw, BANK_TABLES)
    rules = _cleaning_rule_conditions(tables["customerinfo"])
    observations = {name: Observation() for name in rules}
    for name, table_rules in rules.items():
        affected_counts = (
            count_if(condition).alias(rule) for rule, condition in table_rules.items()
        )
        tables[name] = tables[name].observe(
            observations[name], count("*").alias("rows"), *affected_counts
        )
    with Store(spark, output).publish() as version:
        cleaned = write_cleaned_tables(Bank(spark, tables), version)
        output_counts = map_concurrently(
            spark, lambda name: cleaned[name].count(), rules
        )
        log_rows = [
            (
                rule,
                name,
                observations[name].get["rows"],
                observations[name].get[rule],
                output_counts[name],
            )
            for name in rules
            for rule in rules[name]
        ]
        return version.write(
            "cleaning_log", create_small_dataframe(spark, log_rows, _LOG_SCHEMA)
        )


def rename_card_column(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``churn`` with ``has_cr_card`` renamed ``has_creditcard``, and list its columns."""
    with Store(spark, output).publish() as version:
        return write_renamed_accounts(Bank(spark, source).raw("churn"), version)


def write_cleaned(bank: Bank, version: Version, name: str) -> DataFrame:
    """Write one cleaned table and validate the stored rows against its cleaning rules."""
    stored = version.write(name, bank.cleaned(name))
    if name == "churn":
        require_no_violations(
            stored.where(is_exited_but_active()), "are still both exited and active"
        )
    if name == "customerinfo":
        require_no_violations(
            stored.where(has_corruption_marker("surname")),
            "still have a damaged surname",
        )
    return stored


def write_cleaned_tables(bank: Bank, version: Version) -> dict[str, DataFrame]:
    """Validate every schema, then write the seven cleaned tables and return them by name."""
    map_concurrently(version.spark, bank.raw, BANK_TABLES)
    return map_concurrently(
        version.spark, partial(write_cleaned, bank, version), BANK_TABLES
    )


def write_renamed_accounts(accounts: DataFrame, version: Version) -> DataFrame:
    """Write ``churn_renamed`` and a table describing its stored schema; return the latter."""
    version.write(
        "churn_renamed", rename_column(accounts, "has_cr_card", "has_creditcard")
    )
    return version.write(
        "churn_renamed_columns", describe_table(version.read("churn_renamed"))
    )


def _cleaning_rule_conditions(customers: DataFrame) -> dict[str, dict[str, Column]]:
    """Return predicates matching the raw rows each rule affects, keyed by table and rule name."""
    return {
        "customerinfo": {
            "parse_join_date": joining_date(customers).isNotNull(),
            "unreadable_join_date": has_invalid_date(customers),
            "strip_surname_marks": has_corruption_marker("surname"),
        },
        "churn": {"repair_active_flag": is_exited_but_active()},
        "activecustomer": {"drop_blank_keys": has_blank_key("active_id")},
    }
