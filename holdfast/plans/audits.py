"""Data quality audits of the customer and account tables."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    locate,
    when,
)

from holdfast.bank import Bank
from holdfast.functions.columns import any_null, any_of
from holdfast.functions.text import CORRUPTION_MARKER, has_corruption_marker
from holdfast.operators.cleaning import is_exited_but_active, parse_join_date
from holdfast.operators.pairing import aggregate_per_customer, find_duplicate_ids
from holdfast.operators.schema import retype_column
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import create_small_dataframe
from holdfast.sources.tables import Source, scan_table

PER_CUSTOMER_TABLES = ("customerinfo", "churn")

# Maps each foreign key column to the lookup table and key it references.
FOREIGN_KEYS = {
    "customerinfo": {
        "geography_id": ("geographies", "geography_id"),
        "gender_id": ("gender", "gender_id"),
    },
    "churn": {
        "has_cr_card": ("creditcard", "credit_id"),
        "exited": ("exitcustomer", "exit_id"),
        "is_active_member": ("activecustomer", "active_id"),
    },
}

# Inclusive (min, max) bounds on realistic customer and account values.
PLAUSIBLE_RANGES = {
    "customerinfo": {"age": (18, 110), "estimated_salary": (1, 100_000_000)},
    "churn": {"credit_score": (300, 850), "tenure": (0, 92), "num_of_products": (1, 4)},
}


def audit_exited_active(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts flagged as both exited and active. Empty after the flag is repaired."""
    return scan_table(spark, source, "churn").where(is_exited_but_active())


def audit_nulls_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Return account rows with a null in any column after the active flag is repaired."""
    accounts = Bank(spark, source).accounts
    return accounts.where(any_null(accounts.columns))


def audit_nulls_customerinfo(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer rows with any null or an unparseable join date, keeping raw surnames."""
    customers = parse_join_date(scan_table(spark, source, "customerinfo"))
    return customers.where(any_null(customers.columns))


def audit_surname_marks(
    spark: SparkSession, source: Source, mark: str = CORRUPTION_MARKER
) -> DataFrame:
    """Return each corrupted surname and its first marker's position. Empty after cleaning."""
    return (
        scan_table(spark, source, "customerinfo")
        .where(has_corruption_marker("surname", mark))
        .select("surname", locate(mark, "surname").alias("mark_position"))
    )


def audit_implausible_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values outside ``PLAUSIBLE_RANGES``, such as an age of 124 or a credit score of 999.

    These sentinel values and typos are not null, so they pass the other audits and bias the means.
    """
    audits = (
        _find_implausible_values(name, scan_table(spark, source, name))
        for name in PLAUSIBLE_RANGES
    )
    return reduce(DataFrame.unionByName, audits)


def _find_implausible_values(table_name: str, df: DataFrame) -> DataFrame:
    is_out_of_range = {
        column: (col(column) < low) | (col(column) > high)
        for column, (low, high) in PLAUSIBLE_RANGES[table_name].items()
    }
    invalid_values = {
        column: when(is_out_of_range[column], col(column)) for column in is_out_of_range
    }
    return (
        df.where(any_of(is_out_of_range.values()))
        .withColumns({"table_name": lit(table_name), **invalid_values})
        .unpivot(
            ["table_name", "customer_id"], list(invalid_values), "column_name", "value"
        )
        .dropna(subset="value")
        .transform(retype_column, "value", "double")
    )


def audit_repeated_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate ids in each table and the columns in which their rows conflict.

    Duplicate ids cause join fan-out and inflate every rate that divides by a row count.
    """
    audits = (
        _find_duplicate_ids(name, scan_table(spark, source, name))
        for name in PER_CUSTOMER_TABLES
    )
    return reduce(DataFrame.unionByName, audits)


def _find_duplicate_ids(table_name: str, df: DataFrame) -> DataFrame:
    """Find duplicates by counting ids first, then compare full rows for only those few ids."""
    value_columns = [column for column in df.columns if column != "customer_id"]

    def name_if_conflicting(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(column) != F.max(column)), column)

    return (
        salted_join(df, find_duplicate_ids(df), "customer_id")
        .distinct()
        .groupBy(lit(table_name).alias("table_name"), "customer_id", "row_count")
        .agg(
            count("*").alias("distinct_rows"),
            concat_ws(",", *map(name_if_conflicting, value_columns)).alias(
                "conflicting_columns"
            ),
        )
    )


def audit_broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return unmatched ids and lookup codes, whose rows the report joins silently drop."""
    bank = Bank(spark, source)
    audits = [
        _find_unmatched_ids(bank),
        *(_find_unknown_codes(bank, name) for name in FOREIGN_KEYS),
    ]
    return reduce(DataFrame.unionByName, audits)


def _find_unmatched_ids(bank: Bank) -> DataFrame:
    """Find ids present in only one of the two tables, checking both in a single aggregation."""
    ids = (
        bank.raw("customerinfo")
        .select("customer_id", lit(False).alias("is_account"))
        .unionByName(
            bank.raw("churn").select("customer_id", lit(True).alias("is_account"))
        )
    )
    counts = aggregate_per_customer(
        ids, row_count=count("*"), accounts=count_if("is_account")
    )
    source_column = when(col("accounts") == 0, "customerinfo.customer_id").when(
        col("accounts") == col("row_count"), "churn.customer_id"
    )
    return counts.select(
        source_column.alias("source_column"),
        col("customer_id").alias("missing_value"),
        "row_count",
    ).dropna(subset="source_column")


def _find_unknown_codes(bank: Bank, table_name: str) -> DataFrame:
    """Find codes missing from their lookup tables, checking all foreign keys in a single scan."""
    foreign_keys = FOREIGN_KEYS[table_name]
    valid_codes = (
        bank.cleaned(lookup_name).select(
            lit(column).alias("column"), col(key).alias("code")
        )
        for column, (lookup_name, key) in foreign_keys.items()
    )
    return (
        bank.raw(table_name)
        .unpivot([], list(foreign_keys), "column", "code")
        .dropna(subset="code")
        .groupBy("column", "code")
        .agg(count("*").alias("row_count"))
        .join(
            reduce(DataFrame.unionByName, valid_codes), ["column", "code"], "left_anti"
        )
        .select(
            concat(lit(f"{table_name}."), "column").alias("source_column"),
            col("code").cast("bigint").alias("missing_value"),
            "row_count",
        )
    )


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, exact distinct count and range of each column in both raw tables.

    For text columns, the range is the minimum and maximum length. All statistics are derived from
    value counts, so each column is read and shuffled only once.
    """
    tables = {name: scan_table(spark, source, name) for name in PER_CUSTOMER_TABLES}
    # Seed each column with a zero count so that columns of empty tables appear in the result.
    zero_counts = create_small_dataframe(
        spark,
        [(name, column, 0) for name, df in tables.items() for column in df.columns],
        "table_name string, column_name string, count bigint",
    )
    value_counts = [
        counts for name, df in tables.items() for counts in _value_counts(name, df)
    ]
    return (
        reduce(DataFrame.unionByName, value_counts)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("size"), col("count"))).alias("null_count"),
            count("size").alias("distinct_count"),
            F.min("size").alias("min_value"),
            F.max("size").alias("max_value"),
        )
    )


def _value_counts(table_name: str, df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per data type with the ``size`` and ``count`` of each distinct value."""
    columns_by_type = defaultdict(list)
    for column, data_type in df.dtypes:
        columns_by_type[data_type].append(column)
    for data_type, columns in columns_by_type.items():
        size = length("value") if data_type in ("string", "date") else col("value")
        yield (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
            .select(
                lit(table_name).alias("table_name"),
                "column_name",
                size.cast("double").alias("size"),
                "count",
            )
        )
