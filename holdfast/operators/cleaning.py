"""Data cleaning rules. Each is idempotent and requires no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, replace, trim, when
from pyspark.sql.types import StringType

from holdfast.functions.dates import parse_day_first_date
from holdfast.functions.text import CORRUPTION_MARKER, parse_number


class DataQualityError(ValueError):
    """Raised when rows violate an enforced data quality rule."""


def clean_table(table_name: str, rows: DataFrame) -> DataFrame:
    """Apply the named table's cleaning rules. A change feed uses the rules of its base table."""
    if table_name in ("customerinfo", "customerinfo_updates"):
        return clean_customers(rows)
    if table_name in ("churn", "churn_updates"):
        return deactivate_exited(rows)
    if table_name == "activecustomer":
        return clean_lookup(rows, "active_id")
    return rows


def clean_customers(customers: DataFrame) -> DataFrame:
    """Parse the join date and strip corruption markers from the surname."""
    return customers.transform(parse_join_date).transform(strip_surname_marks)


def parse_join_date(rows: DataFrame, column: str = "bank_doj") -> DataFrame:
    """Parse a column of day-first strings as dates. Unparseable values become null."""
    return rows.withColumn(column, joining_date(rows, column))


def strip_surname_marks(
    rows: DataFrame, column: str = "surname", mark: str = CORRUPTION_MARKER
) -> DataFrame:
    """Remove all corruption markers from a string column, leaving other characters unchanged."""
    return rows.withColumn(column, replace(column, lit(mark), lit("")))


def deactivate_exited(accounts_df: DataFrame) -> DataFrame:
    """Mark exited accounts that are flagged active as inactive. Nulls and other codes are kept."""
    corrected_flag = when(is_exited_but_active(), 0).otherwise(col("is_active_member"))
    return accounts_df.withColumn("is_active_member", corrected_flag)


def clean_lookup(lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a blank key and parse the other keys as integers, or null if invalid."""
    if not _is_string_column(lookup_df, key):
        return lookup_df
    parsed_key = parse_number(trim(key), "[+-]?[0-9]+", "int")
    return lookup_df.where(~has_blank_key(key)).withColumn(key, parsed_key)


def joining_date(rows: DataFrame, column: str = "bank_doj") -> Column:
    """Return the column as a date, parsing it if it is still a day-first string."""
    return (
        parse_day_first_date(column) if _is_string_column(rows, column) else col(column)
    )


def has_invalid_date(rows: DataFrame, column: str = "bank_doj") -> Column:
    """Return true where the column is non-null but cannot be parsed as a date."""
    return isnotnull(column) & joining_date(rows, column).isNull()


def is_exited_but_active() -> Column:
    """Return true for accounts flagged as both exited and active."""
    return (col("exited") == 1) & (col("is_active_member") == 1)


def has_blank_key(key: str) -> Column:
    """Return true where the key is empty or only spaces. A null key is not blank."""
    return trim(col(key).cast("string")).eqNullSafe("")


def require_no_violations(violations_df: DataFrame, description: str) -> None:
    """Raise ``DataQualityError`` if ``violations_df`` contains any rows."""
    count = violations_df.count()
    if count:
        raise DataQualityError(f"{count} row(s) {description}.")


def _is_string_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, StringType)
