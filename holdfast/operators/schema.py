"""Helpers for altering and describing a table's schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from holdfast.sources.scratch import create_small_dataframe


def rename_column(rows: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column, keeping its position.

    Unlike ``withColumnRenamed``, raises if the old name is missing or the new name already exists.
    """
    names = [name.lower() for name in rows.columns]
    if old_name.lower() not in names:
        raise ValueError(f"There is no column {old_name} to rename.")
    if new_name.lower() in names:
        raise ValueError(f"The column name {new_name} is taken.")
    return rows.withColumnRenamed(old_name, new_name)


def retype_column(rows: DataFrame, column: str, data_type: DataType | str) -> DataFrame:
    """Cast a column, keeping its name and position."""
    return rows.withColumn(column, col(column).cast(data_type))


def describe_table(table: DataFrame) -> DataFrame:
    """Return one row per column: its one-based ``position``, ``column_name`` and ``data_type``."""
    columns = [
        (position, *column) for position, column in enumerate(table.dtypes, start=1)
    ]
    return create_small_dataframe(
        table.sparkSession,
        columns,
        "position int, column_name string, data_type string",
    )
