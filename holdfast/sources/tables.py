"""Read named tables from a directory or caller-supplied DataFrames, and write table snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import exists
from holdfast.sources.schemas import SCHEMAS, validate_schema

Source = str | Mapping[str, DataFrame]
"""A job's input: a directory of ``<table>.parquet``, or a mapping of table name to DataFrame."""


def table_path(directory: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a raw table with its columns in declared order. Raises on a schema mismatch."""
    df = _read_source_table(spark, source, name)
    validate_schema(name, df.schema)
    declared_columns = SCHEMAS[name].names
    return df if df.columns == declared_columns else df.select(*declared_columns)


def with_renamed_columns(
    spark: SparkSession, source: Source, **column_mappings: Mapping[str, str]
) -> Source:
    """Return a source for any batch job, with columns renamed to the names that jobs expect.

    For example, ``churn={"has_creditcard": "has_cr_card"}``. Raises ``ValueError`` if a source
    column is missing or the renaming would produce duplicate column names.
    """
    if not isinstance(source, Mapping):
        existing_tables = (
            name for name in SCHEMAS if exists(spark, table_path(source, name))
        )
        source = {
            name: _read_source_table(spark, source, name) for name in existing_tables
        }
    return {
        **source,
        **{
            name: _rename_columns(source[name], mapping)
            for name, mapping in column_mappings.items()
        },
    }


def write_snapshot(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_source_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.parquet(table_path(source, name))


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    if missing := sorted(mapping.keys() - set(df.columns)):
        raise ValueError(f"There is no column {', '.join(missing)} to map.")
    columns = [mapping.get(column, column) for column in df.columns]
    if len({column.lower() for column in columns}) < len(columns):
        raise ValueError(f"Two columns would have one name: {', '.join(columns)}.")
    return df.toDF(*columns)
