"""Helpers for collecting DataFrames as tuples and comparing them with DuckDB results."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from holdfast.catalog import Job
from holdfast.sources.schemas import SCHEMAS
from holdfast.sql_checks import get_check_sql


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return _sort_nulls_first(rows(df, *columns))


def assert_matches_sql(result_df: DataFrame, job: Job, input_dir: str) -> None:
    """Assert that the columns and rows match the job's SQL check run in DuckDB on `input_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(input_dir) / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        sql_result = connection.sql(get_check_sql(job))
        assert result_df.columns == sql_result.columns
        expected = _sort_nulls_first(
            [tuple(map(_as_utc, row)) for row in sql_result.fetchall()]
        )
    actual = sorted_rows(result_df)
    assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def _sort_nulls_first(records: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted(records, key=sort_key)


def _as_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-12)
        if isinstance(value, float)
        else value
    )
