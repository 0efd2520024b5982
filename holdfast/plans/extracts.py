"""Ingestion of customer CSV extracts from branch offices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnull, when
from pyspark.sql.types import NumericType

from holdfast.functions.columns import any_of
from holdfast.functions.text import unquote_csv_field, parse_number, split_csv_fields
from holdfast.operators.cleaning import clean_customers
from holdfast.sources.schemas import MONEY, SCHEMAS
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store, Version
from holdfast.sources.tables import Source, scan_table

_LINE_KEY = ["file_name", "line_no"]
_CUSTOMER_SCHEMA = SCHEMAS["customerinfo"]
_INTEGER_PATTERN = "-?[0-9]+"
_AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"


def load_customer_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load new extract lines and return the status of all lines loaded so far.

    Headers and blank lines are skipped. Lines that match the customer schema are parsed, cleaned
    and appended to ``accepted``. The rest go to ``quarantine`` with their raw text and rejection
    reason. The load is idempotent: a redelivered line is loaded only once. Both tables are
    committed in a single atomic publish.
    """
    store = Store(spark, output)
    lines = get_distinct_data_lines(scan_table(spark, source, "customer_extracts"))
    if store.latest():
        lines = lines.join(read_loaded_lines(store), _LINE_KEY, "left_anti")
    with store.publish() as version:
        write_validated_lines(lines, version)
    return read_loaded_lines(store)


def get_distinct_data_lines(extracts: DataFrame) -> DataFrame:
    """Drop headers and blank lines (only commas or spaces), then deduplicate."""
    return extracts.where(
        (col("line_no") != 1) & col("line_text").rlike("[^, ]")
    ).distinct()


def write_validated_lines(lines: DataFrame, version: Version) -> DataFrame:
    """Write each line to ``accepted`` or ``quarantine``, and return the accepted ones."""
    validated_lines = materialize(validate_lines(lines))
    is_valid = col("status") == "ok"
    written_tables = version.write_all(
        accepted=validated_lines.where(is_valid).drop("line_text"),
        quarantine=validated_lines.where(~is_valid).select(
            *_LINE_KEY, "status", "line_text"
        ),
    )
    return written_tables["accepted"]


def read_loaded_lines(store: Store) -> DataFrame:
    """Read every loaded line with its status and, if accepted, its parsed values."""
    quarantined = store.read_appended("quarantine").drop("line_text")
    return store.read_appended("accepted").unionByName(
        quarantined, allowMissingColumns=True
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed, cleaned columns and add a ``status`` with the first error.

    The status is ``bad_shape``, ``bad_number``, ``bad_date`` or ``ok``. Empty fields are allowed.
    """

    def raw_field(name: str) -> Column:
        return col(f"{name}_text")

    def has_parse_error(name: str) -> Column:
        return raw_field(name).isNotNull() & isnull(name)

    raw_columns = {
        f"{name}_text": unquote_csv_field(get("fields", index))
        for index, name in enumerate(_CUSTOMER_SCHEMA.names)
    }
    numeric_columns = {
        field.name: parse_number(
            raw_field(field.name),
            _AMOUNT_PATTERN if field.dataType == MONEY else _INTEGER_PATTERN,
            field.dataType,
        )
        for field in _CUSTOMER_SCHEMA
        if isinstance(field.dataType, NumericType)
    }
    status = (
        when(~array_size("fields").eqNullSafe(len(_CUSTOMER_SCHEMA)), "bad_shape")
        .when(any_of(map(has_parse_error, numeric_columns)), "bad_number")
        .when(has_parse_error("bank_doj"), "bad_date")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", split_csv_fields("line_text"))
        .withColumns(raw_columns)
        .withColumns(
            {
                name: numeric_columns.get(name, raw_field(name))
                for name in _CUSTOMER_SCHEMA.names
            }
        )
        .transform(clean_customers)
        .select(*lines.columns, status.alias("status"), *_CUSTOMER_SCHEMA.names)
    )
