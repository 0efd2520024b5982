"""Streaming Parquet file sources for the bank's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.dates import utc_day
from holdfast.sources.files import exists, list_folder
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import scan_table, table_path


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. The default processes all available files in one batch and stops.

    Set ``every`` to an interval such as ``"15 minutes"`` to poll for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP_TRIGGER = Pace()


def read_table_stream(
    spark: SparkSession, directory: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream with the declared schema."""
    path = table_path(directory, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {name} table in {directory}.")
    if any(not entry.startswith((".", "_")) for entry in list_folder(spark, path)):
        # Validate the schema up front: a stream would silently read a missing column as null.
        scan_table(spark, directory, name)
    return read_parquet_stream(spark, path, SCHEMAS[name], trigger_config)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, trigger_config: Pace
) -> DataFrame:
    """Read a single Parquet file or a directory of them as a stream."""
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Spark only streams directories and globs. The braces form a glob that also matches a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_change_feed(
    spark: SparkSession, directory: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read a change feed as a stream, adding the UTC date columns used to look up stored rows."""
    date_columns = {
        "changed_day": utc_day("changed_at"),
        "sent_day": utc_day("sent_at"),
    }
    return read_table_stream(spark, directory, name, trigger_config).withColumns(
        date_columns
    )
