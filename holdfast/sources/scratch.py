"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import configured
from holdfast.sources.files import temporary_folder
from holdfast.sources.tables import write_snapshot

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.holdfast.runFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on one machine without that setting gets a temporary folder. A cluster must name one.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _local_temp_folder()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Provide a scratch folder for the session's jobs and delete it on exit.

    Results that are not published to their own output must be consumed within the ``with`` block.
    """
    with (
        temporary_folder(spark, f"{get_shared_folder(spark)}/holdfast") as folder,
        configured(spark, {_RUN_FOLDER_SETTING: folder}),
    ):
        yield folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    parent = (
        spark.conf.get(_RUN_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/holdfast"
    )
    return f"{parent}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows column pruning on
    later reads and gives the planner accurate size statistics for choosing broadcast joins.
    """
    return write_snapshot(df, new_scratch_path(df.sparkSession), compression)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side values via Arrow, avoiding a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    values_by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values_by_column), schema).coalesce(1)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="holdfast-")
