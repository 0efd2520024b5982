"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the entry names in a folder that start with an alphanumeric prefix.

    Filtering runs in the JVM, so only matching names are transferred to Python.
    """
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path, glob_filter)
    ]


def compute_listing_digest(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a hex digest that changes if a file under the locations is added, removed or modified.

    The digest covers file paths, sizes and modification times. File contents are not read.
    """
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    (digest,) = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/run-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise OSError(f"Cannot make the new folder {folder}.")
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
