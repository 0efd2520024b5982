"""Atomic publishing of Parquet tables: readers see all of a run's tables or none of them.

Each run writes its tables to its own directory, then commits by creating an empty marker file::

    output/00000001-3f9c27d1/accounts.parquet
    output/_published/00000001-3f9c27d1

Readers discover versions only through markers, so partial output from a failed run is never
visible. Nothing is overwritten, renamed or deleted. A store assumes a single writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import map_concurrently
from holdfast.sources.files import (
    create_empty_file,
    exists,
    list_folder,
    list_names_with_prefix,
)
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import table_path, write_snapshot

logger = logging.getLogger(__name__)

_MARKER_FOLDER = "_published"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The tables written by one run. ``path`` can be passed to any job as its source.

    ``attempts`` lists the directories of failed runs for this version that had the same inputs.
    """

    spark: SparkSession
    number: int
    path: str
    attempts: Sequence[str] = field(default=(), compare=False)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        return write_snapshot(df, table_path(self.path, name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.parquet(table_path(self.path, name))

    def holds(self, name: str) -> bool:
        """Return whether the table exists in this version."""
        return exists(self.spark, table_path(self.path, name))

    def salvage(self, name: str) -> DataFrame | None:
        """Recover the table from a failed attempt, or return None if none finished writing it."""
        for path in (table_path(attempt, name) for attempt in self.attempts):
            if exists(self.spark, f"{path}/_SUCCESS"):
                return self.spark.read.parquet(path)
        return None


class Store:
    """Versioned table storage. The location defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else new_scratch_path(spark)
        )

    def versions(self) -> list[Version]:
        """List all published versions, oldest first."""
        marker_names = list_folder(self.spark, f"{self.location}/{_MARKER_FOLDER}")
        versions = [
            Version(self.spark, int(match["number"]), f"{self.location}/{name}")
            for name in marker_names
            if (match := _VERSION_NAME_PATTERN.fullmatch(name))
        ]
        return sorted(versions, key=lambda version: version.number)

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, name: str) -> DataFrame:
        """Read a snapshot table from the latest version."""
        return self.read_from(self.versions()[-1:], name)

    def read_appended(self, name: str) -> DataFrame:
        """Read an append-only table across all versions."""
        return self.read_from(self.versions(), name)

    def read_from(self, versions: Sequence[Version], name: str) -> DataFrame:
        """Read a table from the given versions in a single scan."""
        if not versions:
            raise FileNotFoundError(
                f"No {name} table is published under {self.location}."
            )
        return self.spark.read.parquet(
            *(table_path(version.path, name) for version in versions)
        )

    def publish(self, input_digest: str = "") -> AbstractContextManager[Version]:
        """Open a new version for writing and publish it if the block exits without an error.

        Runs with the same hexadecimal ``input_digest`` can recover each other's tables.
        """
        previous = self.latest()
        return self.publish_as(previous.number + 1 if previous else 1, input_digest)

    @contextmanager
    def publish_as(
        self, version_number: int, input_digest: str = ""
    ) -> Iterator[Version]:
        """Like ``publish``, but take an explicit version number to avoid listing all versions."""
        marker_dir = f"{self.location}/{_MARKER_FOLDER}"
        prefix = f"{version_number:08}-"
        attempt_names = (
            list_names_with_prefix(self.spark, self.location, prefix + input_digest)
            if input_digest
            else []
        )
        attempt_paths = [f"{self.location}/{attempt}" for attempt in attempt_names]
        name = prefix + input_digest + uuid.uuid4().hex[:8]
        yield Version(
            self.spark, version_number, f"{self.location}/{name}", attempt_paths
        )
        if list_names_with_prefix(self.spark, marker_dir, prefix):
            raise RuntimeError(
                f"Another run published to {self.location} in the meantime."
            )
        create_empty_file(self.spark, f"{marker_dir}/{name}")
        logger.info("Published %s/%s", self.location, name)
