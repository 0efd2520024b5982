"""Incremental table writes whose cost scales with the batch size, not the table's history.

An *append-only* table gains rows with each version. Rows are sorted by the lookup column, so
Parquet statistics enable data skipping. Every eighth version also compacts the last eight into one
sorted run, every 64th the last 64, and so on, which keeps the number of runs to read small.

A *keyed* table stores only its changes in most versions and is periodically compacted into a full
snapshot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from holdfast.sources.store import Store, Version
from holdfast.sources.tables import table_path

# A keyed table is compacted after this many versions have stored only their changes.
CHANGES_BEFORE_COMPACTION = 15
RUNS_PER_MERGE = 8
# Maximum number of lookup values to push down as a scan filter. Larger sets would skip little data.
MAX_LOOKUP_VALUES = 1_000

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Increment:
    """An incremental write: the version being written and those published before it."""

    store: Store
    earlier: Sequence[Version]
    version: Version

    def stored(self, name: str, since: int = 0) -> DataFrame:
        """Read the rows appended by earlier versions, skipping the first ``since`` versions.

        At least one version must remain to be read.
        """
        paths, end = [], len(self.earlier)
        while end > since:
            last_version = self.earlier[end - 1]
            span = _compaction_span(end)
            is_compacted = span > 1 and last_version.holds(f"{name}_run")
            paths.append(
                table_path(last_version.path, f"{name}_run" if is_compacted else name)
            )
            end -= span if is_compacted else 1
        return self.store.spark.read.parquet(*paths)

    def append(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Append rows sorted by the lookup column ``by``, and return them as read from storage."""
        appended_df = self.version.write(name, df.sortWithinPartitions(by))
        version_count = len(self.earlier) + 1
        if (span := _compaction_span(version_count)) > 1:
            run_df = appended_df.unionByName(
                self.stored(name, since=version_count - span)
            )
            self.version.write(
                f"{name}_run", run_df.orderBy(by, xxhash64(*run_df.columns))
            )
        return appended_df

    def upsert(
        self, name: str, changes_df: DataFrame, merge: MergeFunction
    ) -> DataFrame | None:
        """Upsert changes into a keyed table, which can be read with ``read_keyed_table``.

        ``merge`` reduces any set of stored and changed rows to the current row for each key.
        Returns the full table if a snapshot was written, otherwise ``None``.
        """
        if not self.compacts(name):
            self.version.write(f"{name}_changes", changes_df)
            return None
        if self.earlier:
            changes_df = merge(
                changes_df.unionByName(
                    read_keyed_table(self.store, name, lambda df: df)
                )
            )
        return self.version.write(name, changes_df)

    def compacts(self, name: str) -> bool:
        """Return whether this version must write a full snapshot of the keyed table."""
        if not self.earlier:
            return True
        return (
            len(versions_since_compaction(self.earlier, name))
            > CHANGES_BEFORE_COMPACTION
        )


def narrowed_to(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to the values in ``keys_df`` using a predicate that can be pushed down.

    ``keys_df`` must contain only the lookup column. If it has more than ``MAX_LOOKUP_VALUES``
    distinct values, ``stored_df`` is returned unfiltered.
    """
    (column,) = keys_df.columns
    values = [value for (value,) in keys_df.distinct().take(MAX_LOOKUP_VALUES + 1)]
    return (
        stored_df
        if len(values) > MAX_LOOKUP_VALUES
        else stored_df.where(col(column).isin(values))
    )


def read_keyed_table(store: Store, name: str, merge: MergeFunction) -> DataFrame:
    """Read the current state of a table maintained by ``Increment.upsert``."""
    snapshot_version, *delta_versions = versions_since_compaction(
        store.versions(), name
    )
    snapshot_df = snapshot_version.read(name)
    return (
        merge(
            snapshot_df.unionByName(store.read_from(delta_versions, f"{name}_changes"))
        )
        if delta_versions
        else snapshot_df
    )


def versions_since_compaction(
    versions: Sequence[Version], name: str
) -> Sequence[Version]:
    """Return the latest version with a full snapshot of the table, followed by all later ones."""
    for index in reversed(range(len(versions))):
        if versions[index].holds(name):
            return versions[index:]
    raise FileNotFoundError(f"No {name} table is published yet.")


def _compaction_span(version_position: int) -> int:
    """Return the number of versions covered by the run written at this 1-based position."""
    span = 1
    while version_position % (span * RUNS_PER_MERGE) == 0:
        span *= RUNS_PER_MERGE
    return span
