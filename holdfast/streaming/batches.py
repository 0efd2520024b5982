"""Exactly-once micro-batch processing for streaming jobs.

Updates and their duplicates can arrive arbitrarily late, so a watermark would drop valid rows, and
without one the state on the executors would grow unbounded. Jobs persist their state in the
versioned store instead. Each micro-batch publishes all of its tables as one version, and a batch
that Spark replays after a restart is skipped if its version is already published.

Each micro-batch runs as regular batch DataFrame code, so duplicates are reduced before the shuffle
and adaptive query execution splits skewed keys. Spark does neither for streaming deduplication and
joins.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, lit, sequence, transform

from holdfast.session import configured
from holdfast.sources.files import exists
from holdfast.sources.increments import Increment, narrowed_to
from holdfast.sources.store import Store
from holdfast.streaming.feeds import Pace


@dataclass(frozen=True)
class MicroBatch(Increment):
    """A micro-batch's rows, the version it writes to, and the previously published versions."""

    rows: DataFrame

    def stored_near(
        self, name: str, date_column: str, df: DataFrame, margin_days: int = 0
    ) -> DataFrame:
        """Return a superset of the stored rows dated within ``margin_days`` of a row in ``df``."""
        offsets = sequence(lit(-margin_days), lit(margin_days))
        date_range = transform(offsets, lambda offset: date_add(date_column, offset))
        dates = (
            df.select(date_column)
            .distinct()
            .select(explode(date_range).alias(date_column))
        )
        return narrowed_to(self.stored(name), dates)

    def append_unseen(
        self, name: str, updates: DataFrame, by: str = "sent_day"
    ) -> DataFrame:
        """Deduplicate the updates, then append and return those not already in the table.

        Duplicates have the same value in the ``by`` column, so it is used to prune the stored rows.
        """
        new_updates = updates.distinct()
        if self.earlier:
            stored_updates = narrowed_to(self.stored(name), updates.select(by))
            new_updates = new_updates.join(
                stored_updates, "update_id", "left_anti"
            ).select(updates.columns)
        return self.append(name, new_updates, by)

    def add_to_totals(
        self, name: str, deltas: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add the non-key columns of ``deltas`` to a small table of running totals per key."""
        if self.earlier:
            deltas = deltas.unionByName(self.earlier[-1].read(name))
        sums = (
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in keys
        )
        return self.version.write(name, deltas.groupBy(*keys).agg(*sums))


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[MicroBatch], None],
    trigger_config: Pace,
    output_mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the store's checkpoint.

    ``output_mode`` is passed to the stream writer. ``spark_conf`` applies to this query only.
    """
    checkpoint = f"{store.location}/_checkpoint"
    published = store.versions()
    if published and not exists(store.spark, checkpoint):
        raise RuntimeError(
            f"{store.location} has tables but no checkpoint to resume them from."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        version_number = batch_id + 1
        if published and published[-1].number >= version_number:
            return
        with store.publish_as(version_number) as version:
            process_batch(MicroBatch(store, tuple(published), version, batch_df))
        published.append(version)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with configured(store.spark, spark_conf or {}):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not published:
        # No input files have arrived yet. Publish empty tables so that reads do not fail.
        publish_batch(store.spark.createDataFrame([], stream.schema), batch_id=-1)
