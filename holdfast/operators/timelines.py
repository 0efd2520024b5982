"""Skew-tolerant window functions over each customer's events.

A plain window sends all of a customer's events to one task, and a pooled account can make up a
third of a feed. The few hot customers are therefore split off and range-partitioned into slices of
consecutive events. Each slice is its own window partition and gets values from the other slices
through one summary row per slice. All other customers use a plain window and a single shuffle.

The task count scales with the event count, so a larger feed needs no more memory per task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from holdfast.operators.changefeed import UPDATE_ORDER_COLUMNS
from holdfast.operators.skew import (
    find_hot_keys,
    repartition_by_keys,
    get_shuffle_partitions,
    override_shuffle_partitions,
    estimate_task_count,
)
from holdfast.sources.scratch import materialize

_SLICE = "_slice"

Side = Literal["before", "after"]


@dataclass(frozen=True)
class NearestValue:
    """The nearest non-null value of a column among the preceding or following events."""

    column: str
    side: Side

    def over(self, partition: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression for a single window partition."""
        offset_function = "lag" if self.side == "before" else "lead"
        window = Window.partitionBy(*partition).orderBy(*order)
        return expr(f"{offset_function}({self.column}) IGNORE NULLS").over(window)

    def summary(self, order: Sequence[str]) -> Column:
        """Aggregate a slice to its last (``before``) or first (``after``) non-null value."""
        aggregate = max_by if self.side == "before" else min_by
        return aggregate(self.column, when(isnotnull(self.column), struct(*order)))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice values into the result for the full timeline."""
        return coalesce(within_slice, across_slices)


@dataclass(frozen=True)
class MaxValue:
    """The maximum value of a column among the preceding or following events."""

    column: str
    side: Side

    def over(self, partition: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression for a single window partition.

        Following events are read as preceding events in reverse order, because Spark takes
        quadratic time for an unbounded following frame.
        """
        direction = asc if self.side == "before" else desc
        window = Window.partitionBy(*partition).orderBy(*map(direction, order))
        return F.max(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order: Sequence[str]) -> Column:
        """Aggregate a slice to its maximum value."""
        return F.max(self.column)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice values into the result for the full timeline."""
        return greatest(within_slice, across_slices)


@dataclass(frozen=True)
class Timelines:
    """Ordered events per customer. Results do not depend on which customers are treated as hot."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    busy: DataFrame | None
    tasks: int
    busy_tasks: int = 1

    @classmethod
    def of(
        cls,
        events: DataFrame,
        order: Sequence[str] = UPDATE_ORDER_COLUMNS,
        within: Sequence[str] = (),
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ) -> Self:
        """Build timelines from the events that have a non-null ``customer_id``.

        This scans the ids, so ``events`` should be materialized. ``prepare`` must process each
        customer's events independently and leave no ties in ``order``; by default it drops exact
        duplicates. The ``within`` columns are additional window partition keys.
        """
        partition_keys = ("customer_id", *within)
        events = events.where(isnotnull("customer_id"))
        tasks = estimate_task_count(events)
        hot_ids = sorted(find_hot_keys(events, "customer_id", tasks))
        is_hot = col("customer_id").isin(hot_ids)
        non_hot_events = prepare(
            repartition_by_keys(events.where(~is_hot), tasks, "customer_id")
        )
        if not hot_ids:
            return cls(partition_keys, tuple(order), non_hot_events, None, tasks)
        num_slices = max(get_shuffle_partitions(events.sparkSession), tasks)
        hot_events = events.where(is_hot)
        hot_tasks = estimate_task_count(hot_events) if tasks > 1 else 1
        hot_events = prepare(hot_events).repartitionByRange(
            num_slices, *partition_keys, *order
        )
        hot_events = hot_events.withColumn(_SLICE, spark_partition_id())
        return cls(
            partition_keys, tuple(order), non_hot_events, hot_events, tasks, hot_tasks
        )

    def look(self, **specs: NearestValue | MaxValue) -> Self:
        """Add one window column per keyword, computed over the same customer's other events."""
        window_columns = {
            name: spec.over(self.group, self.order) for name, spec in specs.items()
        }
        hot_events = None if self.busy is None else self._look_across_slices(specs)
        return replace(
            self, ordinary=self.ordinary.withColumns(window_columns), busy=hot_events
        )

    def where(self, condition: Column) -> Self:
        """Filter the events. Later ``look`` calls see only the remaining events."""
        hot_events = None if self.busy is None else self.busy.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), busy=hot_events)

    def events(self) -> DataFrame:
        """Return all events, with the columns added so far."""
        if self.busy is None:
            return self.ordinary
        return self.ordinary.unionByName(self.busy.drop(_SLICE))

    def _look_across_slices(
        self, specs: dict[str, NearestValue | MaxValue]
    ) -> DataFrame:
        # Range bounds are sampled, so materialize the slices to keep both reads consistent.
        with override_shuffle_partitions(self.busy.sparkSession, self.busy_tasks):
            sliced = materialize(self.busy)
        keys = [*self.group, _SLICE]
        summaries = sliced.groupBy(*keys).agg(
            *(spec.summary(self.order).alias(name) for name, spec in specs.items())
        )
        cross_slice_columns = {
            name: replace(spec, column=name).over(self.group, [_SLICE])
            for name, spec in specs.items()
        }
        window_columns = {
            name: spec.combine(spec.over(keys, self.order), col(name))
            for name, spec in specs.items()
        }
        repartitioned = repartition_by_keys(sliced, self.tasks, *keys)
        return repartitioned.join(
            summaries.withColumns(cross_slice_columns), keys
        ).withColumns(window_columns)
