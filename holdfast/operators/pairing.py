"""Customer-account joins on a non-unique join key.

Reports are defined over *pairs*: every customer row with every account row of the same id. Ids
are not unique, and a placeholder id can cover a large share of either table, so the many-to-many
join could take quadratic time. Instead, one side is pre-aggregated to subtotals per id, which
Spark does before the shuffle. The other side is joined to those subtotals, and their sum over the
joined rows equals the sum over all pairs. If an id could have many subtotals, both sides are
pre-aggregated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column
from holdfast.operators.skew import (
    find_hot_keys,
    repartition_by_keys,
    salted_join,
    estimate_task_count,
)
from holdfast.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class SubtotalSpec:
    """The per-customer account aggregates that a report requires.

    ``measures`` maps names to SQL aggregates, computed over the accounts that match ``where`` and
    grouped by ``labels``. A report may only sum or merge them, take their min or max, or count
    distinct values, so that additional grouping columns do not change its result.
    """

    measures: Mapping[str, str]
    where: str = "true"
    labels: Sequence[ColumnOrName] = ()

    def of(self, accounts: DataFrame) -> DataFrame:
        """Compute the subtotals for an account table."""
        aggregates = {name: expr(measure) for name, measure in self.measures.items()}
        return aggregate_per_customer(
            accounts.where(self.where), *self.labels, **aggregates
        )


class SharedJoin:
    """A materialized join of customers to their account subtotals, shared by several reports."""

    def __init__(
        self, customers: DataFrame, accounts: DataFrame, specs: Sequence[SubtotalSpec]
    ):
        self._numbers = {repr(spec): index for index, spec in enumerate(specs)}
        aggregates = {
            f"{name}_{index}": expr(f"{measure} FILTER (WHERE {spec.where})")
            for index, spec in enumerate(specs)
            for name, measure in {**spec.measures, "matches": "count(*)"}.items()
        }
        labels = [label for spec in specs for label in spec.labels]
        joined = _join_wide_subtotals(
            customers,
            accounts,
            lambda rows: aggregate_per_customer(rows, *labels, **aggregates),
        )
        self._rows = materialize(joined, compression="zstd")

    def read(self, spec: SubtotalSpec, how: str) -> DataFrame | None:
        """Return the inner or left join for ``spec``, or None if it was not materialized."""
        index = self._numbers.get(repr(spec))
        if index is None:
            return None
        rows = (
            self._rows
            if how == "left"
            else self._rows.where(col(f"matches_{index}") > 0)
        )
        return rows.withColumnsRenamed(
            {f"{name}_{index}": name for name in spec.measures}
        )


def _join_wide_subtotals(
    customers: DataFrame,
    accounts: DataFrame,
    compute_subtotals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join like ``join_subtotals``, for subtotals that are much wider than an account row.

    Most ids have one account, so pre-aggregating would only increase the shuffle size. They are
    aggregated in the join task instead, and only hot keys are aggregated before the shuffle.
    """
    key = "customer_id"
    tasks = estimate_task_count(customers, accounts)
    ids = customers.select(key).union(accounts.select(key)).where(isnotnull(key))
    hot_ids = sorted(find_hot_keys(ids, key, tasks))
    is_hot = col(key).isin(hot_ids)

    def repartition_non_hot(rows: DataFrame) -> DataFrame:
        return repartition_by_keys(rows.where(isnotnull(key) & ~is_hot), tasks, key)

    joined = repartition_non_hot(customers).join(
        compute_subtotals(repartition_non_hot(accounts)), key, "left"
    )
    if hot_ids:
        hot_subtotals = compute_subtotals(accounts.where(is_hot))
        joined = joined.unionByName(
            join_subtotals(customers.where(is_hot), hot_subtotals, "left")
        )
    return joined.unionByName(customers.where(isnull(key)), allowMissingColumns=True)


def aggregate_per_customer(
    rows: DataFrame, /, *labels: ColumnOrName, **measures: Column
) -> DataFrame:
    """Group by non-null ``customer_id`` and ``labels``, and compute the named aggregates."""
    non_null_rows = rows.where(isnotnull("customer_id"))
    if not measures:
        return non_null_rows.select("customer_id", *labels).distinct()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return non_null_rows.groupBy("customer_id", *labels).agg(*aggregates)


def join_subtotals(
    rows: DataFrame, subtotals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one table's materialized rows to the other's ``aggregate_per_customer`` output."""
    return salted_join(rows, subtotals, "customer_id", how)


def listings(rows: DataFrame, *labels: ColumnOrName) -> DataFrame:
    """Count the rows per id and combination of labels, as the ``listings`` column."""
    return aggregate_per_customer(rows, *labels, listings=count("*"))


def sum_over_pairs(subtotal: ColumnOrName) -> Column:
    """Sum over all pairs by weighting one side's subtotals by the other side's ``listings``."""
    return F.sum(as_column(subtotal) * col("listings"))


def join_customer_accounts(
    customers: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run the many-to-many join, for results that need one row per customer-account pair."""
    return salted_join(customers, accounts, "customer_id", how, both_sides=True)


def find_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return the ids that have more than one row, with their ``row_count``."""
    return aggregate_per_customer(rows, row_count=count("*")).where(
        col("row_count") > 1
    )


def deduplicate_dropping_conflicts(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per id, dropping ids whose rows conflict.

    Full rows are compared only for the few duplicated ids.
    """
    unique_rows, duplicate_rows = _split_by_id_uniqueness(rows)
    values = struct(*(name for name in rows.columns if name != "customer_id"))
    min_max = aggregate_per_customer(
        duplicate_rows, least=F.min(values), greatest=F.max(values)
    )
    consistent_rows = min_max.where(col("least") == col("greatest")).select(
        "customer_id", "least.*"
    )
    return unique_rows.drop("row_count").unionByName(consistent_rows)


def deduplicate_by_mode(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per id, with the original ``row_count``.

    Each column takes the id's most frequent non-null value. Ties go to the smallest value.
    """
    unique_rows, duplicate_rows = _split_by_id_uniqueness(rows)
    columns = [name for name in rows.columns if name != "customer_id"]

    def select_mode(column: str) -> Column:
        sort_key = when(isnotnull(column), struct(-col("votes"), column))
        return min_by(column, sort_key).alias(column)

    group_keys = ["customer_id", "row_count"]
    modes = (
        duplicate_rows.groupingSets(
            [[*group_keys, column] for column in columns], *group_keys, *columns
        )
        .agg(count("*").alias("votes"))
        .groupBy(*group_keys)
        .agg(*map(select_mode, columns))
    )
    return unique_rows.unionByName(modes)


def _split_by_id_uniqueness(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with unique ids and those with duplicated ids, adding ``row_count``.

    The counts of the few hot keys are broadcast, so their rows are not shuffled.
    """
    rows = rows.where(isnotnull("customer_id"))
    duplicate_ids = materialize(find_duplicate_ids(rows))
    is_hot = col("customer_id").isin(sorted(find_hot_keys(rows, "customer_id")))
    hot_rows = rows.where(is_hot).join(
        broadcast(duplicate_ids.where(is_hot)), "customer_id", "left"
    )
    with_counts = (
        rows.where(~is_hot).join(duplicate_ids, "customer_id", "left").union(hot_rows)
    )
    unique_rows = with_counts.where(isnull("row_count")).fillna({"row_count": 1})
    return unique_rows, with_counts.where(isnotnull("row_count"))


def single_value_or_null(value: ColumnOrName) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if there are several."""
    return when(F.min(value) == F.max(value), F.min(value))
