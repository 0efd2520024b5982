"""Pearson correlations over a many-to-many join, without materializing the joined row pairs.

One table is pre-aggregated per id to a count, means and covariances. Joining that aggregate to a
row of the other table gives a *cell*, which represents as many pairs as were counted. Cells are
pooled as in Chan, Golub and LeVeque (1979): total variance is the within-cell variance plus the
between-cell variance. All sums are centred, so large values with low variance lose no precision.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    sqrt,
    try_divide,
    when,
)

from holdfast.operators.pairing import SubtotalSpec, join_subtotals

ColumnPair = tuple[str, str]

_RESULT_KEY_COLUMNS = ("population", "column_a", "column_b")


def compute_pair_correlations(
    left_df: DataFrame,
    right_df: DataFrame,
    column_pairs: Sequence[ColumnPair],
    populations: Mapping[str, str],
) -> DataFrame:
    """Correlate numeric columns of either table, in populations given as filters on ``left_df``.

    Returns ``population``, ``column_a``, ``column_b``, ``pair_count`` and the unrounded
    ``correlation`` over the pairs in which both columns are non-null. The correlation is null if
    either column is constant, and the row is omitted if there is no such pair. ``right_df`` is
    pre-aggregated, so it should be the table with fewer of the columns.
    """
    aggregated_cols = [
        name
        for name in _distinct_column_names(column_pairs)
        if name in right_df.columns
    ]
    cells_df = join_subtotals(
        left_df, moments(aggregated_cols, column_pairs).of(right_df)
    )
    return compute_cell_correlations(
        cells_df, aggregated_cols, column_pairs, populations
    )


def moments(
    measures: Sequence[str], column_pairs: Sequence[ColumnPair], where: str = "true"
) -> SubtotalSpec:
    """Build a spec for the row count, means, ranges and covariances per id and null pattern."""
    covariance_pairs = [(name, name) for name in measures]
    covariance_pairs += [
        (a, b) for a, b in column_pairs if a in measures and b in measures
    ]
    # Rows with a null in a column that every pair uses never contribute, so filter them out. With a
    # single measure this leaves the id as the only group key, so the join can reuse the shuffle.
    required_cols = [
        name for name in measures if all(name in pair for pair in column_pairs)
    ]
    return SubtotalSpec(
        {
            "weight": "count(*)",
            **{
                f"covariance_{a}_{b}": f"covar_pop({a}, {b})"
                for a, b in covariance_pairs
            },
            **{f"{name}_low": f"min(double({name}))" for name in measures},
            **{f"{name}_high": f"max(double({name}))" for name in measures},
            **{name: f"avg(double({name}))" for name in measures},
        },
        " AND ".join(
            [f"({where})", *(f"{name} IS NOT NULL" for name in required_cols)]
        ),
        _null_indicators([name for name in measures if name not in required_cols]),
    )


def compute_cell_correlations(
    cells_df: DataFrame,
    aggregated_cols: Sequence[str],
    column_pairs: Sequence[ColumnPair],
    populations: Mapping[str, str],
) -> DataFrame:
    """Like ``compute_pair_correlations``, for rows already joined to their ``moments``."""
    # Spark's covariance does not support weights, so first group cells by weight and null pattern.
    # Pre-aggregating n rows yields at most sqrt(2n) distinct weights.
    weight_classes_df = cells_df.groupBy(
        "weight",
        *_null_indicators(_distinct_column_names(column_pairs)),
        *(
            expr(predicate).alias(f"is_{name}")
            for name, predicate in populations.items()
        ),
    ).agg(
        (count("*") * col("weight")).alias("pairs"),
        array(
            *(_weight_class_moments(a, b, aggregated_cols) for a, b in column_pairs)
        ).alias("moments"),
    )
    matched_populations = array(
        *(when(col(f"is_{name}"), name) for name in populations)
    )
    return _pool_moments(
        weight_classes_df.select(
            "pairs", "moments", explode(matched_populations).alias("population")
        )
        .select("population", "pairs", inline("moments"))
        .where("population IS NOT NULL AND covariance IS NOT NULL")
    )


def _null_indicators(measures: Sequence[str]) -> list[Column]:
    return [isnull(name).alias(f"lacks_{name}") for name in measures]


def _distinct_column_names(column_pairs: Sequence[ColumnPair]) -> list[str]:
    return list(dict.fromkeys(name for pair in column_pairs for name in pair))


def _weight_class_moments(
    col_a: str, col_b: str, aggregated_cols: Sequence[str]
) -> Column:
    """Aggregate the moments of two columns over the pairs in cells of equal weight."""

    def covariance_sql(first: str, second: str) -> str:
        between_cells = f"covar_pop({first}, {second})"
        if first in aggregated_cols and second in aggregated_cols:
            return f"{between_cells} + avg(covariance_{first}_{second})"
        return between_cells

    def stats_sql(name: str) -> str:
        min_col, max_col = (
            (f"{name}_low", f"{name}_high") if name in aggregated_cols else (name, name)
        )
        return (
            f"struct(avg(double({name})) AS mean, {covariance_sql(name, name)} AS variance, "
            f"double(min({min_col})) AS low, double(max({max_col})) AS high)"
        )

    return expr(
        f"struct('{col_a}' AS column_a, '{col_b}' AS column_b, {stats_sql(col_a)} AS x, {stats_sql(col_b)} AS y, "
        f"{covariance_sql(col_a, col_b)} AS covariance)"
    )


def _pool_moments(weight_classes_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_RESULT_KEY_COLUMNS)
    pair_count = col("pairs")

    def deviation_from_pooled_mean(axis: str) -> Column:
        mean = col(f"{axis}.mean")
        return mean - F.sum(pair_count * mean).over(window) / F.sum(pair_count).over(
            window
        )

    def comoment(within_col: str, deviation_a: str, deviation_b: str) -> Column:
        return F.sum(
            pair_count * (col(within_col) + col(deviation_a) * col(deviation_b))
        )

    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    denominator = sqrt(
        comoment("x.variance", "dx", "dx") * comoment("y.variance", "dy", "dy")
    )
    correlation = try_divide(comoment("covariance", "dx", "dy"), denominator)
    return (
        weight_classes_df.withColumns(
            {
                "dx": deviation_from_pooled_mean("x"),
                "dy": deviation_from_pooled_mean("y"),
            }
        )
        .groupBy(*_RESULT_KEY_COLUMNS)
        .agg(
            F.sum(pair_count).alias("pair_count"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
