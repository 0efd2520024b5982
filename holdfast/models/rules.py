"""Interpretable rules that identify high-churn customer segments.

Spark aggregates customers into a fixed-size histogram: counts by age bin, number of products,
balance bin and region. Every conjunction of one range per dimension is scored exactly from those
counts. Rules are chosen by sequential covering: select the best candidate, remove the customers
it covers, and repeat.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.bank import Bank
from holdfast.functions.ratios import percent
from holdfast.models.features import model_customers
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source

# Candidate split points for each feature, chosen to be easy to read in a campaign brief.
THRESHOLDS = {
    "age": (25, 30, 35, 40, 45, 50, 55, 60, 65, 70),
    "num_of_products": (2, 3, 4),
    "balance": (0, 1, 25_000, 50_000, 75_000, 100_000, 150_000, 200_000),
}

# Minimum share of all customers a rule must newly cover, so at most 100 regions qualify alone.
MIN_SUPPORT = 0.01
# One in five customers is held out of the search, to check that the rules generalize.
HOLDOUT_MODULUS = 5

# Log-likelihood penalty for each value in a rule, to avoid overfitting.
_CONDITION_PENALTY = 4.0


@dataclass(frozen=True)
class _HistogramAxis:
    """A dimension of the histogram.

    Each candidate has a list of SQL predicates in ``conditions``, a boolean mask of the bins it
    covers in ``takes``, and the number of values its predicates reference in ``lengths``.
    """

    bin: Column
    conditions: list[list[str]]
    takes: np.ndarray
    lengths: list[int]


def learn_churn_rules(
    spark: SparkSession, source: Source, max_rules: int = 5, max_regions: int = 12
) -> DataFrame:
    """Learn up to ``max_rules`` rules, each an SQL predicate on age, region, products and balance.

    ``customers``, ``churned``, ``churn_rate`` and ``lift`` describe all labeled customers who
    match the rule, and ``added_customers`` counts those who match no earlier rule. The
    ``holdout`` metrics cover customers excluded from rule selection. For readability, a rule
    lists at most ``max_regions`` regions.
    """
    is_holdout = pmod(xxhash64("customer_id"), lit(HOLDOUT_MODULUS)) == 0
    # All customers in a cell match the same rules, so the minimum values can represent the cell.
    cells_df = materialize(
        model_customers(Bank(spark, source))
        .where(col("exited").isin(0, 1))
        .groupBy(
            is_holdout.alias("held_out"),
            "geography_id",
            *(_step(name).alias(f"{name}_step") for name in THRESHOLDS),
        )
        .agg(
            count("*").alias("members"),
            F.sum("exited").alias("leavers"),
            *(F.min(name).alias(name) for name in THRESHOLDS),
        )
    )
    train_df = cells_df.where(~col("held_out"))
    axes = [
        *map(_build_range_axis, THRESHOLDS),
        _build_region_axis(train_df, max_regions),
    ]
    rules = list(
        islice(_iter_best_rules(*_build_histograms(train_df, axes), axes), max_rules)
    )
    return _summarize_rules(rules, cells_df)


def _summarize_rules(rules: Sequence[str], cells_df: DataFrame) -> DataFrame:
    rank = col("rule_rank")
    matched_ranks = array(
        *(when(expr(rule), i) for i, rule in enumerate(rules, start=1))
    )
    base_rate = cells_df.agg(F.sum("leavers") / F.sum("members")).scalar()

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    holdout_customers = sum_if(col("held_out"), "members")
    holdout_rate = percent(sum_if(col("held_out"), "leavers"), holdout_customers, 2)
    return (
        cells_df.withColumn("met", array_compact(matched_ranks.cast("array<int>")))
        .withColumn("rule_rank", explode("met"))
        .withColumn("rule", element_at(lit(rules).cast("array<string>"), rank))
        .groupBy("rule_rank", "rule")
        .agg(
            F.sum("members").alias("customers"),
            F.sum("leavers").alias("churned"),
            percent(F.sum("leavers"), F.sum("members"), 2).alias("churn_rate"),
            sum_if(rank == array_min("met"), "members").alias("added_customers"),
            holdout_customers.alias("holdout_customers"),
            holdout_rate.alias("holdout_churn_rate"),
        )
        .withColumn("lift", col("churned") / col("customers") / base_rate)
        .orderBy("rule_rank")
    )


def _step(name: str) -> Column:
    """Return the bin index: 0 for null, else 1 plus the number of thresholds the value reaches."""
    return zeroifnull(
        1 + sum((col(name) >= edge).cast("int") for edge in THRESHOLDS[name])
    )


def _build_range_axis(name: str) -> _HistogramAxis:
    """Build an axis of all ranges between thresholds. Only the fully unbounded one covers nulls."""
    edges = [None, *THRESHOLDS[name], None]
    bins = np.arange(len(edges))
    conditions, masks = [], []
    for low, high in combinations(range(len(edges)), 2):
        bounds = ((">=", edges[low]), ("<", edges[high]))
        predicates = [f"{name} {op} {edge}" for op, edge in bounds if edge is not None]
        conditions.append(predicates)
        masks.append(
            (bins > low) & (bins <= high) if predicates else np.full(len(bins), True)
        )
    return _HistogramAxis(
        col(f"{name}_step"), conditions, np.array(masks), list(map(len, conditions))
    )


def _build_region_axis(cells_df: DataFrame, max_regions: int) -> _HistogramAxis:
    """Build an axis of candidates: all regions, one that meets ``MIN_SUPPORT``, or the top k.

    The top k regions can be of any size, and are ranked by how many standard errors their churn
    rate is above the base rate. Regions that appear in no candidate share bin 0.
    """
    customer_count = F.sum("members")
    churn_count = F.sum("leavers")
    regions_df = (
        cells_df.where(isnotnull("geography_id"))
        .groupBy("geography_id")
        .agg(customer_count.alias("size"), (churn_count / customer_count).alias("rate"))
        .withColumn(
            "excess", col("rate") - cells_df.agg(churn_count / customer_count).scalar()
        )
    )
    large_regions_df = regions_df.where(
        col("size") >= MIN_SUPPORT * cells_df.agg(customer_count).scalar()
    )
    ranked_df = regions_df.orderBy(desc(col("excess") * sqrt("size")), "geography_id")
    top_regions = [
        row.geography_id for row in ranked_df.take(max_regions) if row.excess > 0
    ]
    candidates = sorted([row.geography_id] for row in large_regions_df.collect())
    candidates += (sorted(top_regions[:k]) for k in range(2, len(top_regions) + 1))

    region_ids = sorted(set().union(*candidates))
    bin_index = array_position(
        lit(region_ids).cast("array<bigint>"), col("geography_id")
    )
    masks = [
        [region in candidate for region in (None, *region_ids)]
        for candidate in candidates
    ]
    return _HistogramAxis(
        zeroifnull(bin_index),
        [[], *([_region_predicate(candidate)] for candidate in candidates)],
        np.array([[True] * (1 + len(region_ids)), *masks]),
        [0, *map(len, candidates)],
    )


def _region_predicate(regions: Sequence[int]) -> str:
    id_list = ", ".join(map(str, regions))
    return (
        f"geography_id = {id_list}"
        if len(regions) == 1
        else f"geography_id IN ({id_list})"
    )


def _build_histograms(
    cells_df: DataFrame, axes: Sequence[_HistogramAxis]
) -> tuple[np.ndarray, np.ndarray]:
    """Return customer counts and churn counts, indexed by the bin on each axis."""
    customer_hist, churn_hist = np.zeros((2, *(axis.takes.shape[1] for axis in axes)))
    counts_df = cells_df.groupBy(*(axis.bin for axis in axes)).sum("members", "leavers")
    for *bins, customer_count, churn_count in counts_df.collect():
        customer_hist[tuple(bins)], churn_hist[tuple(bins)] = (
            customer_count,
            churn_count,
        )
    return customer_hist, churn_hist


def _iter_best_rules(
    customer_hist: np.ndarray, churn_hist: np.ndarray, axes: Sequence[_HistogramAxis]
) -> Iterator[str]:
    """Yield rules with above-average churn, best first, while the penalized score is positive."""
    min_size = MIN_SUPPORT * customer_hist.sum()
    base_rate = churn_hist.sum() / max(customer_hist.sum(), 1)
    rule_lengths = reduce(np.add.outer, (axis.lengths for axis in axes))
    while 0 < base_rate < 1:
        size = _sum_per_rule(customer_hist, axes)
        churned = _sum_per_rule(churn_hist, axes)
        eligible = (size >= min_size) & (churned > base_rate * size)
        score = -_CONDITION_PENALTY * rule_lengths
        score[eligible] += _log_likelihood_ratio(
            size[eligible], churned[eligible], base_rate
        )
        if score.max() <= 0:
            return
        best_rule = list(zip(axes, np.unravel_index(score.argmax(), score.shape)))
        yield " AND ".join(
            predicate for axis, i in best_rule for predicate in axis.conditions[i]
        )
        covered = reduce(np.logical_and.outer, (axis.takes[i] for axis, i in best_rule))
        customer_hist = customer_hist * ~covered
        churn_hist = churn_hist * ~covered


def _sum_per_rule(counts: np.ndarray, axes: Sequence[_HistogramAxis]) -> np.ndarray:
    for axis in axes:
        counts = np.tensordot(counts, axis.takes, axes=(0, 1))
    return counts


def _log_likelihood_ratio(
    size: np.ndarray, churned: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the binomial log-likelihood ratio of each segment's churn rate to the base rate."""
    retained = size - churned
    churned_term = churned * np.log(churned / (size * base_rate))
    return churned_term + retained * np.log(
        np.maximum(retained, 1) / (size * (1 - base_rate))
    )
