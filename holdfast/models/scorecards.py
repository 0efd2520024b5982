"""The churn risk model: one logistic scorecard for each of five cross-validation folds.

A scorecard's log odds are the sum of one linear spline per feature and a per-region offset. The
terms are defined independently of the labels, so a fold's labels never leak into its scorecard.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit, pmod

from holdfast.operators.logistic import fit_cross_validated
from holdfast.operators.matrices import map_batches
from holdfast.sources.scratch import create_small_dataframe

Knots = Mapping[str, Sequence[float]]

NUM_FOLDS = 5

# Knots of each feature's linear spline. The spline is constant beyond the boundary knots, so that
# outliers have no leverage. Missing values are imputed with the middle knot.
KNOTS = {
    "age": (0, 18, 25, 30, 35, 40, 50, 55, 60, 70, 110),
    "estimated_salary": (0, 40_000, 80_000, 200_000, 1_000_000),
    "credit_score": (300, 580, 670, 740, 850),
    "tenure": (0, 2, 4, 10, 50),
    "balance": (0, 1_000, 100_000, 250_000, 1_000_000),
    "num_of_products": (0, 1, 2, 3, 4),
    "has_cr_card": (0, 1),
    "gender_id": (1, 2),
}

# The ridge penalty is a prior on each coefficient with a standard deviation of about 0.4.
_L2_PENALTY = 6.0


@dataclass(frozen=True)
class Scorecards:
    """Model ``coefficients`` by fold and term, NaN for a fold with no fitted scorecard.

    Each of the ``regions`` has its own offset, as does the null region. Regions not seen during
    training have an offset of zero.
    """

    regions: list[int]
    coefficients: np.ndarray

    @classmethod
    def train(cls, customers_df: DataFrame) -> Self:
        """Fit the scorecards on the labeled customers in a materialized DataFrame."""
        regions_df = customers_df.select("geography_id").dropna().distinct()
        regions = sorted(row.geography_id for row in regions_df.collect())
        fold_models = fit_cross_validated(
            customers_df.where(col("exited").isin(0, 1)),
            "exited",
            impute_features(),
            ramps,
            fold=_fold_id(),
            folds=NUM_FOLDS,
            group=_region_index(regions),
            groups=len(_region_terms(regions)),
            penalty=_L2_PENALTY,
        )
        nan_model = np.full(len(_term_names(regions)), np.nan)
        return cls(
            regions,
            np.array([nan_model if model is None else model for model in fold_models]),
        )

    @classmethod
    def from_table(cls, models_df: DataFrame) -> Self:
        """Load scorecards from ``to_table`` output. Raises ``ValueError`` if the terms differ."""
        stored = {(row.fold, row.term): row.coefficient for row in models_df.collect()}
        region_matches = (re.fullmatch(r"region (-?\d+)", term) for _, term in stored)
        regions = sorted({int(match[1]) for match in region_matches if match})
        expected_keys = [
            (fold, term) for fold in range(NUM_FOLDS) for term in _term_names(regions)
        ]
        if stored.keys() != set(expected_keys):
            raise ValueError("The stored models have other terms. Train them again.")
        return cls(
            regions,
            np.array([stored[key] for key in expected_keys]).reshape(NUM_FOLDS, -1),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``fold`` and ``term``, with its ``coefficient`` in log odds."""
        rows = [
            (fold, term, coefficient)
            for fold, scorecard in enumerate(self.coefficients.tolist())
            for term, coefficient in zip(_term_names(self.regions), scorecard)
        ]
        return create_small_dataframe(
            spark, rows, "fold int, term string, coefficient double"
        )

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add each customer's ``fold`` and the ``risk`` predicted by that fold's scorecard."""
        slopes, offsets = np.hsplit(
            self.coefficients, [-len(_region_terms(self.regions))]
        )

        def predict_risk(batch: np.ndarray) -> np.ndarray:
            fold, region_index = batch[:, :2].T.astype(int)
            log_odds = offsets[fold, region_index] + (
                slopes[fold] * ramps(batch[:, 2:])
            ).sum(axis=1)
            return 1 / (1 + np.exp(-log_odds))

        risk = map_batches(
            [_fold_id(), _region_index(self.regions), *impute_features()], predict_risk
        )
        return customers_df.withColumns({"fold": _fold_id(), "risk": risk})


def _fold_id() -> Column:
    return pmod("customer_id", lit(NUM_FOLDS)).cast("int")


def _region_terms(regions: list[int]) -> list[str]:
    return ["new region", *(f"region {region}" for region in regions), "null region"]


def _region_index(regions: list[int]) -> Column:
    """Return the index of a customer's region in the region terms."""
    position = array_position(lit(np.array(regions, np.int64)), col("geography_id"))
    return coalesce(position, lit(len(regions) + 1))


def impute_features(knots: Knots = KNOTS) -> list[Column]:
    """Return the feature columns named in ``knots``, with nulls replaced by the middle knot."""
    return [
        coalesce(name, lit(feature_knots[len(feature_knots) // 2]))
        for name, feature_knots in knots.items()
    ]


def ramps(measures: np.ndarray, knots: Knots = KNOTS) -> np.ndarray:
    """Build the linear spline basis: an intercept and a ramp from 0 to 1 per knot interval."""
    terms = [
        np.clip((values - low) / (high - low), 0, 1)
        for values, feature_knots in zip(measures.T, knots.values())
        for low, high in pairwise(feature_knots)
    ]
    return np.array([np.ones(len(measures)), *terms]).T


def _term_names(regions: list[int]) -> list[str]:
    spline_terms = [
        f"{name} {low} to {high}"
        for name in KNOTS
        for low, high in pairwise(KNOTS[name])
    ]
    return ["intercept", *spline_terms, *_region_terms(regions)]
