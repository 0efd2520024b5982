"""Simple single-machine reference implementations used as baselines for the ML jobs."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table with Arrow dtypes so nullable ID columns keep full precision."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas(
        types_mapper=pd.ArrowDtype
    )


def unambiguous_customers(data_dir: str) -> pd.DataFrame:
    """Return numeric columns, indexed by ID, for customers with one distinct row in each table."""
    deduplicated_dfs = (
        read_pandas_table(data_dir, name)
        .dropna(subset="customer_id")
        .drop_duplicates()
        .drop_duplicates("customer_id", keep=False)
        .astype({"customer_id": "int64"})
        .set_index("customer_id")
        for name in ("customerinfo", "churn")
    )
    joined_df = pd.concat(deduplicated_dfs, axis=1, join="inner").drop(
        columns=["surname", "bank_doj"]
    )
    return joined_df.astype("float64[pyarrow]").astype(float).sort_index()


def standardize(values: pd.DataFrame) -> np.ndarray:
    return ((values - values.mean()) / values.std(ddof=0)).to_numpy()


def logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and slopes fitted by iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(features)), features])
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        sqrt_weights = np.sqrt(probs * (1 - probs))
        coefficients += np.linalg.lstsq(
            design * sqrt_weights[:, None], (labels - probs) / sqrt_weights
        )[0]
    return coefficients


def held_out_log_odds(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Return each customer's out-of-fold log odds from 5-fold logistic regression."""
    log_odds = pd.Series(0.0, index=features.index)
    for fold in range(5):
        held_out = features.index % 5 == fold
        scaled = standardize(features.fillna(features[~held_out].mean()))
        intercept, *slopes = logistic_regression(
            scaled[~held_out], labels[~held_out].to_numpy()
        )
        log_odds[held_out] = intercept + scaled[held_out] @ slopes
    return log_odds


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    mean_rank = scores.rank()[labels == 1].mean()
    return (mean_rank - (num_positives + 1) / 2) / (len(labels) - num_positives)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest sum of squared distances over converged runs with k-means++ initialization."""
    rng = np.random.default_rng(7)
    costs = []
    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        previous, assignments = None, squared_distances(points, centroids).argmin(
            axis=1
        )
        while not np.array_equal(previous, assignments):
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
            previous, assignments = assignments, squared_distances(
                points, centroids
            ).argmin(axis=1)
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
