"""Test churn predictions against outcomes observed after the cutoff date."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from holdfast.models.outlook import predict_exits_ahead
from holdfast.sources.tables import scan_table
from tests.support import brute_force
from tests.support.compare import sorted_rows
from tests.support.tables import account_update, day

CUTOFF_DAY = 274


def test_predictions_outperform_update_count_baseline_without_leakage(
    spark, sample_tables
):
    # This scale factor has about 1,000 churned customers, needed to detect an AUC gain of 0.01.
    data_dir = f"{sample_tables}/sf0.1"
    scores = (
        predict_exits_ahead(spark, data_dir)
        .orderBy("customer_id")
        .toArrow()
        .to_pandas()
    )
    baseline_auc = brute_force.roc_auc(scores.earlier_updates, scores.is_leaver)
    assert brute_force.roc_auc(scores.risk, scores.is_leaver) > baseline_auc + 0.01
    assert 0.5 < scores.risk.mean() / scores.is_leaver.mean() < 2

    tables = {
        name: scan_table(spark, data_dir, name) for name in ("customerinfo", "churn")
    }
    updates_df = scan_table(spark, data_dir, "churn_updates")
    tables["churn_updates"] = updates_df.where(col("changed_at") < day(CUTOFF_DAY))
    pre_cutoff_scores = sorted_rows(
        predict_exits_ahead(spark, tables), "customer_id", "risk"
    )
    assert np.allclose([risk for _, risk in pre_cutoff_scores], scores.risk)


def test_prediction_window_starts_at_cutoff_inclusive(spark, bank):
    exit_times = [
        day(CUTOFF_DAY, microseconds=-1),
        day(CUTOFF_DAY),
        day(CUTOFF_DAY + 90),
    ]
    updates = [account_update(n, n, day(CUTOFF_DAY - 1)) for n in range(3)] * 2
    updates += [
        account_update(10 + n, n, ts, exited=1) for n, ts in enumerate(exit_times)
    ]
    scores_df = predict_exits_ahead(spark, bank(churn_updates=updates))
    assert sorted_rows(scores_df) == [(1, 1, True, 0.5), (2, 1, False, 0.5)]
