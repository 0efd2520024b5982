"""Tests for running Spark jobs concurrently."""

from threading import Barrier

import pytest

from holdfast.concurrency import map_concurrently, run_concurrently


def test_jobs_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=60)

    def double(number: int) -> int:
        start_barrier.wait()
        return 2 * number

    assert list(map_concurrently(spark, double, [3, 1, 2]).items()) == [
        (3, 6),
        (1, 2),
        (2, 4),
    ]


def test_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_jobs_inherit_caller_job_group_for_cancellation(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)
