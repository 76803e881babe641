"""Tests for running steps concurrently."""

from __future__ import annotations

import time

import pytest

from feedweir.session import in_background, run_concurrently


def test_concurrent_steps_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark,
            lambda: time.sleep(0.1),
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [None, "nightly"]


def test_exception_is_raised_only_after_all_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        submit(divmod, 1, 0)
        submit(lambda: completed.append(time.sleep(0.2)))
    assert completed
