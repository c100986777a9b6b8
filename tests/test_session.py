"""Test Spark session config overrides and concurrent actions."""

import time
from contextlib import ExitStack

import pytest

from wardlake.session import overridden, run_concurrently


def test_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1k",
    }
    with pytest.raises(KeyError), overridden(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_overlapping_overrides_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    with ExitStack() as outer_stack:
        outer_stack.enter_context(overridden(spark, {key: "3"}))
        with overridden(spark, {key: "5"}):
            outer_stack.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert finished


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(spark, [lambda: sc.getLocalProperty("owner")]) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty("owner", None)
