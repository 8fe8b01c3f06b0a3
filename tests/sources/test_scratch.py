"""Tests for staging tables in the shared scratch directory."""

from functools import partial

from hoopmill.concurrency import run_concurrently
from hoopmill.sources.scratch import stage


def test_concurrent_staging_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    sizes = [1, 10, 2_000_000]
    staged_dfs = run_concurrently(
        spark, *[partial(stage, spark.range(size), "trial") for size in sizes]
    )
    assert [df.count() for df in staged_dfs] == sizes
    assert spark.conf.get(config_key) == original_value
