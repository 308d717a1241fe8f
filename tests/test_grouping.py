"""Check that high-cardinality aggregations run in partitions of bounded size."""

import re

import pytest
from pyspark.sql import DataFrame

from signalyard.analytics import correlation, profiles, resampling
from signalyard.operators import grouping, series
from signalyard.sources import scratch
from tests.deployment import START_EPOCH, record_calls


@pytest.fixture
def messages(spark, monkeypatch) -> DataFrame:
    """Return one session sized for 80 tasks: two signals with 2,000 points, each sent twice."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    return spark.range(8_000).selectExpr(
        "if(id >= 0, 'a', 'b') AS db_catalog_key",
        "if(id % 2 = 0, 'up', 'down') AS signal_name",
        f"string({int(START_EPOCH) // 60 * 60} + 30 * (id div 4)) AS event_time",
        "string(if(id % 2 = 0, 1, -1) * (id div 4)) AS value",
    )


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return each shuffle's partition count in order, asserting no aggregate precedes the first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rpartition("Exchange hashpartitioning")[2]
    return [
        int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ][::-1]


def test_points_are_deduplicated_in_bounded_partitions(messages):
    points_df = series.to_numeric_points(messages)
    assert get_shuffle_partition_counts(points_df) == [80]
    assert points_df.columns == messages.columns and points_df.count() == 4_000


def test_correlation_inputs_are_averaged_and_aligned_in_bounded_partitions(
    messages, monkeypatch
):
    scratch_calls = record_calls(monkeypatch, scratch, "_stored_at")
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    result_df = correlation.compute_correlations(messages)
    assert get_shuffle_partition_counts(scratch_calls[0][0]) == [80]
    assert (
        f", {max(20, parallelism)}), REPARTITION"
        in result_df._jdf.queryExecution().toString()
    )
    assert result_df.collect() == [("down", "up", 1_000, pytest.approx(-1))]


def test_downsample_deduplicates_and_aggregates_in_one_shuffle(messages):
    downsampled_df = resampling.downsample(messages)
    assert get_shuffle_partition_counts(downsampled_df) == [80]
    start_time = int(START_EPOCH) // 60 * 60
    assert sorted(downsampled_df.filter("signal_name = 'down'").collect()) == [
        ("a", "down", start_time + 30 * n, 2, -n - 1, -n, -n - 0.5, -n, -n - 1)
        for n in range(0, 2_000, 2)
    ]


def test_downsample_splits_long_interval_across_partitions(messages):
    downsampled_df = resampling.downsample(messages, 10**9, "slot")
    assert len(get_shuffle_partition_counts(downsampled_df)) == 2
    assert (
        downsampled_df.select("slot", "point_count").collect() == [(10**9, 2_000)] * 2
    )


def test_distinct_messages_of_single_session_are_counted_in_bounded_partitions(
    messages,
):
    summary_df = profiles.summarize_sessions(messages)
    assert get_shuffle_partition_counts(summary_df)[0] == 80
    start_time = int(START_EPOCH) // 60 * 60
    assert summary_df.collect() == [
        ("a", 8_000, 4_000, 2, start_time, start_time + 59_970, 59_970, 0)
    ]
