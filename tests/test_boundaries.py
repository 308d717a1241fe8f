"""Boundary condition tests with hand-computed expected values."""

import pytest

from signalyard.analytics import episodes, resampling
from signalyard.operators.multiset import align_to_schema
from tests.deployment import MESSAGE_SCHEMA, START_EPOCH, frame

# Points straddle an hour boundary, where a time series is split into blocks.
BASE_EPOCH = START_EPOCH + 3600 - 60


def messages(spark, **signals):
    rows = [
        ("a", name, f"{BASE_EPOCH + seconds:.3f}", str(value))
        for name, points in signals.items()
        for seconds, value in points.items()
    ]
    return frame(spark, rows, MESSAGE_SCHEMA)


def test_forward_fills_for_at_most_120_seconds(spark):
    messages_df = messages(
        spark, speed={-0.001: 1, 0: 2, 120: 3, 120.001: 4}, rpm={0: 900}
    )
    wide_df = resampling.align_wide(messages_df, "speed", ["rpm"]).select(
        "speed", "rpm"
    )
    assert dict(wide_df.collect()) == {1: None, 2: 900, 3: 900, 4: None}


def test_interpolates_gaps_of_at_most_120_seconds(spark):
    messages_df = messages(spark, speed={0: 0, 120: 40, 240.001: 99})
    grid = resampling.interpolate(messages_df).select("grid_time", "value").collect()
    assert {time - BASE_EPOCH: value for time, value in grid} == {
        0: 0,
        30: 10,
        60: 20,
        90: 30,
        120: 40,
    }
    means = resampling.compute_time_weighted_means(messages_df).first()
    assert (means.segment_count, means.covered_seconds, means.integral) == (
        1,
        120,
        2400,
    )


def test_episode_spans_30_second_gap_and_threshold_is_exclusive(spark):
    points = {
        0: 120,
        10: 121,
        40: 130,
        70: 122,
        100.001: 140,
        110: 150,
        120: 120,
        130: 160,
    }
    episodes_df = episodes.find_episodes_above(
        messages(spark, speed=points), "speed", 120
    )
    rows = sorted(
        episodes_df.select(
            "start_time", "end_time", "point_count", "peak_value"
        ).collect()
    )
    assert [
        (round(start - BASE_EPOCH, 3), end - BASE_EPOCH, n, peak)
        for start, end, n, peak in rows
    ] == [
        (10, 70, 3, 130),
        (100.001, 110, 2, 150),
    ]


def test_fault_context_window_bounds_are_inclusive(spark):
    points = {-10.001: 1000, -10: 1, 50: 2, 80: 6, 80.001: 1000}
    (row,) = episodes.summarize_trigger_context(
        messages(spark, fault_code={50: "P1"}, rpm=points)
    ).collect()
    assert (row.point_count, row.min_value, row.max_value) == (3, 1, 6)
    assert row.mean_value == pytest.approx(3)


def test_aligns_ledger_to_catalog_schema_by_column_name(spark):
    catalog_df = frame(spark, [], "id string, path string, size string, note string")
    ledger_df = frame(
        spark,
        [("3", "x", "a", "a.avro")],
        "size string, old string, id string, path string",
    )
    assert align_to_schema(ledger_df, catalog_df).columns == catalog_df.columns
    assert align_to_schema(ledger_df, catalog_df).collect() == [
        ("a", "a.avro", "3", None)
    ]
