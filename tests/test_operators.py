"""Test the distributed operators against sequential reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, input_file_name, lag, spark_partition_id

from signalyard.operators import graphs, partitioning, series
from signalyard.operators.admission import (
    select_admitted_sessions,
    fits_budget,
    rank_sessions,
)
from signalyard.operators.multiset import missing_rows, repeated
from signalyard.operators.ordering import with_position
from signalyard.operators.quantiles import exact_percentiles
from signalyard.sources import scratch
from tests.deployment import START_EPOCH, collect_multiset, frame


def reference_admitted_sessions(sessions, budget):
    total_size, admitted = 0.0, set()
    for key, size in sorted(sessions, key=lambda session: (-session[1], session[0])):
        if total_size >= budget:
            break
        admitted.add(key)
        total_size += size
    return admitted


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test shuffles still use multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("rows_per_range", [1000, 40])
def test_admission_matches_sequential_reference(spark, rows_per_range):
    rng = random.Random(4)
    sessions = [
        (f"s{i}", float(rng.choice([0, 50, 50, rng.randrange(200)])))
        for i in range(300)
    ]
    ranked = rank_sessions(
        frame(spark, sessions, "id string, size double"), len(sessions), rows_per_range
    )
    budgets = [0, 1, 199, 5000, 12_345.5, sum(size for _, size in sessions), 1e13]
    rows = ranked.select("id", "position", *map(fits_budget, budgets)).collect()
    assert sorted(row.position for row in rows) == list(range(1, 301))
    for i, budget in enumerate(budgets):
        assert {row.id for row in rows if row[2 + i]} == reference_admitted_sessions(
            sessions, budget
        )


@pytest.mark.parametrize(
    ("sizes", "budget", "count"),
    [([60, 50, 40], 60, 1), ([60, 50, 1], 61, 2), ([2**24, 1, 1, 1], 2**24 + 2, 3)],
)
def test_budget_is_checked_before_adding_session(spark, sizes, budget, count):
    sessions = frame(
        spark,
        [(f"s{i}", float(size)) for i, size in enumerate(sizes)],
        "id string, size double",
    )
    assert select_admitted_sessions(sessions, len(sizes), budget).count() == count


def test_positions_are_contiguous_when_ties_span_range_partitions(
    spark, many_partitions
):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 9 > 0 THEN string(id) END AS text"
    )
    numbered_df = with_position(df, ["text"])
    sorted_values = sorted(
        (row.text for row in df.collect()), key=lambda text: (text is not None, text)
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted_values, start=1)
    )
    assert (
        numbered_df.filter("text = 'hot'").select(input_file_name()).distinct().count()
        > 1
    )


def test_missing_rows_handles_duplicates_nulls_and_nan(spark):
    expected = frame(
        spark,
        [("a", 1.0)] * 3 + [(None, None)] * 2 + [("n", math.nan)],
        "k string, v double",
    )
    actual = frame(
        spark,
        [(1.0, "a"), (None, None), (math.nan, "n"), (2.0, "extra")],
        "v double, k string",
    )
    assert collect_multiset(missing_rows(expected, actual)) == {
        ("a", 1.0): 2,
        (None, None): 1,
    }


def test_large_repeat_count_is_split_across_tasks(spark, many_partitions):
    df = repeated(
        frame(spark, [("hot", 650_001), ("none", 0)], "k string, n bigint"),
        col("n"),
        ["k"],
    )
    partition_counts = df.groupBy("k", spark_partition_id()).count().collect()
    assert (
        sum(row["count"] for row in partition_counts) == 650_001
        and len(partition_counts) > 1
    )


@pytest.mark.parametrize("rows_to_finish", [0, 10**6])
def test_percentiles_are_exact(spark, rows_to_finish):
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "spread": [rng.uniform(-1e6, 1e9) for _ in range(501)],
        "tight": [10 + rng.randrange(50) * 2**-22 for _ in range(400)],
        "borders": [-8192.0, -0.0, 0.0, 2**-5, 8192.0, 8192.0],
    }
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k string, v double",
    )
    percentiles = {"least": 0, "median": 50, "high": 95, "most": 100}
    expected = {
        (
            key,
            *(
                sorted(values)[max(0, -(-p * len(values) // 100) - 1)]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }
    assert (
        set(
            collect_multiset(
                exact_percentiles(df, "k", "v", percentiles, rows_to_finish)
            )
        )
        == expected
    )


@pytest.mark.parametrize("nodes_per_task", [1, 10**6])
def test_connected_components_handles_chains_stars_and_cycles(spark, nodes_per_task):
    rng = random.Random(6)
    chain = rng.sample([f"c{i}" for i in range(60)], 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", f"{i}") for i in range(40)),
    ]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("self", "self")]
    roots = graphs.connected_components(
        frame(spark, edges, "a string, b string"), nodes_per_task
    )
    components = [chain, ["hub", *map(str, range(40))], ["x", "y", "z"]]
    assert collect_multiset(roots) == Counter(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_components_by_joins_maps_nodes_to_smallest_id(spark):
    chain = [5, 9, 2, 7, 1, 8, 3]
    edges = [
        *zip(chain, chain[1:], strict=False),
        (20, 21),
        (21, 20),
        (30, 30),
        (None, 5),
    ]
    roots = graphs.components_by_joins(frame(spark, edges, "a long, b long"))
    assert collect_multiset(roots) == Counter(
        [*((node, 1) for node in chain if node != 1), (21, 20)]
    )


def test_tiled_join_accepts_size_column_per_side(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_TILE", 4)
    left, right = (
        frame(
            spark,
            [(0, i, 13, 5) for i in range(count)],
            f"k int, {name} int, m int, n int",
        )
        for name, count in (("a", 13), ("b", 5))
    )
    pairs = graphs.tiled_join(left, right, ["k"], ("m", "n"), ("a", "b")).select(
        "a", "b"
    )
    assert collect_multiset(pairs) == Counter(
        (a, b) for a in range(13) for b in range(5)
    )


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_TILE", 4)
    rows = [("big", f"n{i}", 13) for i in range(13)] + [("small", "n0", 1)]
    left, right = (
        frame(spark, rows, f"k string, {name} string, size bigint") for name in "ab"
    )
    pairs = graphs.tiled_join(left, right, ["k"], "size", ("a", "b")).select(
        "k", "a", "b"
    )
    assert collect_multiset(pairs) == Counter(
        (x[0], x[1], y[1]) for x in rows for y in rows if x[0] == y[0]
    )


@pytest.fixture(scope="module")
def points():
    """Return an irregular time series with anywhere from zero to dozens of points per hour."""
    rng = random.Random(8)
    event_time = float(START_EPOCH)
    rows = []
    for _ in range(400):
        event_time += rng.choices([1, 100, 1500, 3600, 20_000], [10, 10, 4, 2, 1])[0]
        rows.append(("k", event_time, rng.choices("ab", [9, 1])[0]))
    return rows


def test_row_lookback_spans_multiple_time_blocks(spark, points):
    df = frame(spark, points, "k string, event_time double, state string")
    lagged_df = series.with_row_lookback(
        df, ["k"], 3, lambda window: {"third": lag("event_time", 3).over(window)}
    )
    assert collect_multiset(lagged_df) == Counter(
        (*point, points[i - 3][1] if i >= 3 else None) for i, point in enumerate(points)
    )


@pytest.mark.parametrize("max_gap", [100, math.inf])
def test_runs_are_merged_across_time_blocks(spark, points, max_gap):
    run_id, labeled_points = 0, []
    for previous, point in zip([None, *points], points, strict=False):
        run_id += (
            previous is None
            or previous[2] != point[2]
            or point[1] - previous[1] > max_gap
        )
        labeled_points.append((run_id, point))
    runs = [
        [point for _, point in run]
        for _, run in groupby(labeled_points, key=lambda pair: pair[0])
    ]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    expected = [
        ("k", run[0][2], run[0][1], run[-1][1], end_time, len(run))
        for run, end_time in zip(runs, end_times, strict=True)
    ]
    df = frame(spark, points, "k string, event_time double, state string")
    assert collect_multiset(series.runs(df, ["k"], "state", max_gap)) == Counter(
        expected
    )


def test_oversized_lookup_has_no_broadcast_hint(spark, monkeypatch):
    df = frame(spark, [("abc", 1), (None, 2), ("", 3)], "signal_name string, n int")
    expected = Counter([("abc", 1, -112296174), (None, 2, None), ("", 3, 377927480)])
    assert collect_multiset(partitioning.with_signal_hash(df)) == expected
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    plan = (
        partitioning.build_hash_lookup(df)._jdf.queryExecution().analyzed().toString()
    )
    assert "broadcast" not in plan
    assert collect_multiset(partitioning.with_signal_hash(df)) == expected
