"""Validate approximate reports against exact counts, brute-force results or held-out data."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, left, lit

from signalyard.analytics import (
    anomalies,
    correlation,
    limits,
    models,
    overlap,
    sketches,
)
from signalyard.queries import estimates, lake, series, sql
from signalyard.queries.tables import SnapshotTables
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.deployment import MESSAGE_SCHEMA, START_EPOCH, collect_multiset, frame


@pytest.fixture(params=["odd", "fleet"])
def folder(request, odd_tables, data_dir):
    return odd_tables if request.param == "odd" else data_dir / "sf0.01"


def test_quantiles_are_within_rank_error(spark, folder):
    query = f"""
        WITH {sql.PARSED_CTE} SELECT signal_name, list(v) FROM parsed
        WHERE signal_name IS NOT NULL AND v IS NOT NULL GROUP BY 1"""
    values = {name: np.array(v) for name, v in connect(folder).sql(query).fetchall()}
    rows = estimates.approx_signal_quantiles(spark, str(folder)).collect()
    assert {row.signal_name: row.value_count for row in rows} == {
        name: len(v) for name, v in values.items()
    }
    for row in rows:
        for name, p in sketches.QUANTILES.items():
            assert (values[row.signal_name] < row[name]).sum() <= (
                p + 0.001
            ) * row.value_count + 1
            assert (values[row.signal_name] <= row[name]).sum() >= (
                p - 0.001
            ) * row.value_count - 1


def test_daily_and_overall_distinct_counts_are_within_tolerance(spark, folder):
    query = f"""
        WITH {sql.PARSED_CTE}
        SELECT signal_name, day, count(*), count(DISTINCT value), count(DISTINCT db_catalog_key)
        FROM (SELECT *, {sql.utc_day("t")} AS day FROM parsed
              WHERE signal_name IS NOT NULL AND t IS NOT NULL)
        GROUP BY signal_name, ROLLUP (day)"""
    exact = {row[:2]: row[2:] for row in connect(folder).sql(query).fetchall()}
    approx = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_readings(spark, str(folder)).collect()
    }
    assert approx.keys() == exact.keys()
    for key, (count, *distinct_counts) in exact.items():
        assert approx[key] == (
            count,
            *(pytest.approx(n, rel=0.03, abs=1) for n in distinct_counts),
        )


def test_sketches_count_empty_strings_but_not_nulls(spark):
    df = frame(
        spark,
        [(None, "s", str(START_EPOCH), ""), (None, "s", str(START_EPOCH), None)],
        MESSAGE_SCHEMA,
    )
    assert {
        row[2:]
        for row in sketches.estimate_distinct_counts(
            sketches.daily_sketches(df)
        ).collect()
    } == {(2, 1, 0)}


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id < 600 THEN 'early' WHEN id % 150 = 0 THEN 'spread'
                    WHEN id > 99600 THEN 'too few' ELSE string(id) END"""
    df = spark.range(0, 100_000, 1, 5).selectExpr(
        "'s' AS signal_name", f"{value_expr} AS value"
    )
    assert set(collect_multiset(sketches.find_frequent_values(df))) == {
        ("s", "early", 600, 100_000),
        ("s", "spread", 663, 100_000),
    }


def test_sample_has_expected_size_and_ignores_row_order(spark, odd_tables):
    messages = SnapshotTables(spark, str(odd_tables)).messages
    population = collect_multiset(messages)
    sample_df = sketches.sample_per_signal(messages, 20)
    totals = Counter(row[1] for row in population.elements())
    assert collect_multiset(sample_df.select("signal_name", "signal_rows")) == {
        (name, n): min(n, 20) for name, n in totals.items()
    }
    sample = collect_multiset(sample_df.drop("signal_rows"))
    assert sample <= population
    assert (
        collect_multiset(
            sketches.sample_per_signal(messages.repartition(5), 20).drop("signal_rows")
        )
        == sample
    )
    assert (
        collect_multiset(
            sketches.sample_per_signal(messages, 20, seed=1).drop("signal_rows")
        )
        != sample
    )


def test_sampling_is_uniform_across_duplicate_and_unique_rows(spark):
    value_expr = """CASE WHEN id < 100000 THEN 'a third'
        WHEN id < 200000 THEN concat('pair ', id div 200)
                    ELSE concat('single ', id) END"""
    df = spark.range(300_000).selectExpr(
        "string(id % 100) AS signal_name", f"{value_expr} AS value"
    )
    sample = collect_multiset(
        sketches.sample_per_signal(df, 100).select(left("value", lit(1)))
    )
    assert sample.total() == 10_000
    assert all(
        abs(count - 10_000 / 3) < 4 * math.sqrt(10_000 * 2 / 9)
        for count in sample.values()
    )


def test_sigma_clipping_stops_at_max_passes_and_handles_extreme_values(spark):
    values = {
        "ladder": [48 + i % 7 * 1e-4 for i in range(300)]
        + [10.0**power for power in range(3, 16)],
        "constant": [0.1] * 30 + [65535.0],
        "pair": [1.0, 2.0],
    }
    expected = []
    for name, retained in values.items():
        passes = 0
        while passes < 10:
            mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
            inliers = [
                value
                for value in retained
                if stddev == 0 or abs(value - mean) <= 4 * stddev
            ]
            if inliers == retained:
                break
            passes, retained = passes + 1, inliers
        stats = (
            statistics.fmean(retained),
            statistics.pstdev(retained),
            min(retained),
            max(retained),
        )
        expected.append(
            (name, passes, len(retained), len(values[name]) - len(retained), *stats)
        )
    rows = [
        (name, repr(value))
        for name, signal_values in (values | {"huge": [-1e308, 0.0, 1e308]}).items()
        for value in signal_values
    ]
    actual = limits.compute_sigma_clipped_limits(
        frame(spark, rows, "signal_name string, value string")
    ).collect()
    assert_same_rows([row for row in actual if row.signal_name != "huge"], expected)
    assert [row.kept_count for row in actual if row.signal_name == "huge"] == [3]


def test_correlations_match_sql_when_signals_are_split_into_groups(spark, odd_tables):
    result_df = correlation.compute_correlations(
        SnapshotTables(spark, str(odd_tables)).messages, signals_per_group=2
    )
    assert_matches_sql(
        result_df.toArrow(), connect(odd_tables), series.SIGNAL_CORRELATIONS_SQL
    )


@pytest.fixture(scope="module")
def contents() -> dict[str, set[int]]:
    """Return message IDs by file, with many small overlaps and 12 widely shared messages."""
    rng = random.Random(9)
    files = {
        f"f{i:02}": set(rng.sample(range(150), rng.randint(1, 28))) for i in range(45)
    }
    for i in range(15):
        files[f"near{i}"] = set(
            rng.sample(
                sorted(files[f"f{i % 5:02}"] | {900}),
                max(1, len(files[f"f{i % 5:02}"]) - i % 3),
            )
        )
    for i in range(20):
        files[f"common{i}"] = set(
            rng.sample(range(200, 212), rng.choice([8, 10, 11]))
        ) | {1000 + i}
    return files | {"twin": files["f00"], "twin2": files["f00"]}


def make_messages_df(spark, contents):
    rows = [
        (path, None, str(START_EPOCH + i), "")
        for path, message_ids in contents.items()
        for i in message_ids
    ]
    return frame(
        spark,
        rows + rows[::4],
        "path string, signal_name string, event_time string, value string",
    )


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_near_duplicates_match_brute_force(spark, contents, threshold):
    pairs = [
        (a, b, len(contents[a] & contents[b]) / len(contents[a] | contents[b]))
        for a, b in combinations(sorted(contents), 2)
    ]
    result_df = overlap.find_near_duplicate_files(
        make_messages_df(spark, contents), threshold
    )
    assert collect_multiset(result_df) == Counter(
        pair for pair in pairs if pair[2] >= threshold
    )


def reference_groups(contents, min_shared) -> Counter:
    groups = {path: {path} for path in contents}
    for a, b in combinations(contents, 2):
        if len(contents[a] & contents[b]) >= min_shared:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return Counter((path, min(group), len(group)) for path, group in groups.items())


@pytest.mark.parametrize("min_shared", [10, 7])
def test_overlap_groups_match_brute_force(spark, contents, min_shared):
    result_df = overlap.find_overlap_groups(
        make_messages_df(spark, contents), min_shared
    )
    assert collect_multiset(result_df) == reference_groups(contents, min_shared)


def test_fleet_wide_idle_messages_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    contents = {f"f{i:04}": set(rng.sample(range(60), 11)) for i in range(2000)}
    for i in range(40):
        contents[f"resent{i}"] = set(
            rng.sample(sorted(contents[f"f{i:04}"]), 9 + i % 2)
        )
    pair_counts = []
    original_with_shared = overlap._with_shared

    def spy_with_shared(pairs, shares):
        pair_counts.append(pairs.count())
        return original_with_shared(pairs, shares)

    monkeypatch.setattr(overlap, "_with_shared", spy_with_shared)
    actual = collect_multiset(
        overlap.find_overlap_groups(make_messages_df(spark, contents))
    )
    assert actual == reference_groups(contents, 10)
    assert sum(size > 1 for _, _, size in actual) >= 40
    # Joining on each file's rarest messages would generate over 100 candidate pairs per file.
    assert sum(pair_counts) < 40 * len(contents)


def test_size_estimates_beat_median_baseline_on_held_out_files(spark, data_dir):
    tables = SnapshotTables(spark, str(data_dir / "sf0.1"))
    rows = estimates.estimate_session_size(spark, tables.folder).collect()
    held_out = [row for row in rows if row.declared_size is not None]
    baseline = statistics.median(row.declared_size for row in held_out)
    error = statistics.median(
        abs(row.estimated_size - row.declared_size) for row in held_out
    )
    assert error < 0.15 * statistics.median(
        abs(baseline - row.declared_size) for row in held_out
    )
    assert len(held_out) < len(rows) and all(
        0 <= row.estimated_size < math.inf for row in rows
    )


def test_size_estimates_ignore_outliers_and_held_out_sizes(spark):
    firmwares = ["a", "b"] * 30 + ["rare", None]
    files = [(f"f{i}", 100 + 101 * i, b"Obj\x01") for i in range(len(firmwares))]
    sizes = [
        1e9 if i % 5 == 0 or i == 7 else 101 * i / (1 if i % 2 else 10)
        for i in range(len(files))
    ]
    catalog = [
        (path, str(size), firmware)
        for (path, *_), size, firmware in zip(files, sizes, firmwares, strict=True)
    ]
    result_df = models.estimate_sizes(
        frame(spark, files, "path string, byte_count bigint, magic binary"),
        frame(spark, catalog, "path string, size string, firmware string"),
        col("byte_count") % 5 == 0,
    )
    estimated_sizes = dict(result_df.select("path", "estimated_size").collect())
    assert estimated_sizes.pop("f60") >= 0
    assert estimated_sizes == {
        f"f{i}": pytest.approx(101 * i / (1 if i % 2 else 10), rel=0.1, abs=150)
        for i in range(0, 60, 5)
    }


def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = estimates.cluster_sessions(spark, str(data_dir / "sf0.01")).collect()
    features, labels = np.array([row[1:4] for row in rows]), np.array(
        [row.cluster for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[np.arange(len(rows)), labels].sum() < 0.3 * (features**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        (key, name, None, "7")
        for key in "ab"
        for name in ("vehicle_speed", "engine_rpm")
    ] * 5
    rows += [("few", "vehicle_speed", None, "1")] * 5 + [
        ("few", "engine_rpm", None, "65535")
    ] * 5
    assert set(
        collect_multiset(
            models.cluster_sessions_by_usage(frame(spark, rows, MESSAGE_SCHEMA))
        )
    ) == {(key, 7.0, 0.0, 7.0, 0) for key in "ab"}


def test_virtual_sensor_is_accurate_on_held_out_sessions(spark, data_dir):
    rows = estimates.virtual_fuel_sensor(spark, str(data_dir / "sf0.01")).collect()
    actual, predicted = np.array(
        [row[2:] for row in rows if row.actual_rate is not None]
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.2 * actual.std()
    assert len(actual) < len(rows) and all(
        math.isfinite(row.predicted_rate) for row in rows
    )


def test_held_out_rates_do_not_leak_into_virtual_sensor_training(spark):
    rng, rows = random.Random(3), []
    for key, first_minute in {"trained": 1, "held out": 0}.items():
        for minute in range(first_minute, 60):
            values = {
                "vehicle_speed": rng.uniform(0, 100),
                "engine_rpm": 900,
                "throttle_pos": rng.uniform(0, 50),
            }
            values["fuel_rate"] = 1e6 if key == "held out" else 5
            rows += [
                (key, name, str(START_EPOCH + 60 * minute), str(value))
                for name, value in values.items()
            ]
    predictions = models.fit_virtual_sensor(
        frame(spark, rows, MESSAGE_SCHEMA)
    ).collect()
    assert [(row.db_catalog_key, row.predicted_rate) for row in predictions] == [
        ("held out", pytest.approx(5))
    ] * 60


def test_flags_injected_anomalies_but_not_single_spike(spark):
    rng, rows = random.Random(2), []
    for key in [
        *map(str, range(80)),
        "overheating",
        "reset clock",
        "dead sensor",
        "one spike",
    ]:
        base_temp = rng.gauss(88, 2)
        base_speed = rng.uniform(20, 120)
        for i in range(40):
            temperature = rng.gauss(
                125 if key == "overheating" and i > 20 else base_temp, 1
            )
            event_time = str(i if key == "reset clock" and i > 20 else START_EPOCH + i)
            speed = {
                "dead sensor": 65535,
                "one spike": 9000 if i == 7 else base_speed,
            }.get(key, rng.gauss(base_speed, 5))
            rows += [
                (key, "coolant_temp", event_time, str(temperature)),
                (key, "vehicle_speed", event_time, str(speed)),
            ]
    catalog_df = frame(
        spark,
        [("overheating", "p", "80", "V1", "4.1")],
        "id string, path string, size string, vehicle_id string, firmware string",
    )
    ranked = sorted(
        anomalies.rank_anomalies(
            frame(spark, rows, MESSAGE_SCHEMA), catalog_df
        ).collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 85))
    assert {row.db_catalog_key: row.finding for row in ranked if row.flagged} == {
        "overheating": "coolant_temp is high",
        "reset clock": "bad times",
        "dead sensor": "failed sensors",
    }


def test_flags_failed_logger_with_unique_firmware(spark):
    keys = [*map(str, range(60)), "dead", "dead and new"]
    rows = [
        (
            key,
            "vehicle_speed",
            str(START_EPOCH + i),
            "65535" if "dead" in key else str(50 + i % 7),
        )
        for key in keys
        for i in range(40)
    ]
    catalog_rows = [
        (key, "p", "40", "V", "5.0" if "new" in key else "4.1") for key in keys
    ]
    catalog_df = frame(
        spark,
        catalog_rows,
        "id string, path string, size string, vehicle_id string, firmware string",
    )
    flagged_df = anomalies.rank_anomalies(
        frame(spark, rows, MESSAGE_SCHEMA), catalog_df
    ).filter("flagged")
    assert set(
        collect_multiset(
            flagged_df.select("db_catalog_key", "finding", "compared_with")
        )
    ) == {
        ("dead", "failed sensors", 62),
        ("dead and new", "failed sensors", 62),
    }


def test_new_lake_has_one_file_per_small_partition(spark, odd_tables):
    query = f"SELECT hash_signal_name, count(*), 1 FROM ({lake.ADD_PARTITION_KEY_SQL}) GROUP BY 1"
    assert set(collect_multiset(lake.build_lake(spark, str(odd_tables)))) == set(
        connect(odd_tables).sql(query).fetchall()
    )
