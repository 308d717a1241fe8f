"""Pairwise correlations between all numeric signals."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    percentile_approx,
    struct,
)

from signalyard.columns import SESSION, SIGNAL, VALUE
from signalyard.operators.grouping import repartition_by_row_count
from signalyard.operators.series import (
    filter_series_messages,
    filter_valid_measurements,
    to_slotted_points,
)
from signalyard.sources.scratch import materialize, materialize_with_metrics

SIGNALS_PER_GROUP = 512

_CELLS_PER_MATRIX = 2048
_MOMENTS_SCHEMA = (
    "a string, b string, n bigint, sum_a double, sum_b double, sum_aa double, sum_bb double, "
    "sum_ab double, low_a double, high_a double, low_b double, high_b double"
)
_SUM_COLUMNS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_BOTH_VARY_SQL = "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
_PEARSON_SQL = """try_divide(
    sum_ab - sum_a * sum_b / n, sqrt(sum_aa - sum_a * sum_a / n) * sqrt(sum_bb - sum_b * sum_b / n)
)"""


def compute_correlations(
    messages: DataFrame,
    cell_seconds: int = 60,
    min_cells: int = 30,
    signals_per_group: int = SIGNALS_PER_GROUP,
) -> DataFrame:
    """Compute the Pearson correlation of each signal pair over the cells where both have a value.

    A cell is one time bucket of a session, and a signal's value in a cell is the mean of its
    points. To avoid shuffling value pairs, each task multiplies a cell-by-signal matrix by its
    transpose and emits only partial aggregates per signal pair. Large signal sets are split into
    groups, and each pair of groups is multiplied separately.
    """
    cells = materialize(_compute_cell_means(messages, cell_seconds))
    # Centre values on the median to avoid catastrophic cancellation in the sums of squares.
    centre = percentile_approx(VALUE, 0.5, 100).alias("centre")
    signal_stats = cells.groupBy(SIGNAL).agg(count("*").alias("cells"), centre)
    signals = materialize_with_metrics(signal_stats.filter(col("cells") >= min_cells))
    group_count = max(1, math.ceil(signals.row_count / signals_per_group))
    moments = (
        _build_matrix_rows(
            cells.join(signals.join_side, SIGNAL), group_count, cells.count()
        )
        .mapInArrow(_compute_batch_moments, _MOMENTS_SCHEMA)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS), expr(_BOTH_VARY_SQL))
    )
    return (
        moments.filter(col("n") >= min_cells)
        .withColumn("r", expr(_PEARSON_SQL))
        .selectExpr(
            "a AS signal_a",
            "b AS signal_b",
            "n AS cell_count",
            "CASE WHEN both_vary THEN if(abs(r) > 1, signum(r), r) END AS correlation",
        )
    )


def _compute_cell_means(messages: DataFrame, cell_seconds: int) -> DataFrame:
    # Averaging equal values can introduce rounding error, but a constant signal must stay constant.
    mean = expr("if(min(value) = max(value), min(value), avg(value))")
    points = to_slotted_points(
        filter_valid_measurements(filter_series_messages(messages)),
        cell_seconds,
        messages.count(),
    )
    return points.groupBy(SESSION, "slot", SIGNAL).agg(mean.alias(VALUE))


def _build_matrix_rows(cells: DataFrame, group_count: int, row_count: int) -> DataFrame:
    """Collect the readings for each cell and pair of signal groups (`first`, `second`)."""
    exploded = cells.selectExpr(
        "*",
        f"pmod(xxhash64({SIGNAL}), {group_count}) AS group",
        f"explode(sequence(0, {group_count - 1})) AS other",
    )
    group_pair = least("group", "other").alias("first"), greatest(
        "group", "other"
    ).alias("second")
    readings = collect_list(struct(SIGNAL, "group", VALUE, "centre")).alias("readings")
    keys = [SESSION, "slot", "first", "second"]
    repartitioned = repartition_by_row_count(
        exploded.select("*", *group_pair), keys, row_count * group_count
    )
    matrix_rows = repartitioned.groupBy(*keys).agg(readings)
    return matrix_rows.filter("size(readings) > 1").select(
        "first", "second", "readings"
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_pairs = np.column_stack(
            [batch["first"].to_numpy(), batch["second"].to_numpy()]
        )
        for first, second in np.unique(group_pairs, axis=0):
            cells = batch["readings"].filter(
                (group_pairs == (first, second)).all(axis=1)
            )
            for start in range(0, len(cells), _CELLS_PER_MATRIX):
                yield _compute_matrix_moments(
                    cells.slice(start, _CELLS_PER_MATRIX), first != second
                )


def _compute_matrix_moments(cells: pa.ListArray, across_groups: bool) -> pa.RecordBatch:
    readings = cells.flatten()
    signal_names = pc.unique(readings.field(SIGNAL)).sort()
    row_idx = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    col_idx = pc.index_in(readings.field(SIGNAL), signal_names).to_numpy()
    values = readings.field(VALUE).to_numpy()
    present, centred = np.zeros((2, len(cells), len(signal_names)))
    raw = np.full(present.shape, np.nan)
    present[row_idx, col_idx] = 1.0
    centred[row_idx, col_idx] = values - readings.field("centre").to_numpy()
    raw[row_idx, col_idx] = values

    # Entry [a, b] of each matrix aggregates signal a over the cells that also contain signal b.
    counts = present.T @ present
    sums = centred.T @ present
    sum_squares = (centred**2).T @ present
    sum_products = centred.T @ centred
    mins, maxs = np.empty((2, len(signal_names), len(signal_names)))
    for b in range(len(signal_names)):
        cells_with_b = raw[present[:, b] > 0]
        mins[:, b], maxs[:, b] = np.fmin.reduce(cells_with_b), np.fmax.reduce(
            cells_with_b
        )

    pair_mask = np.triu(counts > 0, 1)
    if across_groups:
        groups = np.empty(len(signal_names), np.int64)
        groups[col_idx] = readings.field("group").to_numpy()
        pair_mask &= groups[:, None] != groups
    a, b = np.nonzero(pair_mask)
    columns = [
        signal_names.take(a),
        signal_names.take(b),
        counts[a, b].astype(np.int64),
    ]
    columns += [
        sums[a, b],
        sums[b, a],
        sum_squares[a, b],
        sum_squares[b, a],
        sum_products[a, b],
    ]
    columns += [mins[a, b], maxs[a, b], mins[b, a], maxs[b, a]]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
    )


# Pickle this module by value so that its helpers are shipped to executors with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
