"""Reconcile an export target with the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.columns import SESSION, SIGNAL
from signalyard.operators.multiset import find_count_differences, excess_count, repeated
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.targets import Target


def reconcile_target(expected: DataFrame, target: Target) -> DataFrame:
    """Append missing rows to the target, and count missing and extra rows per session and signal.

    `expected` is the lake as the export would write it. Extra rows are only reported, since targets
    are append-only. Run this only when the export has caught up and is stopped; otherwise, rows
    still waiting to be exported will count as missing.
    """
    actual = target.read(expected.sparkSession, expected.schema)
    missing_count = excess_count("lake", "target")
    extra_count = excess_count("target", "lake")
    # Materialize before appending, so the comparison isn't re-evaluated against the appended rows.
    differences = materialize_with_metrics(
        find_count_differences(expected, actual, ("lake", "target")),
        missing=F.sum(missing_count),
    )
    if differences.metrics["missing"]:
        target.append(repeated(differences.frame, missing_count, expected.columns))
    return differences.frame.groupBy(SESSION, SIGNAL).agg(
        F.sum(missing_count).alias("missing_rows"),
        F.sum(extra_count).alias("extra_rows"),
    )
