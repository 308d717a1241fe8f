"""Bounded-memory sketches and stratified sampling of fleet-wide messages."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE, column
from signalyard.functions.times import utc_day
from signalyard.operators.multiset import null_safe_join
from signalyard.operators.series import filter_numeric_values, filter_valid_times
from signalyard.sources.scratch import materialize_with_metrics

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 registers give a standard error of under 1%.
_REGISTER_BITS = 14
_MERGE_TASKS = 64


def estimate_signal_quantiles(
    messages: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 2e-4,
) -> DataFrame:
    """Estimate each numeric signal's quantiles with a relative rank error of at most `rank_error`."""
    estimates = percentile_approx(
        VALUE, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_numeric_values(messages.filter(isnotnull(SIGNAL)))
        .groupBy(SIGNAL)
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            SIGNAL,
            "value_count",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def daily_sketches(messages: DataFrame) -> DataFrame:
    """Build message counts and HyperLogLog sketches of values and sessions per signal and UTC day."""

    def build_sketch(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), _REGISTER_BITS
        )

    return (
        filter_valid_times(messages.filter(isnotnull(SIGNAL)))
        .groupBy(SIGNAL, utc_day(TIME).alias("event_day"))
        .agg(
            count("*").alias("message_count"),
            build_sketch(VALUE).alias("values"),
            build_sketch(SESSION).alias("sessions"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per signal, daily and overall, from `daily_sketches` output alone.

    Sketches of late-arriving data can simply be appended, even for a day that already has one.
    """
    return sketches.groupingSets(
        [(SIGNAL, "event_day"), (SIGNAL,)], SIGNAL, "event_day"
    ).agg(
        F.sum("message_count").alias("message_count"),
        hll_sketch_estimate(hll_union_agg("values")).alias("distinct_values"),
        hll_sketch_estimate(hll_union_agg("sessions")).alias("distinct_sessions"),
    )


def find_frequent_values(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the (signal, value) pairs that make up at least `min_share` of all, with exact counts.

    The first pass builds a fixed-size frequent-item sketch per shard of the input. A globally
    frequent pair is frequent in at least one shard, so the sketches need not be merged. The second
    pass counts only their candidates. Neither pass shuffles the messages.
    """
    pairs = messages.dropna(subset=[SIGNAL, VALUE]).select(
        SIGNAL, VALUE, xxhash64(SIGNAL, VALUE).alias("item")
    )
    # A sketch that tracks m items overestimates counts by at most 3.5 / m of its input size.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(8 / min_share)
    shards = pairs.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(f"approx_top_k(item, {top_k}, {max_items_tracked})").alias("top"),
        count("*").alias("rows"),
    )
    top_items = materialize_with_metrics(
        shards.select("top", "rows"), total=F.sum("rows")
    )
    total = top_items.metrics["total"] or 0
    candidates = top_items.frame.select(explode("top.item").alias("item"))
    return (
        # Safe to broadcast: each of a fixed number of shards yields at most `top_k` candidates.
        pairs.join(broadcast(candidates), "item", "left_semi")
        .groupBy(SIGNAL, VALUE)
        .agg(count("*").alias("estimated_count"))
        .filter(F.col("estimated_count") >= math.ceil(Fraction(str(min_share)) * total))
        .withColumn("total_count", lit(total).cast("bigint"))
    )


def sample_per_signal(
    messages: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample `size` rows per signal uniformly without replacement, adding the signal's row count.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected. The
    times derive from a hash of the row, so the sample is independent of row order and partitioning.
    Duplicate rows are counted rather than numbered: the waiting time for the next of c copies is
    exponential with rate c.
    """
    data_cols = [column(name) for name in messages.columns]
    totals = materialize_with_metrics(
        messages.groupBy(SIGNAL).agg(count("*").alias("signal_rows"))
    )
    distinct_rows = messages.groupBy(*data_cols).agg(count("*").alias("_copies"))
    row_hash = xxhash64(lit(seed), *data_cols, *(col.isNull() for col in data_cols))

    def draw_wait_time(copy_index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("_key", copy_index), 11) + 0.5) / 2.0**53
        return -log(uniform) / (F.col("_copies") - copy_index)

    # Prefilter to drop nearly all rows, so that no task has to rank a whole hot signal. The
    # probability that this leaves a signal fewer than `size` rows is below 1e-40.
    prefilter_fraction = (3 * size + 150) / F.col("signal_rows")
    is_candidate = (prefilter_fraction >= 1) | (
        draw_wait_time(lit(0)) < -log1p(-prefilter_fraction)
    )
    hashed_rows = distinct_rows.withColumn("_key", row_hash)
    candidates = null_safe_join(hashed_rows, totals.join_side, [SIGNAL]).filter(
        is_candidate
    )
    last_copy_index = (least("_copies", lit(size)) - 1).cast("int")
    arrival_time = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, copy_index: acc + draw_wait_time(copy_index),
    )
    rank = row_number().over(Window.partitionBy(SIGNAL).orderBy("_due"))
    return (
        candidates.withColumn("_copy", explode(sequence(lit(0), last_copy_index)))
        .withColumn("_due", arrival_time)
        .withColumn("_place", rank)
        .filter(F.col("_place") <= size)
        .select(*data_cols, "signal_rows")
    )
