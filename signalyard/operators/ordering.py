"""Compute global row numbers and running totals without moving the table to a single partition.

The table is range-partitioned on the sort order. Each partition is numbered independently and then
offset by the totals of the preceding partitions, which take only one row per partition.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from signalyard.columns import column
from signalyard.sources.scratch import materialize

ROWS_PER_RANGE = 1_000_000

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Prepend a consecutive, 1-based row number in `order_by` order, breaking ties arbitrarily."""
    # Break ties by input partition id so that a heavily duplicated key can span several ranges.
    numbered_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumn("_number", monotonically_increasing_id())
    )
    partition_id = shiftright("_number", _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    local_position = col("_number").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    position = _offset(partition_sizes, partition_id, "bigint") + local_position
    return numbered_df.select(position.alias(output_col), *map(column, df.columns))


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weight_col: str,
    row_count: int,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a 1-based `position` and `total_before`, the sum of `weight_col` over preceding rows.

    `df` should be materialized, and `order_by` must have no ties. `row_count` only determines the
    number of range partitions.
    """
    num_partitions = max(1, math.ceil(row_count / rows_per_range))
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions > 1
        else df.coalesce(1)
    )
    partitioned_df = partitioned_df.withColumn("_range", spark_partition_id())
    totals = []
    if num_partitions > 1:
        # Range bounds come from sampling, so materialize the partitioning before using it twice.
        partitioned_df = materialize(partitioned_df)
        totals = (
            partitioned_df.groupBy("_range")
            .agg(count("*"), F.sum(weight_col).cast("double"))
            .collect()
        )
    partition_id = col("_range")
    row_offset = _offset({row[0]: row[1] for row in totals}, partition_id, "bigint")
    weight_offset = _offset({row[0]: row[2] for row in totals}, partition_id, "double")
    window = Window.partitionBy(partition_id).orderBy(*order_by)
    preceding_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.select(
        "*",
        (row_offset + row_number().over(window)).alias("position"),
        (weight_offset + coalesce(preceding_weight, lit(0.0))).alias("total_before"),
    ).drop("_range")


def _offset(totals: dict[int, float], partition_id: Column, data_type: str) -> Column:
    ordered_totals = [totals.get(i, 0) for i in range(max(totals, default=0))]
    offsets = ", ".join(
        f"{data_type}('{offset}')" for offset in accumulate(ordered_totals, initial=0)
    )
    return expr(f"array({offsets})")[partition_id]
