"""Repartition into tasks of bounded size before grouping by high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Above this cap, each task gets more rows and spills what doesn't fit in memory.
_MOST_TASKS = 100_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by `keys`, targeting about `ROWS_PER_TASK` rows per partition.

    By default, Spark first runs a partial hash aggregation over each task's input, which gains
    nothing if few keys repeat, and then sizes the next stage by compressed bytes. After this step,
    groupings that include `keys` need no further shuffle. `row_count` may be an upper bound.
    """
    num_partitions = min(math.ceil(row_count / ROWS_PER_TASK), _MOST_TASKS)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
