"""Locate multiset differences between two large tables without shuffling their rows.

Rows are hashed into buckets by a key. A bucket's digest is its row count and the sum of its 64-bit
row hashes, so it is order-independent and additive across any partitioning of the table. Tasks emit
one digest per bucket, and only buckets with mismatched digests need a row-level comparison. The
probability that a collision hides a difference in a bucket is about 2^-64.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import AtomicType

from signalyard.columns import quoted
from signalyard.functions.sets import is_in_bitmap

NUM_BUCKETS = 1 << 16

# Sum hashes in 16-bit chunks so that large row counts don't overflow the sums.
_BIT_SHIFTS = range(0, 64, 16)
_DIGEST_COLUMNS = ["rows", *(f"sum_{shift}" for shift in _BIT_SHIFTS)]


@dataclass(frozen=True)
class DigestMismatch:
    """The row counts of two tables and their mismatched `key` buckets (at most `NUM_BUCKETS`)."""

    key: str
    buckets: Sequence[int]
    left_rows: int
    right_rows: int

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Filter rows to the mismatched buckets."""
        return df.filter(
            is_in_bitmap(expr(_bucket_expr(self.key)), self.buckets, NUM_BUCKETS)
        )

    def among(self, digests: DataFrame) -> DataFrame:
        """Filter digests to the mismatched buckets."""
        return digests.filter(is_in_bitmap(col("bucket"), self.buckets, NUM_BUCKETS))


def compute_bucket_digests(
    df: DataFrame, columns: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute a digest of `columns` per `bucket` and `group_cols`, bucketing on `columns[0]`."""
    hash_inputs = []
    for name in columns:
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        json_expr = f"to_json({quoted(name)}, map('ignoreNullFields', 'false'))"
        # Spark's hash skips nulls, so without a null flag (null, 'a') and ('a', null) collide.
        hash_inputs += [
            quoted(name) if is_atomic else json_expr,
            f"isnull({quoted(name)})",
        ]
    hashed_df = df.selectExpr(
        *group_cols,
        f"{_bucket_expr(columns[0])} AS bucket",
        f"xxhash64({', '.join(hash_inputs)}) AS _hash",
    )
    sums = (
        f"sum(shiftright(_hash, {shift}) & 65535) AS sum_{shift}"
        for shift in _BIT_SHIFTS
    )
    return hashed_df.groupBy(*group_cols, "bucket").agg(
        *map(expr, ["count(*) AS rows", *sums])
    )


def compare_digests(left: DataFrame, right: DataFrame, key: str) -> DigestMismatch:
    """Compare two outputs of `compute_bucket_digests`. A bucket may have multiple digests."""
    signed_df = left.selectExpr("bucket", "1 AS sign", *_DIGEST_COLUMNS).union(
        right.selectExpr("bucket", "-1", *_DIGEST_COLUMNS)
    )
    mismatch_expr = " OR ".join(f"sum(sign * {name}) != 0" for name in _DIGEST_COLUMNS)
    count_exprs = (
        "sum(if(sign > 0, rows, 0)) AS left_rows",
        "sum(if(sign < 0, rows, 0)) AS right_rows",
    )
    buckets_df = signed_df.groupBy("bucket").agg(
        *map(expr, [f"{mismatch_expr} AS differs", *count_exprs])
    )
    ((buckets, left_rows, right_rows),) = (
        buckets_df.coalesce(1)
        .selectExpr(
            "collect_list(if(differs, bucket, NULL))",
            "sum(left_rows)",
            "sum(right_rows)",
        )
        .collect()
    )
    return DigestMismatch(key, sorted(buckets), left_rows or 0, right_rows or 0)


def _bucket_expr(key: str) -> str:
    return f"int(pmod(xxhash64(string({quoted(key)})), {NUM_BUCKETS}))"
