"""Compare tables as multisets: duplicates count, null equals null and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.types import StructField

from signalyard.columns import column, quoted

_MAX_COPIES_PER_CHUNK = 100_000


def align_to_schema(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of `reference_df` from `df`, in order, filling missing ones with null."""
    return df.select(*(_column_or_null(df, field) for field in reference_df.schema))


def _column_or_null(df: DataFrame, field: StructField) -> Column:
    if field.name in df.columns:
        return column(field.name)
    return lit(None).cast(field.dataType).alias(field.name)


def count_rows_per_side(
    left: DataFrame,
    right: DataFrame,
    count_cols: tuple[str, str] = ("left_count", "right_count"),
    weight_col: str | None = None,
) -> DataFrame:
    """Count how often each distinct row occurs on each side, comparing on the columns of `left`.

    A single aggregation combines duplicates before the shuffle, which avoids hot keys. If `left`
    is pre-aggregated, `weight_col` holds the number of occurrences each of its rows represents.
    """
    compared_df = left.drop(weight_col) if weight_col else left
    fields = list(map(quoted, compared_df.columns))
    tagged_df = left.selectExpr(
        *fields, f"{weight_col or '1L'} AS _left", "0L AS _right"
    ).union(align_to_schema(right, compared_df).selectExpr("*", "0L", "1L"))
    sums = F.sum("_left").alias(count_cols[0]), F.sum("_right").alias(count_cols[1])
    return tagged_df.groupBy(*fields).agg(*sums)


def find_count_differences(
    left: DataFrame,
    right: DataFrame,
    count_cols: tuple[str, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the rows of `count_rows_per_side` whose counts differ; empty if the tables match."""
    return count_rows_per_side(left, right, count_cols, weight_col).filter(
        col(count_cols[0]) != col(count_cols[1])
    )


def excess_count(count_col: str, baseline_col: str) -> Column:
    """Return `count_col` minus `baseline_col`, clamped to a minimum of 0."""
    return greatest(col(count_col) - col(baseline_col), lit(0))


def repeated(counts_df: DataFrame, copies: Column, columns: Sequence[str]) -> DataFrame:
    """Repeat each row `copies` times, splitting large counts into chunks exploded in parallel."""
    output_cols = [column(name) for name in columns]
    copies_df = counts_df.select(
        *output_cols, copies.cast("bigint").alias("_copies")
    ).filter("_copies > 0")
    chunk_starts = sequence(lit(0), col("_copies") - 1, lit(_MAX_COPIES_PER_CHUNK))
    chunks_df = copies_df.withColumn("_start", explode(chunk_starts)).repartition(
        *output_cols, "_start"
    )
    chunk_size = least(col("_copies") - col("_start"), lit(_MAX_COPIES_PER_CHUNK)).cast(
        "int"
    )
    return chunks_df.select(
        *output_cols, explode(sequence(lit(1), chunk_size)).alias("_copy")
    ).drop("_copy")


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each expected row once per occurrence missing from `actual`, like `EXCEPT ALL`."""
    counts_df = count_rows_per_side(expected, actual)
    return repeated(
        counts_df, excess_count("left_count", "right_count"), expected.columns
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` with null-safe equality, keeping the key columns of `left`."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(join_keys)}
    condition = [
        column(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
