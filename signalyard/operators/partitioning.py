"""Add the lake's partition key, the signal hash, to rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalyard.columns import SIGNAL, column, hash_column_name
from signalyard.functions.hashing import signal_hash
from signalyard.sources.scratch import materialize_with_metrics


def compute_signal_hash_pairs(df: DataFrame, signal_col: str = SIGNAL) -> DataFrame:
    """Return a (hash, name) pair for each distinct non-null signal name."""
    names_df = (
        df.select(column(signal_col).cast("string").alias(signal_col))
        .dropna()
        .distinct()
    )
    return names_df.select(
        signal_hash(signal_col).alias(hash_column_name(signal_col)), column(signal_col)
    )


def get_stored_hash_pairs(lake: DataFrame, signal_col: str = SIGNAL) -> DataFrame:
    """Return the distinct stored (hash, non-null name) pairs, without validating the hashes."""
    pairs_df = lake.select(column(hash_column_name(signal_col)), column(signal_col))
    return pairs_df.filter(column(signal_col).isNotNull()).distinct()


def build_hash_lookup(df: DataFrame, signal_col: str = SIGNAL) -> DataFrame:
    """Materialize the hash pairs of `df` as a lookup table, broadcast if small, else shuffled."""
    return materialize_with_metrics(compute_signal_hash_pairs(df, signal_col)).join_side


def with_hash_from_lookup(
    df: DataFrame, lookup: DataFrame, signal_col: str = SIGNAL
) -> DataFrame:
    """Add the hash column from `lookup`, which has one row per name. Unmatched names get null."""
    hash_col = hash_column_name(signal_col)
    df = df.drop(hash_col)
    hashes_df = lookup.select(column(signal_col).alias("_known_name"), column(hash_col))
    join_key = column(signal_col).cast("string")
    return df.join(hashes_df, join_key == col("_known_name"), "left").drop(
        "_known_name"
    )


def with_signal_hash(df: DataFrame, signal_col: str = SIGNAL) -> DataFrame:
    """Add the hash column, hashing each distinct name once. A null name has a null hash."""
    return with_hash_from_lookup(df, build_hash_lookup(df, signal_col), signal_col)
