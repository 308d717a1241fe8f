"""Integrity checks for the data, the signal map and the ledger.

Each check compares two tables as multisets of exact strings, so it detects missing, duplicated and
modified rows. It returns the rows whose counts differ; an empty result means that it passed.

The data check first compares digests per bucket of sessions. Source files are re-read and compared
row by row only for mismatched buckets, so auditing a consistent lake never shuffles or materializes
messages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from signalyard.columns import (
    MESSAGE_COLUMNS,
    PATH,
    SIGNAL,
    column,
    hash_column_name,
    text_schema,
)
from signalyard.operators.catalog import deduplicate_catalog
from signalyard.operators.digests import (
    DigestMismatch,
    compute_bucket_digests,
    compare_digests,
)
from signalyard.operators.multiset import (
    count_rows_per_side,
    find_count_differences,
    excess_count,
)
from signalyard.operators.ordering import with_position
from signalyard.operators.partitioning import get_stored_hash_pairs
from signalyard.plans.stores import Stores
from signalyard.session import run_concurrently
from signalyard.settings import IngestSettings
from signalyard.sources.lake import read_lake
from signalyard.sources.scans import create_empty_df, union_by_name
from signalyard.sources.scratch import MaterializedTable, materialize
from signalyard.sources.sessions import validate_sessions, reduce_sessions

_DATA_COUNT_COLUMNS = ("source_count", "lake_count")


def find_map_differences(
    signal_map: DataFrame, lake: DataFrame, signal_col: str = SIGNAL
) -> DataFrame:
    """Return the (name, hash) pairs that the map lacks, duplicates, or has but the lake doesn't."""
    map_pairs_df = signal_map.select(
        column(signal_col), column(hash_column_name(signal_col))
    )
    return find_count_differences(
        map_pairs_df,
        _get_hash_pairs_as_strings(lake, signal_col),
        ("map_count", "lake_count"),
    )


def find_ledger_differences(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return unmatched catalog entries and ledger rows, including pending sessions."""
    return find_count_differences(entries, ledger, ("catalog_count", "ledger_count"))


def sort_canonically(messages: DataFrame) -> DataFrame:
    """Number the messages in lexicographic order so that two dumps can be diffed line by line."""
    return with_position(messages.select(*MESSAGE_COLUMNS), MESSAGE_COLUMNS)


@dataclass(frozen=True)
class Audit:
    """Runs the integrity checks against the output of an ingestion.

    `columns` are the string columns to compare. The first should identify the session.
    """

    spark: SparkSession
    settings: IngestSettings
    columns: Sequence[str] = MESSAGE_COLUMNS

    def data(self) -> DataFrame:
        """Compare the lake with the source files in the ledger, counting each file once."""
        return self._compare_data(PATH)[1]

    def signal_map(self) -> DataFrame:
        return find_map_differences(
            self._stores.signal_map().rows(), self._lake(), self.settings.signal_col
        )

    def ledger(self) -> DataFrame:
        return find_ledger_differences(self._entries(), self._stores.ledger())

    def summary(self) -> DataFrame:
        """Return one row of totals per check. A file is expected once per session that lists it."""
        mismatch, diff_df = self._compare_data(self.settings.id_col, PATH)
        row_counts = {
            "expected_rows": mismatch.left_rows,
            "actual_rows": mismatch.right_rows,
        }
        total_cols = {
            name: lit(count).cast("bigint") for name, count in row_counts.items()
        }
        pairs_df = _get_hash_pairs_as_strings(self._lake(), self.settings.signal_col)
        return union_by_name(
            [
                _summarize_check("data", diff_df).withColumns(total_cols),
                _summarize_check(
                    "map",
                    count_rows_per_side(pairs_df, self._stores.signal_map().rows()),
                ),
                _summarize_check(
                    "ledger",
                    count_rows_per_side(self._entries(), self._stores.ledger()),
                ),
            ]
        )

    @property
    def _stores(self) -> Stores:
        return Stores(self.spark, self.settings)

    def _entries(self) -> DataFrame:
        return deduplicate_catalog(
            self._stores.catalog(), self.settings.id_col, self.settings.size_col
        )

    def _lake(self) -> DataFrame:
        return read_lake(
            self.spark, self.settings.lake_path, self.settings.signal_col, self.columns
        )

    def _compare_data(self, *dedup_keys: str) -> tuple[DigestMismatch, DataFrame]:
        """Return the digest mismatch between source and lake, and the messages that cause it."""
        settings = self.settings
        columns = self.columns
        ledger = self._stores.ledger()
        if PATH not in ledger.columns:
            ledger = create_empty_df(self.spark, text_schema(*dedup_keys))
        recorded_df = ledger.select(*map(column, dedup_keys)).distinct()
        reduce_source = partial(
            reduce_sessions,
            schema=text_schema(*columns),
            files_per_scan=settings.files_per_scan,
        )

        def compute_source_digests() -> tuple[MaterializedTable, DataFrame]:
            exact_paths = settings.exact_paths
            validated = validate_sessions(
                recorded_df, settings.source_root, exact_paths=exact_paths
            )
            digests = reduce_source(
                validated, lambda df: compute_bucket_digests(df, columns, PATH)
            )
            return validated, materialize(digests)

        def compute_lake_digests() -> tuple[DataFrame, DataFrame]:
            df = self._lake()
            return df, materialize(compute_bucket_digests(df, columns))

        (sessions, source_digests), (lake, lake_digests) = run_concurrently(
            self.spark, compute_source_digests, compute_lake_digests
        )
        mismatch = compare_digests(source_digests, lake_digests, columns[0])
        if not mismatch.buckets:
            empty_df = create_empty_df(self.spark, text_schema(*columns))
            return mismatch, find_count_differences(
                empty_df, empty_df, _DATA_COUNT_COLUMNS
            )

        def count_candidate_rows(df: DataFrame) -> DataFrame:
            candidates_df = mismatch.narrowed(df).select(*map(column, columns))
            if sessions.metrics["file_count"] <= settings.files_per_scan:
                # A single scan isn't materialized, so leave the aggregation to the comparison.
                return candidates_df.withColumn("_copies", lit(1))
            return candidates_df.groupBy(*map(column, columns)).agg(
                F.count("*").alias("_copies")
            )

        candidate_sessions_df = sessions.frame.join(
            mismatch.among(source_digests), PATH, "left_semi"
        )
        source_counts_df = reduce_source(
            replace(sessions, frame=candidate_sessions_df), count_candidate_rows
        )
        return mismatch, find_count_differences(
            source_counts_df, mismatch.narrowed(lake), _DATA_COUNT_COLUMNS, "_copies"
        )


def _get_hash_pairs_as_strings(lake: DataFrame, signal_col: str) -> DataFrame:
    hash_col = hash_column_name(signal_col)
    return get_stored_hash_pairs(lake, signal_col).withColumn(
        hash_col, column(hash_col).cast("string")
    )


def _summarize_check(check_name: str, counts_df: DataFrame) -> DataFrame:
    """Aggregate a check's totals. The last two columns must be the expected and actual counts."""
    expected_col, actual_col = counts_df.columns[-2:]
    metrics = {
        "expected_rows": col(expected_col),
        "actual_rows": col(actual_col),
        "missing_rows": excess_count(expected_col, actual_col),
        "extra_rows": excess_count(actual_col, expected_col),
    }
    sums = (
        coalesce(F.sum(metric), lit(0)).alias(name) for name, metric in metrics.items()
    )
    return counts_df.select(lit(check_name).alias("check_name"), *sums)
