"""Deduplicate the catalog and select the sessions that await ingestion.

An *entry* is the deduplicated catalog row for a session id. It is *pending* if its id is not in
the ledger, and *ready* if it is pending and its file is readable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from signalyard.columns import PATH, column, quoted
from signalyard.functions.text import as_number, as_number_sql
from signalyard.sources.avro_container import MAGIC

NO_ID = "no_id"
NO_PATH = "no_path"
BAD_SIZE = "bad_size"
PENDING = "pending"


def numeric_size(size_col: str = "size") -> Column:
    """Cast the size to double, which unlike float keeps realistic message counts exact."""
    return as_number(size_col)


def row_rejection_reason(id_col: str = "id", size_col: str = "size") -> Column:
    """Return the reason a catalog row is invalid, or null if it is valid."""
    return expr(
        f"""CASE WHEN {quoted(id_col)} IS NULL THEN '{NO_ID}'
                 WHEN {PATH} IS NULL THEN '{NO_PATH}'
                 WHEN ({as_number_sql(size_col)} >= 0) IS NOT TRUE THEN '{BAD_SIZE}' END"""
    )


def deduplicate_catalog(
    catalog: DataFrame, id_col: str = "id", size_col: str = "size"
) -> DataFrame:
    """Keep one valid row per id, choosing the minimum so that the result is deterministic."""
    valid_df = catalog.filter(row_rejection_reason(id_col, size_col).isNull())
    min_row_df = valid_df.groupBy(column(id_col)).agg(expr("min(struct(*)) AS _row"))
    # Select the id from the grouping key so that a later join on it avoids another shuffle.
    fields = [
        quoted(name) if name == id_col else f"_row.{quoted(name)}"
        for name in catalog.columns
    ]
    return min_row_df.selectExpr(*fields)


def get_recorded_ids(ledger: DataFrame, id_col: str = "id") -> DataFrame:
    """Return the distinct non-null ids in the ledger."""
    return ledger.select(column(id_col)).filter(column(id_col).isNotNull()).distinct()


def filter_pending_entries(
    entries: DataFrame, ledger: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Keep entries whose id is not in the ledger. A changed row with a known id is not pending."""
    pending_df = entries.join(get_recorded_ids(ledger, id_col), id_col, "left_anti")
    return pending_df.select(*map(column, entries.columns))


def get_pending_and_invalid_rows(
    catalog: DataFrame, ledger: DataFrame, id_col: str = "id", size_col: str = "size"
) -> DataFrame:
    """Return the pending entries and all invalid rows, using one scan per table and one shuffle.

    Each result has the original `row`, its `id`, `path` and numeric `size`, and a `status` that is
    `PENDING` or the rejection reason. Invalid rows have size 0, and `copy` distinguishes their
    duplicates.
    """
    rejection_reason = row_rejection_reason(id_col, size_col).alias("defect")
    catalog_rows_df = catalog.select(
        expr("struct(*) AS row"), rejection_reason
    ).selectExpr(
        "*",
        f"row.{quoted(id_col)} AS id",
        "if(defect IS NULL, NULL, monotonically_increasing_id()) AS copy",
    )
    ledger_ids_df = ledger.selectExpr(f"{quoted(id_col)} AS id")
    grouped = catalog_rows_df.unionByName(
        ledger_ids_df, allowMissingColumns=True
    ).groupBy("id", "copy")
    merged_df = grouped.agg(
        expr(
            "struct(min(row) AS row, min(defect) AS defect, every(row IS NOT NULL) AS new) AS m"
        )
    )
    return merged_df.filter("m.new").selectExpr(
        "m.row",
        "id",
        f"m.row.{PATH}",
        f"if(m.defect IS NULL, try_cast(m.row.{quoted(size_col)} AS double), 0D) AS size",
        f"coalesce(m.defect, '{PENDING}') AS status",
        "copy",
    )


def filter_entries_by_sessions(
    entries: DataFrame, sessions: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Keep the entries whose id appears in `sessions`, leaving their columns unchanged."""
    matched_df = entries.join(get_recorded_ids(sessions, id_col), id_col, "left_semi")
    return matched_df.select(*map(column, entries.columns))


def manifest_columns(id_col: str = "id", size_col: str = "size") -> list[Column]:
    """Return the columns needed for planning, aliased to `id`, `path` and a numeric `size`."""
    return [column(id_col).alias("id"), col(PATH), numeric_size(size_col).alias("size")]


def to_manifest(
    entries: DataFrame, id_col: str = "id", size_col: str = "size"
) -> DataFrame:
    """Project the entries to `manifest_columns`."""
    return entries.select(*manifest_columns(id_col, size_col))


def filter_avro_files(files: DataFrame) -> DataFrame:
    """Keep the files in a storage listing that start with the Avro magic bytes."""
    return files.filter(col("magic") == lit(MAGIC)).drop("magic")


def resolved_path() -> Column:
    """Normalize `path` by resolving empty, `.` and `..` segments; null if it escapes its root."""
    return expr(
        f"""aggregate(split({PATH}, '/'), CAST(array() AS array<string>), (steps, step) ->
            CASE WHEN step IN ('', '.') THEN steps
                 WHEN step != '..' THEN array_append(steps, step)
                 WHEN size(steps) > 0 THEN slice(steps, 1, size(steps) - 1) END,
            steps -> array_join(steps, '/'))"""
    )


def get_ready_sessions(
    catalog: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    normalize_paths: bool = False,
) -> DataFrame:
    """Join the manifest of pending entries to the Avro files in a storage listing.

    Paths are compared verbatim unless `normalize_paths` is set.
    """
    pending_df = to_manifest(
        filter_pending_entries(deduplicate_catalog(catalog), ledger)
    )
    if normalize_paths:
        pending_df = pending_df.withColumn(PATH, resolved_path())
    return pending_df.join(filter_avro_files(files), PATH)


def build_catalog_from_listing(files: DataFrame) -> DataFrame:
    """Build a catalog for a delivery that lacks one, with one session per file, sized in bytes."""
    return files.select(
        col(PATH).alias("id"), PATH, col("byte_count").cast("string").alias("size")
    )
