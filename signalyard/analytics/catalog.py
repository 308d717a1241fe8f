"""Catalog reports: the next ingestion batch, the backlog, and consistency checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from signalyard.columns import PATH, SESSION, column
from signalyard.operators.admission import fits_budget, rank_sessions
from signalyard.operators.catalog import (
    BAD_SIZE,
    NO_ID,
    NO_PATH,
    filter_avro_files,
    deduplicate_catalog,
    to_manifest,
    get_ready_sessions,
    get_recorded_ids,
    row_rejection_reason,
)
from signalyard.operators.multiset import align_to_schema, missing_rows
from signalyard.sources.avro_container import MAGIC
from signalyard.sources.csv_tables import write_csv
from signalyard.sources.probing import FILE_MISSING, NOT_AVRO, READY, source_path
from signalyard.sources.scratch import materialize, materialize_with_metrics

DUPLICATE, INGESTED = "duplicate", "ingested"

_REJECTED_STATUSES = (NO_ID, NO_PATH, BAD_SIZE, FILE_MISSING, NOT_AVRO)


def next_batch(
    catalog: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    source_root: str,
    budget_fraction: float,
) -> DataFrame:
    """Rank the ready sessions and flag those that fit in `budget_fraction` of their total size."""
    ready = materialize_with_metrics(
        get_ready_sessions(catalog, ledger, files).select("id", PATH, "size"),
        total=F.sum("size"),
    )
    budget = (ready.metrics["total"] or 0.0) * budget_fraction
    return rank_sessions(ready.frame, ready.row_count).select(
        "id",
        source_path(source_root, col(PATH)).alias("source_path"),
        "size",
        "position",
        "load_before",
        fits_budget(budget).alias("admitted"),
    )


def classify_catalog_rows(
    catalog: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Add a `status` to every catalog row: ready for ingestion, or the reason it is skipped."""
    rejection_reason = row_rejection_reason()
    entries = deduplicate_catalog(catalog)
    entry_status = (
        when(col("_recorded"), INGESTED)
        .when(isnull("_is_avro"), FILE_MISSING)
        .when(col("_is_avro"), READY)
        .otherwise(NOT_AVRO)
    )
    file_formats = files.select(PATH, (col("magic") == lit(MAGIC)).alias("_is_avro"))
    classified = (
        entries.join(
            get_recorded_ids(ledger).withColumn("_recorded", lit(True)), "id", "left"
        )
        .join(file_formats, PATH, "left")
        .select(*map(column, catalog.columns), entry_status.alias("status"))
    )
    invalid_rows = catalog.filter(rejection_reason.isNotNull()).withColumn(
        "status", rejection_reason
    )
    duplicates = missing_rows(catalog.filter(rejection_reason.isNull()), entries)
    return classified.unionByName(invalid_rows).unionByName(
        duplicates.withColumn("status", lit(DUPLICATE))
    )


def validate(
    catalog: DataFrame, ledger: DataFrame, files: DataFrame, report_path: str
) -> DataFrame:
    """Return the statuses from `classify_catalog_rows` and write rejected rows to a CSV report."""
    statuses = materialize(classify_catalog_rows(catalog, ledger, files))
    rejected = statuses.filter(col("status").isin(*_REJECTED_STATUSES))
    write_csv(
        rejected.withColumnRenamed("status", "reason").hint("rebalance"), report_path
    )
    return statuses.select("id", PATH, "size", "status")


def find_conflicts(catalog: DataFrame) -> DataFrame:
    """Find ids with conflicting rows, and paths with multiple ids, which would be loaded twice."""
    variants = catalog.groupBy(*map(column, catalog.columns)).agg(
        count("*").alias("_copies")
    )
    differing_columns = concat_ws(
        ",",
        *(when(_has_multiple_values(column(name)), name) for name in catalog.columns)
    )

    def find_conflicts_by(key_column: str, variant_count: Column) -> DataFrame:
        grouped = variants.filter(isnotnull(key_column)).groupBy(
            col(key_column).alias("subject")
        )
        key_stats = grouped.agg(
            variant_count.alias("variant_count"),
            F.sum("_copies").alias("row_count"),
            differing_columns.alias("differing_columns"),
        )
        return key_stats.filter("variant_count > 1").select(
            lit(key_column).alias("kind"), "*"
        )

    return find_conflicts_by("id", count("*")).unionByName(
        find_conflicts_by(PATH, count_distinct("id"))
    )


def _has_multiple_values(values: Column) -> Column:
    return (F.min(values) != F.max(values)) | count(values).between(1, count("*") - 1)


def find_orphan_files(
    files: DataFrame,
    catalog: DataFrame,
    ledger: DataFrame,
    message_counts: DataFrame,
    proposal_path: str,
) -> DataFrame:
    """Find Avro files that the catalog doesn't reference, inferring id and size from their content.

    Files with an unused id are written to a catalog CSV that can be added to the catalog directory.
    """
    orphans = materialize_with_metrics(
        filter_avro_files(files)
        .join(catalog.select(PATH).distinct(), PATH, "left_anti")
        .select(PATH)
    )
    orphan_counts = message_counts.join(orphans.join_side, PATH, "left_semi")
    frequency_sort_key = when(isnotnull(SESSION), struct(-col("count"), SESSION))
    inferred_entries = orphan_counts.groupBy(PATH).agg(
        F.min(frequency_sort_key)[SESSION].alias("id"), F.sum("count").alias("size")
    )
    existing_ids = get_recorded_ids(
        catalog.select("id").union(ledger.select("id"))
    ).withColumn("id_taken", lit(True))
    orphan_report = materialize(
        orphans.frame.join(inferred_entries, PATH, "left")
        .join(existing_ids, "id", "left")
        .fillna({"size": 0, "id_taken": False})
        .select(PATH, "id", "size", "id_taken")
    )
    proposals = align_to_schema(
        orphan_report.filter("id IS NOT NULL AND NOT id_taken"), catalog
    )
    write_csv(proposals.hint("rebalance"), proposal_path)
    return orphan_report


def compare_session_counts(
    catalog: DataFrame, ledger: DataFrame, message_counts: DataFrame, lake: DataFrame
) -> DataFrame:
    """Reconcile each entry's declared size with its row counts in the source file and the lake."""
    session_id = col(SESSION).alias("id")
    session_counts = materialize(
        message_counts.select(PATH, session_id, col("count").alias("own_count"))
    )
    file_counts = session_counts.groupBy(PATH).agg(
        F.sum("own_count").alias("source_count")
    )
    return (
        to_manifest(deduplicate_catalog(catalog))
        .join(
            lake.groupBy(session_id).agg(count("*").alias("lake_count")), "id", "left"
        )
        .join(get_recorded_ids(ledger).withColumn("recorded", lit(True)), "id", "left")
        .join(session_counts, [PATH, "id"], "left")
        .join(file_counts, PATH, "left")
        .fillna({"own_count": 0, "source_count": 0, "lake_count": 0, "recorded": False})
        .select(
            "id",
            col("size").alias("declared_size"),
            "source_count",
            (col("source_count") - col("own_count")).alias("foreign_count"),
            "lake_count",
            "recorded",
            (col("size") == col("source_count")).alias("size_matches"),
        )
    )


def summarize_backlog_by_day(
    catalog: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Aggregate the ready sessions by upload day, with age relative to the newest listed file."""
    upload_day = col("modified_at").cast("date")
    daily_totals = (
        get_ready_sessions(catalog, ledger, files)
        .groupBy(upload_day.alias("upload_day"))
        .agg(
            count("*").alias("session_count"),
            F.sum("size").alias("total_size"),
            F.sum("byte_count").alias("total_bytes"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("upload_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_totals.select(
        "*",
        F.sum("total_size").over(cumulative_window).alias("cumulative_size"),
        datediff(files.select(F.max(upload_day)).scalar(), "upload_day").alias(
            "age_days"
        ),
    )
