"""Reports on the session catalog, ingestion ledger and backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from signalyard.analytics import catalog as reports
from signalyard.operators import catalog as planning
from signalyard.operators.admission import rank_sessions
from signalyard.operators.multiset import align_to_schema
from signalyard.operators.ordering import with_position
from signalyard.plans import recovery
from signalyard.queries import sql
from signalyard.queries.tables import Source, open_tables
from signalyard.settings import IngestSettings
from signalyard.sources.probing import source_path
from signalyard.sources.scratch import materialize_with_metrics, new_scratch_path

# Session file root from the sample settings, used because snapshots don't record their source root.
SAMPLE_SOURCE_ROOT = "./data/input/data/"

# Batch previews assume a budget that clears the backlog in about four cycles.
BUDGET_SHARE = 0.25


def _source_root(source: Source) -> str:
    return (
        source.source_root if isinstance(source, IngestSettings) else SAMPLE_SOURCE_ROOT
    )


def dedup_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the catalog to one row per session id."""
    return planning.deduplicate_catalog(open_tables(spark, source).catalog)


DEDUP_CATALOG_SQL = f"WITH {sql.ENTRIES_CTE} SELECT {sql.CATALOG_COLUMNS} FROM entries"


def project_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the id, path and numeric size of each session."""
    return planning.to_manifest(dedup_catalog(spark, source))


PROJECT_MANIFEST_SQL = (
    f"WITH {sql.ENTRIES_CTE} SELECT id, path, weight AS size FROM entries"
)


def cast_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalog row's raw and parsed size. Non-numeric sizes parse to null."""
    catalog_df = open_tables(spark, source).catalog
    return catalog_df.select(
        "id", "size", planning.numeric_size().alias("numeric_size")
    )


CAST_SIZE_SQL = (
    f"SELECT id, size, {sql.number('size')} AS numeric_size FROM session_catalog"
)


def resolve_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each session's path against the source root."""
    source_path_col = source_path(_source_root(source), col("path"))
    return dedup_catalog(spark, source).select(
        "id", source_path_col.alias("source_path")
    )


RESOLVE_PATHS_SQL = f"""
WITH {sql.ENTRIES_CTE} SELECT id, '{SAMPLE_SOURCE_ROOT}' || path AS source_path FROM entries"""


def pending_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sessions missing from the ledger, whether or not their files are readable."""
    tables = open_tables(spark, source)
    return planning.filter_pending_entries(
        planning.deduplicate_catalog(tables.catalog), tables.ledger
    )


PENDING_SESSIONS_SQL = f"""
WITH {sql.ENTRIES_CTE} SELECT {sql.CATALOG_COLUMNS} FROM entries ANTI JOIN ingest_ledger USING (id)"""


def align_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Align the ledger to the catalog schema so that the two can be compared."""
    tables = open_tables(spark, source)
    return align_to_schema(tables.ledger, tables.catalog)


ALIGN_COLUMNS_SQL = f"SELECT {sql.CATALOG_COLUMNS} FROM ingest_ledger"


def largest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sessions by descending size, breaking ties by id."""
    return with_position(
        project_manifest(spark, source).drop("path"), [desc("size"), "id"]
    )


LARGEST_FIRST_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY weight DESC, id) AS position, id, weight AS size FROM entries"""


def running_load(spark: SparkSession, source: Source) -> DataFrame:
    """Rank ready sessions in ingestion order, with the cumulative load of preceding sessions."""
    tables = open_tables(spark, source)
    ready_df = planning.get_ready_sessions(tables.catalog, tables.ledger, tables.files)
    materialized = materialize_with_metrics(ready_df.select("id", "size"))
    return rank_sessions(materialized.frame, materialized.row_count)


RUNNING_LOAD_SQL = f"WITH {sql.RANKED_CTE} SELECT id, weight AS size, position, load_before FROM ranked"


def plan_next_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the next batch, with a budget of 25% of the total size of the ready sessions."""
    tables = open_tables(spark, source)
    return reports.next_batch(
        tables.catalog, tables.ledger, tables.files, _source_root(source), BUDGET_SHARE
    )


PLAN_NEXT_BATCH_SQL = f"""
WITH {sql.RANKED_CTE}
SELECT id, '{SAMPLE_SOURCE_ROOT}' || path AS source_path, weight AS size, position, load_before,
       load_before < budget AS admitted
FROM ranked"""


def admit_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sessions admitted to the previewed batch."""
    return (
        plan_next_batch(spark, source)
        .filter("admitted")
        .select("id", "size", "position")
    )


ADMIT_BATCH_SQL = f"""
WITH {sql.RANKED_CTE} SELECT id, weight AS size, position FROM ranked WHERE load_before < budget"""


def ingested_catalog_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog rows that the previewed batch would add to the ledger."""
    return planning.filter_entries_by_sessions(
        dedup_catalog(spark, source), admit_batch(spark, source)
    )


INGESTED_CATALOG_ROWS_SQL = f"""
WITH {sql.RANKED_CTE} SELECT {sql.CATALOG_COLUMNS} FROM ranked WHERE load_before < budget"""


def validate_catalog(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Label each catalog row as ready or with a skip reason, and write the rejected rows."""
    tables = open_tables(spark, source)
    report_path = output_path or new_scratch_path(spark, "rejected-rows")
    return reports.validate(tables.catalog, tables.ledger, tables.files, report_path)


VALIDATE_CATALOG_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN id IS NULL THEN 'no_id' WHEN path IS NULL THEN 'no_path'
                   WHEN NOT coalesce({sql.number("size")} >= 0, false) THEN 'bad_size' END
                       AS defect,
           row_number() OVER (PARTITION BY id, defect ORDER BY path, size, vehicle_id NULLS FIRST,
                              firmware NULLS FIRST, note NULLS FIRST) AS place
    FROM session_catalog)
SELECT id, path, size,
       CASE WHEN defect IS NOT NULL THEN defect WHEN place > 1 THEN 'duplicate'
            WHEN id IN (SELECT id FROM ingest_ledger) THEN 'ingested'
            WHEN magic IS NULL THEN 'file_missing' WHEN {sql.IS_AVRO} THEN 'ready'
            ELSE 'not_avro' END AS status
FROM checked LEFT JOIN session_files USING (path)"""


def catalog_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find ids with conflicting catalog rows and paths listed under multiple ids."""
    return reports.find_conflicts(open_tables(spark, source).catalog)


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in sql.CATALOG_COLUMNS.split(", ")
)
CATALOG_CONFLICTS_SQL = f"""
SELECT 'id' AS kind, id AS subject, count(DISTINCT [{sql.CATALOG_COLUMNS}]) AS variant_count,
       count(*) AS row_count, concat_ws(',', {_DIFFERING}) AS differing_columns
FROM session_catalog WHERE id IS NOT NULL GROUP BY id HAVING variant_count > 1
UNION ALL
SELECT 'path', path, count(DISTINCT id), count(*), concat_ws(',', {_DIFFERING})
FROM session_catalog WHERE path IS NOT NULL GROUP BY path HAVING count(DISTINCT id) > 1"""


def catalog_orphan_files(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Find Avro files missing from the catalog, and write proposed catalog entries for them."""
    tables = open_tables(spark, source)
    proposal_path = output_path or new_scratch_path(spark, "catalog-proposal")
    return reports.find_orphan_files(
        tables.files,
        tables.catalog,
        tables.ledger,
        tables.message_counts,
        proposal_path,
    )


CATALOG_ORPHAN_FILES_SQL = f"""
WITH votes AS (
    SELECT path, db_catalog_key AS id FROM messages WHERE db_catalog_key IS NOT NULL
    GROUP BY path, id
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, id) = 1)
SELECT f.path, id, (SELECT count(*) FROM messages m WHERE m.path = f.path) AS size,
       coalesce(id IN (SELECT id FROM session_catalog UNION SELECT id FROM ingest_ledger), false)
           AS id_taken
FROM session_files f ANTI JOIN session_catalog USING (path) LEFT JOIN votes USING (path)
WHERE {sql.IS_AVRO}"""


def reconcile_session_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each session's declared size with its source file and lake row counts."""
    tables = open_tables(spark, source)
    return reports.compare_session_counts(
        tables.catalog, tables.ledger, tables.message_counts, tables.lake
    )


RECONCILE_SESSION_COUNTS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT id, weight AS declared_size,
       (SELECT count(*) FROM messages m WHERE m.path = e.path) AS source_count,
       (SELECT count(*) FROM messages m
             WHERE m.path = e.path AND db_catalog_key IS DISTINCT FROM e.id)
           AS foreign_count,
       (SELECT count(*) FROM lake_messages WHERE db_catalog_key = e.id) AS lake_count,
       EXISTS (FROM ingest_ledger l WHERE l.id = e.id) AS recorded,
       weight = (SELECT count(*) FROM messages m WHERE m.path = e.path) AS size_matches
FROM entries e"""


def backlog_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the backlog of readable sessions by upload day, to help choose a batch budget."""
    tables = open_tables(spark, source)
    return reports.summarize_backlog_by_day(tables.catalog, tables.ledger, tables.files)


BACKLOG_BY_DAY_SQL = f"""
WITH {sql.READY_CTE}
SELECT modified_at::DATE AS upload_day, count(*) AS session_count, sum(weight) AS total_size,
       sum(byte_count)::BIGINT AS total_bytes,
       sum(sum(weight)) OVER (ORDER BY upload_day) AS cumulative_size,
       ((SELECT max(modified_at)::DATE FROM session_files) - upload_day)::INTEGER AS age_days
FROM ready GROUP BY upload_day"""


def rebuild_ledger(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Rebuild the ledger from the lake, and write it with a list of partially ingested sessions."""
    tables = open_tables(spark, source)
    output_dir = output_path or new_scratch_path(spark, "rebuilt-ledger")
    paths = f"{output_dir}/ledger", f"{output_dir}/incomplete"
    return recovery.rebuild_ledger(
        tables.catalog, tables.message_counts, tables.lake, *paths
    )


REBUILD_LEDGER_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT {sql.CATALOG_COLUMNS} FROM entries e
WHERE (SELECT count(*) FROM lake_messages WHERE db_catalog_key = e.id)
      >= greatest(1, (SELECT count(*) FROM messages m
            WHERE m.path = e.path AND db_catalog_key = e.id))"""
