"""Read probed sessions as Avro with a unified schema, in scans of bounded size."""

import json
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from signalyard.columns import MESSAGE_COLUMNS, PATH, quoted, text_schema
from signalyard.sources.probing import READY, UNREACHABLE, probe_sessions
from signalyard.sources.scans import (
    FILES_PER_SCAN,
    file_attribute,
    materialize_union,
    load_files,
    create_empty_df,
    shares,
    spread,
    union_by_name,
)
from signalyard.sources.schemas import conform_to_schema, evolve_schema, needs_cast
from signalyard.sources.scratch import MaterializedTable, materialize_with_metrics

# This class ships with Spark, whereas the short name "avro" requires an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Transforms a batch of session records into the required result, such as counts.
Reduction = Callable[[DataFrame], DataFrame]

_FIRST_SCHEMA = "min_by(schema, location) AS schema"


class SessionScan(NamedTuple):
    """A batch of whole sessions and their records."""

    sessions: DataFrame
    records: DataFrame


def read_avro(
    spark: SparkSession,
    locations: list[str],
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read Avro paths in one scan. Fields are matched to `schema` by name; missing ones are null."""
    reader = spark.read.format(AVRO).options(**options)
    return load_files(
        spark, reader if schema is None else reader.schema(schema), locations
    )


def avro_to_spark_schema(spark: SparkSession, avro_schema: str) -> StructType:
    """Convert an Avro header schema to the schema Spark would infer, without opening any file."""
    parser_class = getattr(spark._jvm, "org.apache.avro.Schema$Parser")
    no_validation = getattr(spark._jvm, "org.apache.avro.NameValidator").NO_VALIDATION
    parsed = parser_class(no_validation).setValidateDefaults(False).parse(avro_schema)
    converted = getattr(
        spark._jvm, "org.apache.spark.sql.avro.SchemaConverters"
    ).toSqlType(parsed)
    return StructType.fromJson(json.loads(converted.dataType().json())).toNullable()


def summarize_layouts(files: DataFrame) -> list[Row]:
    """Aggregate a scan's files by `layout`: `schema`, distinct `locations`, `mentions` count."""
    aggregates = map(
        expr, [_FIRST_SCHEMA, "collect_set(location) AS locations", "count(1) mentions"]
    )
    return sorted(files.coalesce(1).groupBy("layout").agg(*aggregates).collect())


def materialize_sessions(probed_df: DataFrame) -> MaterializedTable:
    """Materialize ready sessions with a `file_count` metric, so they can't change mid-read."""
    return materialize_with_metrics(
        probed_df, file_count="coalesce(sum(size(files)), 0)"
    )


def scans_of(
    sessions: MaterializedTable,
    schema: StructType | str | None = None,
    labels: dict[str, str] | None = None,
    files_per_scan: int = FILES_PER_SCAN,
    base_schema: StructType | None = None,
) -> Iterator[SessionScan]:
    """Read the output of `materialize_sessions` in scans of about `files_per_scan` files.

    All scans share one schema. A file's records appear once per session that references it.
    `labels` maps new column names to the columns of `sessions` to add to the records. If `schema`
    is omitted, the probed header schemas are merged, with types in `base_schema` taking precedence.
    """
    spark, labels = sessions.frame.sparkSession, labels or {}
    label_exprs = [
        f"{quoted(source)} AS _label_{i}" for i, source in enumerate(labels.values())
    ]
    layout_schemas = read_schema = None
    for batch_df in shares(
        sessions.frame, sessions.metrics["file_count"], files_per_scan
    ):
        files_df = batch_df.selectExpr("inline(files)", *label_exprs)
        if not (layouts := summarize_layouts(files_df)):
            continue
        if layout_schemas is None:
            all_layouts = (
                layouts
                if batch_df is sessions.frame
                else _collect_layout_schemas(sessions.frame)
            )
            layout_schemas = {
                row.layout: avro_to_spark_schema(spark, row["schema"])
                for row in all_layouts
            }
            read_schema = _resolve_read_schema(
                list(layout_schemas.values()), schema, base_schema or StructType()
            )
        records_df = _read_records(spark, layouts, layout_schemas, read_schema)
        reference_count = sum(row.mentions for row in layouts)
        if labels or reference_count > sum(len(row.locations) for row in layouts):
            lookup_df = files_df.selectExpr(
                "location AS _file", "* EXCEPT (location, layout, schema)"
            )
            can_broadcast = reference_count <= 2 * FILES_PER_SCAN
            records_df = _attach_labels(
                records_df,
                broadcast(lookup_df) if can_broadcast else lookup_df,
                list(labels),
            )
        yield SessionScan(batch_df, records_df.drop("_file"))


def scan_sessions(sessions: MaterializedTable, *args, **options) -> Iterator[DataFrame]:
    """Yield the records of each scan from `scans_of`."""
    return (scan.records for scan in scans_of(sessions, *args, **options))


def _collect_layout_schemas(sessions: DataFrame) -> list[Row]:
    files_df = sessions.selectExpr("inline(files)")
    return sorted(files_df.groupBy("layout").agg(expr(_FIRST_SCHEMA)).collect())


def _attach_labels(
    records_df: DataFrame, names: DataFrame, labels: list[str]
) -> DataFrame:
    joined_df = records_df.join(
        names.selectExpr("*", "true AS _is_named"), "_file", "left"
    )
    match_check = "coalesce(_is_named, raise_error(concat('scanned a file of no session: ', _file)))"
    return joined_df.filter(match_check).selectExpr(
        *(quoted(name) for name in records_df.columns if name not in labels),
        *(f"_label_{i} AS {quoted(name)}" for i, name in enumerate(labels)),
    )


def _resolve_read_schema(
    stored: list[StructType], schema: StructType | str | None, base_schema: StructType
) -> StructType:
    """Build the read schema, with types in `base_schema` taking precedence.

    A declared `schema` keeps all its fields. Without one, fields of `base_schema` are included
    only if at least one file has them.
    """
    if schema is not None:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        fields = [
            base_schema[field.name] if field.name in base_schema.names else field
            for field in declared_schema
        ]
        return evolve_schema(StructType(fields), stored, is_closed=True)
    present_cols = {
        field.name.lower() for file_schema in stored for field in file_schema
    }
    return evolve_schema(
        StructType([f for f in base_schema if f.name.lower() in present_cols]), stored
    )


def _read_records(
    spark: SparkSession,
    layouts: list[Row],
    stored: dict[str, StructType],
    wanted: StructType,
) -> DataFrame:
    """Read files with the `wanted` schema, adding each record's source path as `_file`.

    Files with matching types share one scan. Those that need a cast take one scan per layout.
    """
    output_schema = StructType([*wanted, *text_schema("_file")])

    def read_files(locations: list[str], read_schema: StructType) -> DataFrame:
        df = read_avro(spark, sorted(locations), read_schema)
        return df.withColumn("_file", file_attribute(df, "file_path"))

    compatible_paths, cast_dfs = [], []
    for row in layouts:
        if needs_cast(stored[row.layout], wanted):
            cast_dfs.append(
                conform_to_schema(
                    read_files(row.locations, stored[row.layout]), output_schema
                )
            )
        else:
            compatible_paths += row.locations
    return union_by_name(
        [read_files(compatible_paths, wanted), *cast_dfs]
        if compatible_paths
        else cast_dfs
    )


def validate_sessions(
    paths: DataFrame, source_root: str, **probe_options
) -> MaterializedTable:
    """Probe `paths` and return the ready sessions, materialized.

    Raises OSError if storage is unreachable, so that a transient failure isn't mistaken for a
    file with no messages.
    """
    probed = materialize_with_metrics(
        probe_sessions(
            spread(paths.select(PATH).dropna(), PATH), source_root, **probe_options
        ),
        ready=f"count_if(status = '{READY}')",
        file_count=f"coalesce(sum(if(status = '{READY}', size(files), 0)), 0)",
        unreachable=f"min(if(status = '{UNREACHABLE}', {PATH}, NULL))",
    )
    if (path := probed.metrics["unreachable"]) is not None:
        raise OSError(f"could not read {source_root}{path}")
    ready_df = probed.frame.filter(f"status = '{READY}'")
    return replace(probed, frame=ready_df, row_count=probed.metrics["ready"])


def reduce_sessions(
    sessions: MaterializedTable,
    reduction: Reduction,
    schema: StructType | str | None = None,
    files_per_scan: int = FILES_PER_SCAN,
) -> DataFrame:
    """Apply `reduction` to the records of sessions from `validate_sessions`, each with its `path`.

    The reduction runs once per scan, and only its output is materialized between scans. A group
    can therefore have one partial aggregate per scan, which the caller must combine.
    """
    base_schema = text_schema(*MESSAGE_COLUMNS)
    declared_cols = schema.names if isinstance(schema, StructType) else ()
    required_cols = dict.fromkeys([*MESSAGE_COLUMNS, *declared_cols, PATH])
    empty_df = create_empty_df(sessions.frame.sparkSession, text_schema(*required_cols))

    def add_missing_columns(df: DataFrame) -> DataFrame:
        present_cols = {name.lower() for name in df.columns}
        missing_cols = (
            name for name in required_cols if name.lower() not in present_cols
        )
        return df.selectExpr(
            "*", *(f"string(NULL) AS {quoted(name)}" for name in missing_cols)
        )

    scans = scan_sessions(sessions, schema, {PATH: PATH}, files_per_scan, base_schema)
    return materialize_union(
        (reduction(add_missing_columns(df)) for df in scans), reduction(empty_df)
    )


def messages_of(
    sessions: MaterializedTable,
    schema: StructType | str | None = None,
    files_per_scan: int = FILES_PER_SCAN,
) -> DataFrame:
    """Read sessions from `validate_sessions` into one DataFrame, with each record's `path`."""
    return reduce_sessions(sessions, lambda df: df, schema, files_per_scan)


def read_session_messages(
    paths: DataFrame,
    source_root: str,
    schema: StructType | str | None = None,
    files_per_scan: int = FILES_PER_SCAN,
    **probe_options,
) -> DataFrame:
    """Return the records of readable sessions, once per row of `paths`, each with its `path`."""
    return messages_of(
        validate_sessions(paths, source_root, **probe_options), schema, files_per_scan
    )
