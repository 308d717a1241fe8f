"""Lossless I/O for CSV tables with a header: catalog, ledger, signal map and reports.

Nulls are stored as empty fields and empty strings as `""`. Whitespace, quotes and line breaks are
preserved.
"""

import csv
import io
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from signalyard.columns import quoted, text_schema
from signalyard.session import batched_listing
from signalyard.sources.scans import file_attribute, load_files, list_table_files
from signalyard.sources.storage import (
    StorageEntry,
    Storage,
    map_in_threads,
    escape_globs,
)

# Spark reads its null marker and unquoted empty fields as null. Using a marker that never occurs
# in the data keeps quoted empty fields as empty strings.
_NULL_MARKER = "\x00\x00null"
_RAW_RECORD_COL = "_raw_record"
_HEADER_BYTES = 1 << 14
_PLAIN_HEADER_PATTERN = re.compile(rb"([\w .-]+(?:,[\w .-]+)*)\r?\n")


@dataclass(frozen=True)
class CsvDialect:
    """Escaping and null-handling options for a CSV table.

    `escape` escapes quotes in quoted fields; files written with Spark's defaults need a backslash.
    `empty_is_null` reads `""` as null, for producers that quote every field.
    """

    escape: str = '"'
    empty_is_null: bool = False


STANDARD_DIALECT = CsvDialect()


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = STANDARD_DIALECT,
    columns: list[str] | None = None,
    file_col: str | None = None,
    files: Collection[StorageEntry] = (),
) -> DataFrame:
    """Read a CSV file or folder with LF line endings, as written by `write_csv`, as string columns.

    Fields are mapped by position to `columns`, which defaults to the header. Missing trailing
    fields are null and extra fields are dropped. `file_col` adds each row's source file name.
    If `files` is given, only those files of the table are read.
    """
    reader = _build_reader(spark, dialect)
    if columns := columns or _read_header(spark, path, dialect):
        reader = reader.schema(text_schema(*columns))
    return _scan_csv(spark, reader, path, files, file_col)


def _scan_csv(
    spark: SparkSession,
    reader: DataFrameReader,
    path: str,
    files: Collection[StorageEntry],
    file_col: str | None,
) -> DataFrame:
    if files:
        df = load_files(
            spark, reader.format("csv"), sorted(file.location for file in files)
        )
    else:
        with batched_listing(spark):
            df = reader.csv(path)
    return df.withColumn(file_col, file_attribute(df, "file_name")) if file_col else df


def _build_reader(spark: SparkSession, dialect: CsvDialect) -> DataFrameReader:
    return spark.read.options(
        header=True,
        multiLine=True,
        lineSep="\n",
        escape=dialect.escape,
        nullValue="" if dialect.empty_is_null else _NULL_MARKER,
    )


def _read_header(spark: SparkSession, path: str, dialect: CsvDialect) -> list[str]:
    """Return the header of a folder's latest file, so Spark doesn't inspect every file for one.

    File names starting with a digit are treated as timestamps. Ledger columns are only ever added,
    so the latest header is complete. A plain header is parsed directly, which saves a Spark job.
    """
    storage = Storage(spark, path)
    if not (file_names := storage.names(path) if storage.is_folder(path) else []):
        return []
    latest_path = (
        f"{path}/{max(file_names, key=lambda name: (name[0].isdigit(), name))}"
    )
    if storage.is_folder(latest_path) or not (
        head := storage.first_bytes(latest_path, _HEADER_BYTES)
    ):
        return []
    if header_match := _PLAIN_HEADER_PATTERN.match(head):
        header = header_match[1].decode().split(",")
        if len({name.lower() for name in header}) == len(header):
            return header
    return _build_reader(spark, dialect).csv(escape_globs(latest_path)).columns


def read_delivered_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = STANDARD_DIALECT,
    columns: list[str] | None = None,
    file_col: str | None = None,
    files: Collection[StorageEntry] = (),
) -> DataFrame:
    """Like `read_csv`, but for files from external systems, whose records may end in LF or CRLF.

    Spark's line-ending detection would also rewrite a CRLF inside a quoted field. Instead, records
    are split on LF, and the last field's trailing CR is stripped if the raw record shows it is
    unquoted. Unless `columns` is given, a file whose header has a different column order raises
    ValueError, as its values would land in the wrong columns. Data records are not validated.
    """
    raw_names = (
        columns
        or _read_header(spark, path, dialect)
        or read_csv(spark, path, dialect).columns
    )
    names = [name.removeprefix("\ufeff").removesuffix("\r") for name in raw_names]
    if not names:
        return read_csv(spark, path, dialect, file_col=file_col)
    if not columns:
        storage = Storage(spark, path)
        files_to_check = files or list_table_files(spark, path)
        map_in_threads(
            lambda file: _check_column_order(storage, file, names, dialect),
            files_to_check,
        )
    # Spark exposes the raw text of records with fewer fields than the schema, so add a dummy column.
    reader = _build_reader(spark, dialect).option(
        "columnNameOfCorruptRecord", _RAW_RECORD_COL
    )
    raw_df = _scan_csv(
        spark,
        reader.schema(text_schema(*names, "_surplus", _RAW_RECORD_COL)),
        path,
        files,
        file_col,
    )
    schema = ", ".join(f"{quoted(name)} string" for name in names)
    reparse_expr = f"from_csv({_RAW_RECORD_COL}, {_sql_literal(schema)}, map('escape', {_sql_literal(dialect.escape)}))"
    field_exprs = [_strip_trailing_cr(name, reparse_expr) for name in names]
    records_df = raw_df.filter(
        f"NOT ({quoted(names[0])} <=> chr(13) AND {_RAW_RECORD_COL} <=> '')"
    )
    return records_df.selectExpr(
        *field_exprs, *([quoted(file_col)] if file_col else [])
    )


def _strip_trailing_cr(col_name: str, reparse_expr: str) -> str:
    """Build SQL that strips a field's trailing CR, unless it remains in the reparsed raw record."""
    field = quoted(col_name)
    differs_on_reparse = (
        f"{_RAW_RECORD_COL} IS NOT NULL AND NOT ({reparse_expr}.{field} <=> {field})"
    )
    is_line_ending = f"endswith({field}, chr(13)) AND {differs_on_reparse}"
    return f"if({is_line_ending}, nullif(left({field}, length({field}) - 1), ''), {field}) AS {field}"


def _check_column_order(
    storage: Storage, file: StorageEntry, col_names: list[str], dialect: CsvDialect
) -> None:
    """Raise if a file's first record has several of the column names and any is out of position."""
    head = storage.first_bytes(file.location, _HEADER_BYTES).decode(
        "utf-8-sig", "replace"
    )
    escape = None if dialect.escape == '"' else dialect.escape
    header = next(
        filter(None, csv.reader(io.StringIO(head, newline=""), escapechar=escape)), []
    )
    is_misplaced = any(
        actual != expected and actual in col_names
        for actual, expected in zip(header, col_names, strict=False)
    )
    if is_misplaced and len(set(header).intersection(col_names)) > 1:
        raise ValueError(f"the columns are in another order in {file.location}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = STANDARD_DIALECT,
    mode: str = "errorifexists",
) -> None:
    """Write one CSV file with a header per partition of `df`."""
    df.write.options(
        header=True,
        lineSep="\n",
        escape=dialect.escape,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode=mode)


def with_line_number(df: DataFrame, col_name: str = "position") -> DataFrame:
    """Add a 1-based record number. `df` must have been read directly from a single CSV file."""
    return df.withColumn(col_name, monotonically_increasing_id() + 1)
