"""The table schema that all files in a lake conform to, stored in the lake's `_schema` folder."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from signalyard.columns import hash_column_name, text_schema
from signalyard.settings import IngestSettings
from signalyard.sources.lake import read_lake
from signalyard.sources.storage import Storage

SCHEMA_FOLDER = "_schema"


def read_stored_schema(
    spark: SparkSession, settings: IngestSettings
) -> StructType | None:
    """Return the latest stored schema, or None if no batch has written one."""
    folder = f"{settings.lake_path}/{SCHEMA_FOLDER}"
    storage = Storage(spark, folder)
    if file_names := storage.names(folder):
        return StructType.fromJson(
            json.loads(storage.read_text(f"{folder}/{file_names[-1]}"))
        )
    return None


def infer_initial_schema(spark: SparkSession, settings: IngestSettings) -> StructType:
    """Infer the schema of a lake with no stored schema from its existing files and settings."""
    fields = {}
    if Storage(spark, settings.lake_path).names(settings.lake_path):
        lake_df = read_lake(
            spark, settings.lake_path, settings.signal_col, columns=None
        )
        fields = {
            field.name: field
            for field in lake_df.drop(hash_column_name(settings.signal_col)).schema
        }
    declared_schema = (
        StructType.fromDDL(settings.schema)
        if settings.schema
        else text_schema(*settings.text_columns)
    )
    for field in declared_schema:
        fields.setdefault(field.name, field)
    return StructType(list(fields.values())).toNullable()
