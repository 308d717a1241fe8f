"""Column names shared across datasets."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

SESSION = "db_catalog_key"
SIGNAL = "signal_name"
TIME = "event_time"
VALUE = "value"
PATH = "path"
WRITTEN_AT = "written_at"

MESSAGE_COLUMNS = (SESSION, SIGNAL, TIME, VALUE)


def hash_column_name(signal_col: str) -> str:
    """Return the lake's partition column name for a feed whose signal column is `signal_col`."""
    return f"hash_{signal_col}"


HASH = hash_column_name(SIGNAL)


def text_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so dots and spaces in a CSV header are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return expr(quoted(name))
