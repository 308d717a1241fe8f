"""Event time helpers. Times are UTC epoch seconds, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

from signalyard.columns import quoted
from signalyard.functions.text import (
    as_number_sql,
    is_number_sql,
    matches_sql,
    to_double_sql,
)

# 2001 to 2033. This range excludes timestamps from reset clocks and epoch milliseconds.
MIN_VALID_TIME = 1_000_000_000
MAX_VALID_TIME_EXCLUSIVE = 2_000_000_000

SECONDS_PER_DAY = 86_400

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_PLAIN_VALID_TIME_PATTERN = r"^1\d{9}(?:\.\d{1,6})?\z"
_DATETIME_PATTERN = r"^ *\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d *\z"


def in_valid_range(name: str) -> Column:
    """Check whether an epoch seconds column is within the valid event time range."""
    return expr(_in_range_sql(quoted(name)))


def is_valid_time(name: str) -> Column:
    """Check whether a string column contains a number in the valid range. Nulls propagate."""
    return expr(_is_valid_time_sql(name))


def valid_time(name: str) -> Column:
    """Parse a string column as epoch seconds, or return null if it fails `is_valid_time`."""
    return expr(f"if({_is_valid_time_sql(name)}, {to_double_sql(name)}, NULL)")


def time_from_milliseconds(name: str) -> Column:
    """Convert epoch milliseconds to epoch seconds, or null if malformed or out of range."""
    return expr(
        f"if({_in_range_sql(as_number_sql(name), 1000)}, {to_double_sql(name)} / 1000, NULL)"
    )


def time_from_calendar(name: str) -> Column:
    """Convert `yyyy-MM-dd HH:mm:ss` to epoch seconds, or null if malformed or out of range."""
    seconds_sql = _epoch_seconds_sql(f"try_cast({quoted(name)} AS timestamp_ntz)")
    return expr(
        f"if({matches_sql(name, _DATETIME_PATTERN)} AND {_in_range_sql(seconds_sql)}, {seconds_sql}, NULL)"
    )


def epoch_seconds(name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch seconds, interpreting it as UTC."""
    return expr(_epoch_seconds_sql(quoted(name)))


def as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH_SQL) + unix_micros(timestamp) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def bucket(name: str, width: float, shift: float = 0) -> Column:
    """Return the index of the `width`-second bucket that contains the time plus `shift`."""
    return expr(f"floor(({quoted(name)} + {float(shift)}D) / {float(width)}D)")


def utc_day(name: str) -> Column:
    """Convert an epoch seconds column to a UTC date."""
    return expr(f"date_from_unix_date(int(floor({quoted(name)} / {SECONDS_PER_DAY})))")


def _in_range_sql(value_sql: str, units_per_second: int = 1) -> str:
    lower = MIN_VALID_TIME * units_per_second
    upper = MAX_VALID_TIME_EXCLUSIVE * units_per_second
    return f"({value_sql} >= {lower}D AND {value_sql} < {upper}D)"


def _is_valid_time_sql(name: str) -> str:
    fallback_sql = f"{is_number_sql(name)} AND {_in_range_sql(to_double_sql(name))}"
    return f"({matches_sql(name, _PLAIN_VALID_TIME_PATTERN)} OR {fallback_sql})"


def _epoch_seconds_sql(timestamp_ntz: str) -> str:
    return f"double(cast({timestamp_ntz} - {_EPOCH_SQL} AS decimal(20, 6)))"
