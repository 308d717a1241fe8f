"""Parse string columns as numbers. All message and catalog columns are ingested as strings.

Each function takes a column name. The `_sql` variants return the same expression as a SQL string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from signalyard.columns import quoted

_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_SHORT_DECIMAL_PATTERN = r"^-?\d{1,18}+(?:\.\d++)?\z"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"


def matches_sql(name: str, pattern: str) -> str:
    return f"({quoted(name)} RLIKE r'{pattern}')"


def to_double_sql(name: str) -> str:
    return f"try_cast({quoted(name)} AS double)"


def is_number_sql(name: str) -> str:
    # Fast path: short decimals cannot overflow, so they are accepted without a cast.
    is_finite = f"abs({to_double_sql(name)}) < double('inf')"
    return f"({matches_sql(name, _SHORT_DECIMAL_PATTERN)} OR {matches_sql(name, _DECIMAL_PATTERN)} AND {is_finite})"


def as_number_sql(name: str) -> str:
    return f"if({is_number_sql(name)}, {to_double_sql(name)}, NULL)"


def to_double(name: str) -> Column:
    """Cast to double, accepting NaN and Infinity and returning null for non-numeric strings."""
    return expr(to_double_sql(name))


def is_number(name: str) -> Column:
    """Check for a finite decimal literal, ignoring surrounding whitespace. Nulls propagate."""
    return expr(is_number_sql(name))


def as_number(name: str) -> Column:
    """Parse the string as a double, or return null if it fails `is_number`."""
    return expr(as_number_sql(name))


def as_int(name: str) -> Column:
    """Parse the string as a 32-bit integer, or return null if it is not one."""
    return expr(
        f"if({matches_sql(name, _INTEGER_PATTERN)}, try_cast({quoted(name)} AS int), NULL)"
    )
