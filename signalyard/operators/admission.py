"""Admission control: select the sessions for the next batch under a size budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from signalyard.operators.ordering import ROWS_PER_RANGE, with_running_total


def rank_sessions(
    sessions: DataFrame, session_count: int, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Rank sessions by `size` descending, then by `id`, adding `position` and `load_before`."""
    sort_keys = [desc("size"), asc("id")]
    ranked_df = with_running_total(
        sessions, sort_keys, "size", session_count, rows_per_range
    )
    return ranked_df.withColumnRenamed("total_before", "load_before")


def fits_budget(budget: float | None) -> Column:
    """Return a predicate that admits a ranked session if its `load_before` is below the budget.

    The session that crosses the budget is admitted in full, smaller sessions never fill leftover
    capacity, and any positive budget admits at least one session. None means no limit.
    """
    return lit(True) if budget is None else col("load_before") < float(budget)


def select_admitted_sessions(
    sessions: DataFrame, session_count: int, budget: float | None
) -> DataFrame:
    """Return the sessions admitted to the next batch."""
    if budget is None:
        return sessions
    ranked_df = rank_sessions(sessions, session_count)
    return ranked_df.filter(fits_budget(budget)).drop("position", "load_before")
