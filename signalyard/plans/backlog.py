"""Backlog of sessions pending ingestion, ranked once and validated lazily in each cycle."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from signalyard.operators.admission import select_admitted_sessions
from signalyard.operators.catalog import (
    BAD_SIZE,
    NO_ID,
    NO_PATH,
    PENDING,
    get_pending_and_invalid_rows,
)
from signalyard.operators.ordering import with_running_total
from signalyard.plans.verdicts import BlockValidationCache
from signalyard.settings import IngestSettings
from signalyard.sources.probing import (
    FILE_PROBLEMS,
    READY,
    PROBE_RESULT_TYPE,
    probe_sessions,
)
from signalyard.sources.scans import create_empty_df, spread, union_by_name
from signalyard.sources.scratch import MaterializedTable, materialize_with_metrics

SKIP_REASONS = (NO_ID, NO_PATH, BAD_SIZE, *FILE_PROBLEMS)

# Each validation wave covers this multiple of the remaining budget, since some files will be bad.
_LOOKAHEAD_FACTOR = 1.3
_IS_READY = f"status = '{READY}'"
_ROW_DIGEST = "cast(xxhash64(to_json(struct(row, status))) AS decimal(20, 0))"
_BACKLOG_METRICS = {
    **{
        status: f"count_if(status = '{status}')"
        for status in (PENDING, READY, *SKIP_REASONS)
    },
    "ready_size": f"sum(if({_IS_READY}, size, 0))",
    "skipped_digest": f"sum(if(status IN ('{PENDING}', '{READY}'), 0, {_ROW_DIGEST}))",
}
_WAVE_METRICS = _BACKLOG_METRICS | {
    "file_count": f"sum(if({_IS_READY}, size(files), 0))",
    "unjudged": f"count_if({_IS_READY} AND NOT is_judged)",
    "last_rank": "max(rank)",
    "last_load": "max(ranked_load + size)",
}


class Backlog:
    """Tracks pending and invalid catalog rows across ingestion cycles.

    The catalog and ledger are read once, in a single pass that materializes the pending sessions
    with a `rank` by descending size. Each cycle probes only as many sessions as its budget needs.
    Sessions that were probed but not admitted carry over with their validation results, and the
    next cycle probes them again.

    Every step is materialized because source files can change while a batch is being written. If a
    plan were recomputed after an executor loss, the lake and the ledger could receive different
    sessions. Each `plan` call depends on the intermediate tables of the previous call.
    """

    def __init__(
        self,
        catalog: DataFrame,
        ledger: DataFrame,
        settings: IngestSettings,
        row_estimate: int = 0,
    ):
        """Rank the backlog. `row_estimate` (catalog plus ledger) sets the ranking parallelism."""
        self.columns = catalog.columns
        self._settings = settings
        self._verdicts = BlockValidationCache(catalog.sparkSession, settings)
        rows = get_pending_and_invalid_rows(
            catalog, ledger, settings.id_col, settings.size_col
        )
        if settings.budget is None:
            ranked = rows.selectExpr("*", "1L AS rank", "0D AS ranked_load")
        else:
            sort_keys = [expr(f"status != '{PENDING}'"), desc("size"), "id", "copy"]
            ranked = with_running_total(
                rows, sort_keys, "size", row_estimate
            ).withColumnsRenamed({"position": "rank", "total_before": "ranked_load"})
        self._rows = materialize_with_metrics(
            spread(ranked, "id", "copy").drop("copy"), **_BACKLOG_METRICS
        )
        self.pending_count = self._unseen_count = self._rows.metrics[PENDING]
        self._seen: DataFrame | None = None
        self._last_rank = 0
        self._last_load = 0.0
        self._ready_load = 0.0

    def remaining_rows(self) -> DataFrame:
        """Return the catalog rows that are invalid or still pending."""
        invalid_df = self._rows.frame.filter(f"status != '{PENDING}'")
        dfs = [invalid_df, self._unseen(), *filter(None, [self._seen])]
        return union_by_name([df.select("row.*") for df in dfs])

    def plan(self, look_again: bool = True) -> MaterializedTable:
        """Return the invalid rows and the probed sessions, each as a `row` with its `status`.

        Sessions are validated in waves until the ready ones fill the budget. If `look_again` is
        false, previously probed sessions are only checked against the block validation cache.
        """
        waves = list(self._waves(look_again))
        totals = Counter()
        for table in (self._rows, *waves):
            totals.update({name: value or 0 for name, value in table.metrics.items()})
        if waves:
            self._seen = union_by_name([wave.frame for wave in waves])
        self._ready_load = totals["ready_size"]
        probed_df = (
            self._seen
            if waves
            else create_empty_df(self._rows.frame.sparkSession, PROBE_RESULT_TYPE)
        )
        plan_df = union_by_name(
            [probed_df, self._rows.frame.filter(f"status != '{PENDING}'")]
        )
        row_count = sum(totals[status] for status in (READY, *SKIP_REASONS))
        return MaterializedTable(
            plan_df, row_count, sum(t.byte_count for t in (self._rows, *waves)), totals
        )

    def admit(self, plan: MaterializedTable) -> MaterializedTable | None:
        """Return the plan's ready sessions that fit the budget, or None if none are ready."""
        budget = self._settings.budget
        totals = plan.metrics
        if totals[READY] == 0:
            return None
        ready_df = self._seen.filter(_IS_READY)
        count = totals[READY]
        last_rank = self._last_rank
        load = totals["ready_size"]
        file_count = totals["file_count"]
        if budget is not None and load >= budget:
            within_budget_df = select_admitted_sessions(ready_df, count, budget)
            ((count, last_rank, load, file_count),) = within_budget_df.selectExpr(
                "count(*)", "max(rank)", "sum(size)", "sum(size(files))"
            ).collect()
        metrics = {"last_rank": last_rank, "load": load, "file_count": file_count}
        admitted_df = ready_df.filter(f"rank <= {last_rank}")
        return replace(plan, frame=admitted_df, row_count=count, metrics=metrics)

    def remove(self, admitted: MaterializedTable) -> None:
        """Remove sessions from the backlog once they are recorded in the ledger."""
        self._seen = self._seen.filter(
            f"NOT {_IS_READY} OR rank > {admitted.metrics['last_rank']}"
        )
        self._ready_load = max(0.0, self._ready_load - admitted.metrics["load"])
        self.pending_count -= admitted.row_count
        if self.pending_count == self._unseen_count:
            self._seen = None

    def _waves(self, look_again: bool) -> Iterator[MaterializedTable]:
        budget = self._settings.budget
        remaining_budget = float("inf") if budget is None else budget
        bad_count = 0
        carryover_df = self._seen
        carryover_load = self._ready_load
        while remaining_budget > 0 and (carryover_df is not None or self._unseen_count):
            if carryover_df is not None and not look_again:
                wave = materialize_with_metrics(
                    self._verdicts.applied(carryover_df), **_WAVE_METRICS
                )
            else:
                # Probe at least as many sessions as have failed so far, so that a long run of bad
                # files takes only a few waves.
                candidates_df = self._unseen().filter(
                    f"rank <= {self._last_rank + max(1, bad_count)} OR ranked_load <= "
                    f"double('{self._last_load + _LOOKAHEAD_FACTOR * remaining_budget - carryover_load}')"
                )
                wave = self._checked(
                    union_by_name([*filter(None, [carryover_df]), candidates_df])
                )
            carryover_count = (
                0 if carryover_df is None else self.pending_count - self._unseen_count
            )
            if wave.row_count > carryover_count:
                self._unseen_count -= wave.row_count - carryover_count
                self._last_rank = wave.metrics["last_rank"]
                self._last_load = wave.metrics["last_load"]
            bad_count += wave.row_count - wave.metrics[READY]
            remaining_budget -= wave.metrics["ready_size"]
            carryover_df, carryover_load = None, 0.0
            yield wave

    def _unseen(self) -> DataFrame:
        return self._rows.frame.filter(
            f"status = '{PENDING}' AND rank > {self._last_rank}"
        )

    def _checked(self, sessions: DataFrame) -> MaterializedTable:
        coalesced_df = sessions.coalesce(
            sessions.sparkSession.sparkContext.defaultParallelism
        )
        probed_df = probe_sessions(
            coalesced_df, self._settings.source_root, **self._settings.checks
        )
        wave = materialize_with_metrics(
            self._verdicts.applied(probed_df), **_WAVE_METRICS
        )
        if not (wave.metrics["unjudged"] and self._verdicts.are_due()):
            return wave
        self._verdicts.judge(wave.frame)
        return materialize_with_metrics(
            self._verdicts.applied(wave.frame), **_WAVE_METRICS
        )
