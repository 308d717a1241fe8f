"""Test each report against its reference SQL, where it has one, and on empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from signalyard.cli import REPORTS
from signalyard.sources import scratch
from tests.comparison import assert_matches_sql, connect

REPORT_SQL = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}
COSTLY_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folders(odd_tables, data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty-tables")
    for table in odd_tables.glob("*.parquet"):
        pq.write_table(pq.read_schema(table).empty_table(), empty_dir / table.name)
    return {"odd": odd_tables, "fleet": data_dir / "sf0.001", "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected reports concurrently, since small ones mostly wait on Spark."""

    def run_report(dataset, name):
        result = REPORTS[name](spark, str(folders[dataset]))
        return result.toArrow(), get_executed_plan(result)

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_report, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", ["repair_lake", "refile_misplaced_rows", "signal_dropouts", "fault_context"]
)
def test_report_matches_sql_with_broadcast_disabled(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = REPORTS[name](spark, str(odd_tables))
        assert_matches_sql(result.toArrow(), connect(odd_tables), REPORT_SQL[name])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" not in get_executed_plan(result)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        plan = get_executed_plan(REPORTS["threshold_episodes"](spark, str(odd_tables)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(signal_name,vehicle_speed)" in plan
    assert "value:string>" in plan and "path:string" not in plan


@pytest.mark.parametrize("name", REPORT_SQL)
@pytest.mark.parametrize("tables", ["odd", "fleet"])
def test_report_matches_sql(results, folders, tables, name):
    rows, plan = results[tables, name].result()
    assert_matches_sql(rows, connect(folders[tables]), REPORT_SQL[name])
    assert rows.num_rows > 0 or tables != "odd"
    # The coverage report intentionally cross joins all firmware versions and signals.
    allowed_nodes = (
        ["BroadcastNestedLoopJoin"] if name == "signal_coverage_by_firmware" else []
    )
    assert not [
        node for node in COSTLY_PLAN_NODES if node in plan and node not in allowed_nodes
    ]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["empty"])
def test_report_handles_empty_tables(results, tables, name):
    rows, _ = results[tables, name].result()
    assert rows.num_rows == (name == "fleet_volume_rollup")
