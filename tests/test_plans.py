"""Physical-plan checks: pushdown, no Python in the gold plan, Python only where pages are parsed."""

from corpdata.operators import landings
from corpdata.plans import accounts, filings, register

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInArrow",
                "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_pushes_codes_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(accounts.gold_ratios_raw(spark, small_dir))
    assert "PushedFilters: [" in plan and "In(code," in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning(enterprise") <= 2


def test_silver_plan_stays_in_the_jvm(spark, small_dir):
    plan = _plan(register.silver_table(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES)


def test_latest_landings_are_found_without_sorting_lines(spark, small_dir):
    plan = _plan(accounts.gold_ratios_raw(spark, small_dir))
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan and "REPARTITION_BY_NUM" in plan


def test_more_lines_are_dealt_over_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(landings, "LINES_AT_ONCE", 100)
    lines = accounts.filing_lines(spark, small_dir)
    tasks = -(-lines.count() // 100)
    assert _plan(landings.latest_landing(lines)).count(f", {tasks}), REPARTITION_BY_NUM") == 2


def test_late_filings_sort_period_ends_only(spark, small_dir):
    plan = _plan(accounts.late_filings(spark, small_dir))
    assert "EqualTo(code,Accounting period end date)" in plan


def test_kpis_of_a_file_are_worked_out_where_its_lines_are(spark, small_dir):
    plan = _plan(filings.filing_kpi_history(spark, small_dir))
    lines = [x for x in plan.splitlines() if "FileScan parquet" in x and "filing_line" in x and "value#" in x]
    assert len(lines) == 1 and plan.count("REPARTITION_BY_NUM") == 1
    assert "LeftSemi" not in plan.split("REPARTITION_BY_NUM")[0]
