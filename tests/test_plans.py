"""Physical plans: filters reach the scan, columns are pruned, no Python runs in the analytics path."""

import pytest

from pricebook import jobs
from pricebook.operators.ranking import rank_descending
from tests.comparison import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_comparison_prunes_dates_and_runs_in_the_jvm(spark):
    from pricebook.operators import compare
    from pricebook.sources.tables import read_table

    store = read_table(spark, tables_dir("sf0.01"), "price_history")
    d0, d1 = compare.collect_date_bounds(store)
    # The per-holding prices read only the two endpoint dates from the scan.
    assert "PushedFilters: [In(date, [" in executed(compare.endpoint_prices(store, d0, d1))
    plan = executed(compare.compare_prices(store))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_closes_push_status_and_prune_columns(spark):
    plan = executed(jobs.closes_from_responses(spark, tables_dir("sf0.01")))
    assert "EqualTo(status,200)" in plan
    assert "attempt" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [jobs.parse_close_json, jobs.closes_from_responses, jobs.fetch_outcomes, jobs.attach_closes])
def test_bodies_are_parsed_once(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("from_json") <= 2


def test_ranged_rank_sorts_no_group_in_one_task(spark):
    df = spark.range(5000).selectExpr("cast(id % 2 as double) as g", "cast(id % 997 as double) as v")
    plan = executed(rank_descending(df, ["g"], "v"))
    assert "SinglePartition" not in plan
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("_range" in line for line in windows)


def test_rename_joins_are_equi_joins(spark):
    plan = executed(jobs.plan_quote_requests(spark, tables_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
