"""The audit of store writes and the first run, on small made-up tables."""

import os

from pricebook.operators.audit import refresh_audit
from tests.rows import D


def test_audit_counts_replaced_dates_and_unpriced_holdings(spark):
    import datetime as dt

    at = lambda hour: dt.datetime(2022, 1, 5, hour)
    runs = spark.createDataFrame([("a", at(1)), ("a", at(1)), ("b", at(2)), ("dead", None), ("idle", at(3))], "run_id string, committed_at timestamp")
    writes = spark.createDataFrame(
        [("a", "A", "A", 1.0, D(2022, 1, 3), 5.0), ("dead", "A", "A", 1.0, D(2022, 1, 4), 5.0), ("b", "A", "A", 1.0, D(2022, 1, 3), None),
         ("b", "A", "A", 1.0, D(2022, 1, 4), 5.0), ("b", "B", "B", 1.0, D(2022, 1, 4), float("nan")), ("b", "B", "B", 1.0, D(2022, 1, 4), 0.0)],
        "run_id string, company_name string, symbol string, initial_investment double, date date, price double")
    got = {r["run_id"]: tuple(r[2:]) for r in refresh_audit(runs, writes).collect()}
    d3, d4 = D(2022, 1, 3), D(2022, 1, 4)
    assert got == {"a": ([d3], [], 1, 0), "b": ([d3, d4], [d3], 4, 1), "idle": ([], [], 0, 0)}


def test_first_run_writes_store_comparison_and_report(spark, scratch_dir):
    from pricebook import jobs

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.first_run(spark, tables, out_dir=scratch_dir)
    assert rows.count() == jobs.build_holdings(spark, tables).count()
    assert spark.read.text(scratch_dir + "/results_txt").count() == 11
    assert spark.read.option("header", True).option("multiLine", True).csv(scratch_dir + "/comparison_csv").count() == rows.count()
    assert spark.read.parquet(scratch_dir + "/store").select("date").distinct().count() == 2
