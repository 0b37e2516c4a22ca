"""Planning, bootstrapping and refreshing the price store; the duplicate gate."""

import datetime as dt
import os

import pytest

from pricebook.functions.dates import lookback_dates
from pricebook.operators.quality import DuplicateKeyError, duplicate_gate, duplicate_keys, enforce_duplicate_gate
from pricebook.plans import store_jobs
from pricebook.sources.store import scan_price_store, write_partition_overwrite
from tests.rows import D, body, listings, renames, responses, store

AS_OF = D(2024, 2, 8)
T = dt.datetime


@pytest.mark.parametrize("stored,due", [
    (None, {("end", D(2024, 2, 7)), ("start", D(2022, 2, 8))}),
    ((D(2022, 2, 8), D(2024, 2, 7)), set()),
    ((D(2022, 2, 7), D(2024, 2, 6)), {("end", D(2024, 2, 7))}),
    ((D(2022, 2, 9), D(2024, 2, 7)), {("start", D(2022, 2, 8))}),
    ((D(2022, 2, 9), D(2024, 2, 6)), {("end", D(2024, 2, 7)), ("start", D(2022, 2, 8))}),
])
def test_plan_refresh(spark, stored, due):
    rows = [] if stored is None else [("A", "A", 10000.0, d, 1.0) for d in stored]
    got = {(r["reason"], r["date"]) for r in store_jobs.plan_refresh(store(spark, rows), AS_OF).collect()}
    assert got == due


def test_lookback_clamps_leap_day():
    assert lookback_dates(D(2024, 2, 29)) == (D(2022, 2, 28), D(2024, 2, 28))


def inputs(spark, with_b_close=True):
    lst = listings(spark, [("A Co", "A"), ("B Co", "OLDB"), ("A Co", "A")])
    ren = renames(spark, [("B", "OLDB", D(2023, 1, 2))])
    start, end = lookback_dates(AS_OF)
    rows = [
        (1, "A", start, 200, 1, T(2022, 2, 8, 22), body(10.0)),
        (2, "A", end, 200, 1, T(2024, 2, 7, 22), body(12.0)),
        (3, "OLDB", start, 200, 1, T(2022, 2, 8, 22), body(20.0)),
    ]
    if with_b_close:
        rows.append((4, "B", end, 200, 1, T(2024, 2, 7, 22), body(30.0)))
    return lst, ren, responses(spark, rows)


def test_bootstrap_writes_both_dates_under_current_ticker(spark, scratch_dir):
    lst, ren, resp = inputs(spark)
    out = store_jobs.bootstrap_store(spark, lst, ren, resp, scratch_dir + "/store", AS_OF)
    got = sorted((r["symbol"], r["date"], r["price"]) for r in out.collect())
    assert got == [("A", D(2022, 2, 8), 10.0), ("A", D(2024, 2, 7), 12.0),
                   ("B", D(2022, 2, 8), 20.0), ("B", D(2024, 2, 7), 30.0)]


def test_bootstrap_raises_on_missing_close_and_writes_nothing(spark, scratch_dir):
    lst, ren, resp = inputs(spark, with_b_close=False)
    path = scratch_dir + "/store"
    with pytest.raises(store_jobs.MissingQuotesError):
        store_jobs.bootstrap_store(spark, lst, ren, resp, path, AS_OF)
    from pricebook.sources.store import store_exists
    assert not store_exists(spark, path)
    out = store_jobs.bootstrap_store(spark, lst, ren, resp, path, AS_OF, on_missing="null")
    assert out.where("price is null").count() == 1


def test_name_with_two_tickers_keeps_both_and_is_listed(spark, scratch_dir):
    lst, ren, resp = inputs(spark)
    lst = lst.unionByName(listings(spark, [("A Co", "A2")]))
    out = store_jobs.bootstrap_store(spark, lst, ren, resp, scratch_dir + "/store", AS_OF, on_missing="null",
                                     names_path=scratch_dir + "/names")
    assert sorted(r["symbol"] for r in out.where("company_name = 'A Co'").collect()) == ["A", "A", "A2", "A2"]
    assert [tuple(r) for r in spark.read.json(scratch_dir + "/names").collect()] == [("A Co", ["A", "A2"])]


def test_batch_that_repeats_a_key_is_not_written(spark, scratch_dir):
    row = ("A Co", "A", 10000.0, D(2022, 1, 3), 1.0)
    with pytest.raises(DuplicateKeyError):
        store_jobs.check_batch(store(spark, [row, row]))


def test_refresh_replaces_due_dates_only_and_is_idempotent(spark, scratch_dir):
    lst, ren, resp = inputs(spark)
    path = scratch_dir + "/store"
    old = [("A Co", "A", 10000.0, D(2022, 2, 9), 9.0), ("A Co", "A", 10000.0, D(2022, 2, 9), 9.0),
           ("A Co", "A", 10000.0, D(2024, 2, 6), float("nan"))]
    write_partition_overwrite(store(spark, old), path)
    first = sorted(map(str, store_jobs.refresh_store(spark, lst, ren, resp, path, AS_OF).collect()))
    assert len(first) == 3 + 4
    assert sum(1 for r in first if "2022, 2, 9" in r) == 2 and sum(1 for r in first if "nan" in r) == 1
    second = sorted(map(str, store_jobs.refresh_store(spark, lst, ren, resp, path, AS_OF).collect()))
    assert first == second


def test_duplicate_gate(spark):
    s = store(spark, [("A", "A", 10000.0, D(2022, 1, 3), 1.0), ("A", "A2", 10000.0, D(2022, 1, 3), 2.0),
                      ("A", "A", 25000.0, D(2022, 1, 3), 1.0), ("B", "B", 10000.0, D(2022, 1, 3), 1.0),
                      ("B", "B", 10000.0, D(2022, 1, 3), 1.0), ("B", "B", 10000.0, D(2022, 1, 3), 1.0)])
    assert {(r["company_name"], r["count"]) for r in duplicate_keys(s).collect()} == {("A", 2), ("B", 3)}
    gate = duplicate_gate(s).collect()[0]
    assert (gate["n_duplicate_keys"], gate["passed"]) == (2, False)
    with pytest.raises(DuplicateKeyError):
        enforce_duplicate_gate(s)
    enforce_duplicate_gate(s.where("company_name = 'A' and initial_investment = 25000"))


def test_scan_store_prunes_dates(spark, scratch_dir):
    path = scratch_dir + "/store"
    write_partition_overwrite(store(spark, [("A", "A", 1.0, D(2022, 1, d), 1.0) for d in (3, 4, 5)]), path)
    df = scan_price_store(spark, path, "2022-01-04", "2022-01-04")
    assert [r["date"] for r in df.collect()] == [D(2022, 1, 4)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_daily_run_bootstraps_then_reruns_without_store_writes(spark, scratch_dir):
    from pricebook.plans.daily import daily_run, output_paths

    lst, ren, resp = inputs(spark)
    path, out = scratch_dir + "/store", scratch_dir + "/out"
    first = sorted(map(tuple, daily_run(spark, lst, ren, resp, path, out, AS_OF).collect()))
    assert [r[1] for r in first] == ["A", "B"]
    report = output_paths(out).report
    text = "".join(open(os.path.join(report, f), encoding="utf-8").read() for f in os.listdir(report)
                   if f.startswith("part-"))
    assert "Greatest relative increase:  B Co (B)" in text
    before = _files(path)
    second = sorted(map(tuple, daily_run(spark, lst, ren, resp, path, out, AS_OF).collect()))
    assert second == first and _files(path) == before


def contradicting_store(spark):
    """A store with an exact repeat and, on its first and last dates, rows that contradict each other."""
    nan = float("nan")
    return store(spark, [
        ("A Co", "A", 10000.0, D(2022, 2, 8), 10.0), ("A Co", "A", 10000.0, D(2022, 2, 8), 10.0),
        ("B Co", "B", 10000.0, D(2022, 2, 8), 20.0), ("B Co", "B", 10000.0, D(2022, 2, 8), None),
        ("C Co", "C", 10000.0, D(2022, 2, 8), nan), ("C Co", "C", 10000.0, D(2022, 2, 8), nan),
        ("A Co", "A", 10000.0, D(2024, 2, 7), 12.0), ("A Co", "A2", 10000.0, D(2024, 2, 7), 5.0),
        ("B Co", "B", 10000.0, D(2024, 2, 7), 1.0), ("B Co", "B", 10000.0, D(2024, 2, 7), 2.0)])


def test_daily_run_sets_contradicting_rows_aside(spark, scratch_dir):
    from pricebook.plans.daily import daily_run, output_paths

    lst, ren, resp = inputs(spark)
    path, out = scratch_dir + "/store", scratch_dir + "/out"
    write_partition_overwrite(contradicting_store(spark), path)
    before = _files(path)
    for _ in range(2):
        got = {(r["symbol"], r["start_price"], r["end_price"]) for r in daily_run(spark, lst, ren, resp, path, out, AS_OF).collect()}
        assert got == {("A", 10.0, 12.0), ("A2", None, 5.0), ("C", None, None)}
        aside = spark.read.parquet(output_paths(out).set_aside).collect()
        assert sorted((r["symbol"], r["date"].year, str(r["price"])) for r in aside) == [
            ("B", 2022, "20.0"), ("B", 2022, "None"), ("B", 2024, "1.0"), ("B", 2024, "2.0")]
    assert _files(path) == before


def test_daily_run_can_stop_before_exports_when_the_store_repeats_a_key(spark, scratch_dir):
    from pricebook.plans.daily import daily_run

    lst, ren, resp = inputs(spark)
    path, out = scratch_dir + "/store", scratch_dir + "/out"
    write_partition_overwrite(contradicting_store(spark), path)
    with pytest.raises(DuplicateKeyError):
        daily_run(spark, lst, ren, resp, path, out, AS_OF, on_duplicates="raise")
    assert not os.path.exists(out)
