"""Filling gaps, revising prices and undoing runs, on small stores written by hand; and the savings plan."""

import datetime as dt

import pytest

from pricebook import schemas
from pricebook.operators.savings import savings_plan
from pricebook.plans import repairs
from pricebook.sources.store import scan_price_store, write_partition_overwrite
from tests.rows import D, body, listings, renames, responses, store

T = dt.datetime
D1, D2 = D(2022, 1, 3), D(2022, 1, 4)


def rows(df):
    return sorted(map(str, df.collect()))


def vendor(spark):
    """Closes of A on both days, of OLDB before its rename and of B after it; C's last one is a partial day's."""
    late = lambda d: T(d.year, d.month, d.day, 22)
    return responses(spark, [
        (1, "A", D1, 200, 1, late(D1), body(1.5)), (2, "A", D2, 200, 1, late(D2), body(2.5)),
        (3, "OLDB", D1, 200, 1, late(D1), body(3.5)), (4, "B", D2, 200, 1, late(D2), body(0)),
        (5, "C", D1, 200, 1, late(D1), body(5.5)), (6, "C", D2, 200, 1, T(2022, 1, 4, 20, 59, 59), body(6.5))])


def test_gaps_are_filled_once_from_final_closes(spark, scratch_dir):
    companies = listings(spark, [("A Co", "A"), ("B Co", "OLDB"), ("C Co", "C"), ("New Co", "N")])
    events = renames(spark, [("B", "OLDB", D2)])
    stored = [("A", "A", 10000.0, D1, None), ("A Co", "A", 25000.0, D2, 9.0), ("B Co", "OLDB", 10000.0, D2, 7.0), ("B Co", "OLDB", 10000.0, D2, 7.0)]
    path = scratch_dir + "/store"
    write_partition_overwrite(store(spark, stored), path)
    added = [("A Co", "A", 10000.0, D2, 2.5), ("B Co", "B", 10000.0, D1, 3.5), ("C Co", "C", 10000.0, D1, 5.5)]
    for _ in range(2):
        got = repairs.fill_store_gaps(spark, companies, events, vendor(spark), path)
        assert rows(got) == rows(store(spark, stored + added))


def test_an_empty_store_has_no_gaps(spark):
    gaps = repairs.missing_rows(store(spark, []), listings(spark, [("A Co", "A")]), renames(spark, []), vendor(spark))
    assert gaps.collect() == []


def test_prices_are_corrected_once(spark, scratch_dir):
    events, nan = renames(spark, [("B", "OLDB", D2)]), float("nan")
    path = scratch_dir + "/store"
    write_partition_overwrite(store(spark, [
        ("A Co", "A", 1.0, D1, 1.5), ("A Co", "A", 1.0, D1, 1.4), ("A Co", "A", 1.0, D1, 1.4), ("B Co", "B", 1.0, D1, None),
        ("B Co", "B", 1.0, D2, 8.0), ("C Co", "C", 1.0, D2, nan), ("D Co", "D", 1.0, D2, 4.0)]), path)
    first = repairs.correct_store_prices(spark, events, vendor(spark), path)
    assert sorted((r["symbol"], str(r["old_price"]), str(r["price"])) for r in first.collect()) == [
        ("A", "1.4", "1.5"), ("A", "1.4", "1.5"), ("A", "1.5", "1.5"), ("B", "8.0", "0.0"), ("B", "None", "3.5"), ("C", "nan", "nan"), ("D", "4.0", "4.0")]
    assert rows(scan_price_store(spark, path)) == rows(first.drop("old_price"))
    second = repairs.correct_store_prices(spark, events, vendor(spark), path)
    assert second.where("not price <=> old_price").count() == 0 and second.count() == 7


def run_log(spark):
    """Three runs that took effect, r2 and r3 in the same moment, and a dead one; the first also has a copy."""
    runs = spark.createDataFrame([("r1", T(2022, 1, 3), T(2022, 1, 3, 1)), ("r1", T(2022, 1, 3), T(2022, 1, 3, 1)), ("dead", T(2022, 1, 4), None),
                                  ("r3", T(2022, 1, 4), T(2022, 1, 4, 1)), ("r2", T(2022, 1, 4), T(2022, 1, 4, 1))], schemas.STORE_RUNS)
    a = ("A Co", "A", 1.0)
    writes = spark.createDataFrame([("r1", *a, D1, 1.0), ("r1", *a, D1, 1.0), ("r1", "B Co", "B", 1.0, D1, None), ("dead", *a, D1, 9.0),
                                    ("r2", *a, D1, 2.0), ("r3", *a, D2, 3.0)], schemas.STORE_WRITES)
    return runs, writes


@pytest.mark.parametrize("run_id, left", [(None, [("A", D1, 2.0)]), ("r3", [("A", D1, 2.0)]), ("r1", []),
                                          ("r2", [("A", D1, 1.0), ("A", D1, 1.0), ("B", D1, None)])])
def test_rollback(spark, scratch_dir, run_id, left):
    restored = repairs.rollback_store(spark, *run_log(spark), scratch_dir + "/restored", run_id)
    assert sorted((r["symbol"], r["date"], r["price"]) for r in restored.collect()) == left


def test_rollback_without_runs(spark):
    runs, writes = run_log(spark)
    assert repairs.store_before(runs.where("run_id = 'dead'"), writes).collect() == []
    with pytest.raises(repairs.UnknownRun):
        repairs.store_before(runs, writes, "dead")


def test_savings_plan_buys_at_each_months_first_agreed_price(spark):
    inf = float("inf")
    plan = savings_plan(store(spark, [
        ("A Co", "A", 100.0, D(2022, 1, 3), 4.0), ("A Co", "A", 100.0, D(2022, 1, 3), 5.0),   # no agreement: no price
        ("A Co", "A", 100.0, D(2022, 1, 4), 8.0), ("A Co", "A", 100.0, D(2022, 1, 4), 8.0), ("A Co", "A", 100.0, D(2022, 1, 4), None),
        ("A Co", "A", 100.0, D(2022, 1, 5), 1.0), ("A Co", "A", 100.0, D(2022, 3, 1), 16.0), ("A Co", "A", 100.0, D(2022, 3, 2), 40.0),
        ("B Co", "B", 100.0, D(2022, 1, 3), 0.0), ("B Co", "B", 100.0, D(2022, 1, 3), inf)]))
    assert sorted(map(tuple, plan.collect())) == [
        ("A Co", "A", 100.0, 2, 50 / 8 + 50 / 16, 9.375 * 40, 12.5 * 40), ("B Co", "B", 100.0, 0, None, None, None)]
