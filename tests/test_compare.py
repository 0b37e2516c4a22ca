"""Comparison, rank and portfolio answers on hand-built stores."""

import random

import pytest

from pricebook.operators import compare, portfolio
from pricebook.operators.ranking import rank_descending
from tests.rows import D, store

START, END, MID = D(2022, 2, 8), D(2024, 2, 7), D(2023, 1, 2)


def edge_store(spark):
    rows = []
    for sym, p0, p1 in [("AAA", 10.0, 20.0), ("BBB", 50.0, 100.0), ("CCC", 3.0, 4.0), ("DDD", 40.0, 0.0),
                        ("EEE", 0.0, 5.0), ("FFF", None, 5.0), ("GGG", 5.0, None)]:
        name = f"{sym} Inc."
        if sym != "FFF":
            rows.append((name, sym, 10000.0, START, p0))
        if sym != "GGG":
            rows.append((name, sym, 10000.0, END, p1))
    # A listing with interior dates only has no comparison row.
    rows.append(("Interior Co.", "INT", 10000.0, MID, 7.0))
    return store(spark, rows)


def by_symbol(df):
    return {r["symbol"]: r.asDict() for r in df.collect()}


def test_edge_comparison(spark):
    got = by_symbol(compare.compare_prices(edge_store(spark)))
    assert set(got) == {"AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG"}
    expect = {
        "AAA": (10, 20, 1000, 20000, 100, 1), "BBB": (50, 100, 200, 20000, 100, 1),
        "CCC": (3, 4, 3333.33, 13333.33, 33.33, 3), "DDD": (40, 0, 250, 0, -100, 4),
        "EEE": (0, 5, None, None, None, 5), "FFF": (None, 5, None, None, None, 5),
        "GGG": (5, None, 2000, None, None, 5),
    }
    for sym, (p0, p1, shares, value, change, rank) in expect.items():
        r = got[sym]
        assert (r["start_price"], r["end_price"], r["no_shares"], r["current_value"],
                r["change_percentage"], r["rank"]) == (p0, p1, shares, value, change, rank), sym


def test_edge_summary(spark):
    s = edge_store(spark)
    raw = compare.compare_unrounded(s, START, END)
    row = portfolio.portfolio_summary(raw, START, END).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["symbol"], r["gross_profit"], r["initial_total"], r["current_total"], r["n_unpriced"]) == (
        "AAA", 10000.0, 70000.0, 53333.33, 3)
    assert (r["start_date"], r["end_date"]) == (START, END)
    assert portfolio.top_performer(raw).collect()[0]["symbol"] == "AAA"


def test_one_date_table_gives_zero_change_and_rank_one(spark):
    s = store(spark, [("A", "A", 10000.0, START, 5.0), ("B", "B", 10000.0, START, 7.0)])
    rows = compare.compare_prices(s).collect()
    assert {(r["change_percentage"], r["rank"], r["start_price"] == r["end_price"]) for r in rows} == {(0.0, 1, True)}


def test_empty_table(spark):
    s = store(spark, [])
    assert compare.compare_prices(s).count() == 0
    raw = compare.compare_unrounded(s, None, None)
    assert portfolio.portfolio_summary(raw, None, None).count() == 0
    totals = portfolio.portfolio_totals(compare.compare_prices(s)).collect()[0]
    assert (totals["initial_total"], totals["current_total"], totals["n_unpriced"], totals["n_holdings"]) == (
        None, None, 0, 0)


def test_two_stakes_rank_separately_and_repeats_add(spark):
    s = store(spark, [
        ("A", "A", 10000.0, START, 10.0), ("A", "A", 10000.0, END, 11.0),
        ("B", "B", 10000.0, START, 10.0), ("B", "B", 10000.0, END, 12.0),
        ("A", "A", 25000.0, START, 10.0), ("A", "A", 25000.0, END, 11.0),
        ("A", "A", 25000.0, END, 11.0),  # repeated row: the end price doubles
    ])
    got = {(r["symbol"], r["initial_investment"]): r for r in compare.compare_prices(s).collect()}
    assert got[("B", 10000.0)]["rank"] == 1 and got[("A", 10000.0)]["rank"] == 2
    assert got[("A", 25000.0)]["rank"] == 1 and got[("A", 25000.0)]["end_price"] == 22.0
    raw = compare.compare_unrounded(s, START, END)
    per_stake = {r["initial_investment"]: r["symbol"] for r in portfolio.top_performer_per_stake(raw).collect()}
    assert per_stake == {10000.0: "B", 25000.0: "A"}


def test_nan_price_counts_as_null(spark):
    s = store(spark, [("A", "A", 10000.0, START, float("nan")), ("A", "A", 10000.0, END, 3.0),
                      ("B", "B", 10000.0, START, 1.0), ("B", "B", 10000.0, END, 2.0)])
    got = by_symbol(compare.compare_prices(s))
    assert got["A"]["start_price"] is None and got["A"]["rank"] == 2 and got["B"]["rank"] == 1


def test_rank_before_rounding(spark):
    # Both round to 38.11 but rank on the exact return.
    s = store(spark, [("C", "COST", 10000.0, START, 521.15), ("C", "COST", 10000.0, END, 719.78),
                      ("I", "ISRG", 10000.0, START, 283.39), ("I", "ISRG", 10000.0, END, 391.38)])
    got = by_symbol(compare.compare_prices(s))
    assert got["COST"]["change_percentage"] == got["ISRG"]["change_percentage"] == 38.11
    assert (got["COST"]["rank"], got["ISRG"]["rank"]) == (1, 2)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_distributed_rank_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        g = rnd.choice([1.0, 2.0, 3.0])
        v = rnd.choice([None, rnd.randint(-5, 5) * 1.0, rnd.random() * 100, 7.0, 7.0])
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id int, g double, v double")
    got = {r["id"]: r["rank"] for r in rank_descending(df, ["g"], "v", ranges=8).collect()}
    plain = {r["id"]: r["rank"] for r in rank_descending(df, ["g"], "v").collect()}
    assert plain == got
    for i, g, v in rows:
        peers = [w for (_, h, w) in rows if h == g]
        if v is None:
            want = 1 + sum(1 for w in peers if w is not None)
        else:
            want = 1 + sum(1 for w in peers if w is not None and w > v)
        assert got[i] == want, (i, g, v)


def test_daily_returns_and_value_history(spark):
    from pricebook.operators import series

    d1, d2, d3 = D(2022, 1, 3), D(2022, 1, 4), D(2022, 1, 5)
    s = store(spark, [
        ("A", "A", 100.0, d1, 10.0), ("A", "A", 100.0, d2, None), ("A", "A", 100.0, d3, 12.0),
        ("B", "B", 100.0, d1, 20.0), ("B", "B", 100.0, d2, 25.0), ("B", "B", 100.0, d3, float("nan")),
        ("C", "C", 100.0, d2, 5.0),
    ])
    ret = {(r["symbol"], r["date"]): (r["prev_date"], r["return_percentage"])
           for r in series.holding_daily_returns(s).collect()}
    assert ret[("A", d3)] == (d1, 20.0) and ret[("A", d2)] == (d1, None) and ret[("B", d2)] == (d1, 25.0)
    assert ret[("A", d1)] == (None, None) and ret[("C", d2)] == (None, None)
    value = {r["date"]: (r["portfolio_value"], r["n_priced"], r["n_holdings"])
             for r in series.portfolio_value_history(s).collect()}
    # 10 shares of A and 5 of B; C has no price on the first date.  A keeps its price on the second date, B on the third.
    assert value == {d1: (200.0, 2, 2), d2: (225.0, 1, 2), d3: (245.0, 1, 2)}


def test_repeated_and_disagreeing_rows_give_one_price_a_day(spark):
    from pricebook.operators import series

    d1, d2 = D(2022, 1, 3), D(2022, 1, 4)
    s = store(spark, [("A", "A", 100.0, d1, 10.0), ("A", "A", 100.0, d1, 10.0), ("A", "A", 100.0, d2, 9.0), ("A", "A", 100.0, d2, 12.0)])
    assert {r["date"]: r["price"] for r in series.daily_prices(s).collect()} == {d1: 10.0, d2: 9.0}
    assert [r["n_disputed_days"] for r in series.disputed_days(s).collect()] == [1]
    assert series.max_drawdown(s).first()["max_drawdown_percentage"] == -10.0


def test_max_drawdown(spark):
    from pricebook.operators import series

    d = [D(2022, 1, day) for day in (3, 4, 5, 6, 7)]
    s = store(spark, [
        ("A", "A", 1.0, d[0], 10.0), ("A", "A", 1.0, d[1], 12.0), ("A", "A", 1.0, d[2], 9.0),
        ("A", "A", 1.0, d[3], 12.0), ("A", "A", 1.0, d[4], 6.0),
        ("B", "B", 1.0, d[0], 5.0), ("B", "B", 1.0, d[1], 6.0), ("B", "B", 1.0, d[2], None),
        ("Z", "Z", 1.0, d[0], 0.0), ("Z", "Z", 1.0, d[1], 0.0),
    ])
    got = {r["symbol"]: (r["peak_date"], r["trough_date"], r["max_drawdown_percentage"])
           for r in series.max_drawdown(s).collect()}
    # A peaks at 12 first on the 4th (the equal close on the 6th does not move the peak), then falls to 6.
    assert got == {"A": (d[1], d[4], -50.0), "B": (d[0], d[0], 0.0)}
