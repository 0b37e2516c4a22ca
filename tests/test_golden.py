"""Closes recorded by an earlier run of the comparison reproduce that run's published answers."""

from pricebook.operators import compare, portfolio
from tests.rows import D, store

START, END = D(2022, 2, 8), D(2024, 2, 7)

# symbol: (start close, end close, shares, current value, change %, rank among these six)
RECORDED = {
    "LLY": (239.91, 725.38, 41.68, 30235.5, 202.36, 1),
    "META": (220.18, 469.59, 45.42, 21327.55, 113.28, 2),
    "COST": (521.15, 719.78, 19.19, 13811.38, 38.11, 3),
    "ISRG": (283.39, 391.38, 35.29, 13810.65, 38.11, 4),
    "HON": (194.56, 194.1, 51.4, 9976.36, -0.24, 5),
    "PYPL": (120.26, 63.24, 83.15, 5258.61, -47.41, 6),
}


def recorded_store(spark):
    rows = []
    for sym, (p0, p1, *_rest) in RECORDED.items():
        rows.append((f"{sym} holding", sym, 10000.0, START, p0))
        rows.append((f"{sym} holding", sym, 10000.0, END, p1))
    return store(spark, rows)


def test_recorded_comparison(spark):
    got = {r["symbol"]: (r["start_price"], r["end_price"], r["no_shares"], r["current_value"],
                         r["change_percentage"], r["rank"]) for r in compare.compare_prices(recorded_store(spark)).collect()}
    assert got == RECORDED


def test_recorded_summary(spark):
    raw = compare.compare_unrounded(recorded_store(spark), START, END)
    r = portfolio.portfolio_summary(raw, START, END).collect()[0]
    assert (r["symbol"], r["change_percentage"], r["gross_profit"], r["initial_total"]) == ("LLY", 202.36, 20235.5, 60000.0)
    assert r["current_total"] == round(sum(v[3] for v in RECORDED.values()), 2)
