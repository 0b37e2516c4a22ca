"""Monthly rebalancing against a ledger of shares kept in plain Python, and the risk shares of small portfolios."""

import datetime as dt
import random

import pytest

from pricebook.operators.rebalancing import rebalanced_portfolio, trading_days
from pricebook.operators.risk import risk_contributions
from tests.rows import D, store


def ledger(rows):
    """Each portfolio's value on its trading days, from the shares that every holding has."""
    dates = sorted({r[3] for r in rows})
    out = []
    for stake in {r[2] for r in rows}:
        names = {r[0] for r in rows if r[2] == stake}
        cash, shares, latest = stake * len(names), {}, {}
        for day in dates:
            today = {}
            for name in names:
                seen = {r[4] for r in rows if r[:4] == (name, name, stake, day) and r[4] is not None and 0 < r[4] < float("inf")}
                if len(seen) == 1:
                    today[name] = seen.pop()
            latest |= today
            if day in trading_days(dates):
                value = cash + sum(n * latest[name] for name, n in shares.items())
                out.append((stake, day, len(today), pytest.approx(value)))
                if today and (day.year, day.month) not in {(d.year, d.month) for d in dates if d < day}:
                    cash, shares = 0, {name: value / len(today) / price for name, price in today.items()}
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("seed", range(4))
def test_rebalanced_values_equal_a_ledger(spark, seed):
    rng = random.Random(seed)
    days = [D(2022, 1, 3) + dt.timedelta(days=9 * k) for k in range(16)]
    price = lambda: rng.choice([None, float("nan"), 0.0, float("inf"), *[round(rng.uniform(1, 90), 2) for _ in range(6)]])
    rows = [(name, name, stake, day, price()) for stake in (100.0, 2500.0) for name in "ABCD" for day in days if rng.random() < 0.6]
    rows += [("E", "E", 100.0, days[3], None), *rng.sample(rows, 5), *[(*r[:4], 7.0) for r in rng.sample(rows, 3)]]
    rows += [("F", "F", 5.0, days[0], None), ("F", "F", 5.0, days[9], 3.0)]  # not traded for months
    assert sorted(map(tuple, rebalanced_portfolio(store(spark, rows)).collect())) == ledger(rows)


def test_empty_stores_have_no_portfolios(spark):
    assert rebalanced_portfolio(store(spark, [])).collect() == [] and risk_contributions(store(spark, [])).collect() == []


def test_risk_shares_add_up(spark):
    a, b, c, d = (D(2022, 1, k) for k in (3, 4, 5, 6))
    rows = [("A", "A", 100.0, a, 10.0), ("A", "A", 100.0, b, 12.0), ("A", "A", 100.0, d, 11.0), ("A", "A", 100.0, d, 11.0),
            ("B", "B", 100.0, b, 5.0), ("B", "B", 100.0, c, 4.0), ("N", "N", 100.0, a, None), ("S", "S", 7.0, c, 1.0)]
    got = {r["symbol"]: r for r in risk_contributions(store(spark, rows)).collect()}
    # Swings: A +20, 0, -10; B 0, -20, 0; together +20, -20, -10.
    assert got["A"]["volatility"] == pytest.approx((500 / 3 - 100 / 9) ** 0.5)
    assert got["A"]["risk_share"] == pytest.approx((500 + 100 / 3) / (900 - 100 / 3))
    assert sum(got[s]["risk_share"] for s in "ABN") == pytest.approx(1)
    assert (got["N"]["volatility"], got["N"]["risk_share"]) == (0, 0)
    assert (got["S"]["volatility"], got["S"]["risk_share"]) == (0, None)


def test_a_single_date_has_no_risk(spark):
    got = risk_contributions(store(spark, [("A", "A", 100.0, D(2022, 1, 3), 10.0)])).first()
    assert (got["volatility"], got["risk_share"]) == (None, None)
