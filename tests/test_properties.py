"""Randomised stores: the comparison equals a plain-Python computation of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricebook.operators import compare
from tests.rows import store

DATES = [dt.date(2022, 1, 3), dt.date(2022, 6, 1), dt.date(2023, 1, 3)]
prices = st.one_of(st.none(), st.just(0.0), st.just(float("nan")),
                   st.integers(min_value=1, max_value=50000).map(lambda c: c / 100))
rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from([10000.0, 25000.0]),
              st.sampled_from(DATES), prices),
    min_size=0, max_size=25,
)


def round_half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def expected(raw_rows):
    if not raw_rows:
        return set()
    d0 = min(r[2] for r in raw_rows)
    d1 = max(r[2] for r in raw_rows)
    groups = {}
    for sym, stake, day, price in raw_rows:
        if day not in (d0, d1):
            continue
        g = groups.setdefault((sym, stake), {"s": None, "e": None})
        ok = price is not None and not math.isnan(price)
        if day == d0 and ok:
            g["s"] = (g["s"] or 0.0) + price
        if day == d1 and ok:
            g["e"] = (g["e"] or 0.0) + price
    out = {}
    for (sym, stake), g in groups.items():
        s, e = g["s"], g["e"]
        shares = stake / s if s not in (None, 0.0) else None
        value = shares * e if shares is not None and e is not None else None
        change = (e - s) / s * 100 if s not in (None, 0.0) and e is not None else None
        out[(sym, stake)] = (s, e, shares, value, change)
    result = set()
    for (sym, stake), (s, e, shares, value, change) in out.items():
        peers = [v[4] for (p, k), v in out.items() if k == stake]
        if change is None:
            rank = 1 + sum(1 for c in peers if c is not None)
        else:
            rank = 1 + sum(1 for c in peers if c is not None and c > change)
        result.add((sym, stake, round_half_up(s) if s is not None else None,
                    round_half_up(e) if e is not None else None,
                    *(round_half_up(v) if v is not None else None for v in (shares, value, change)), rank))
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_comparison_matches_plain_python(spark, raw_rows):
    df = store(spark, [(f"{sym} Co", sym, stake, day, price) for sym, stake, day, price in raw_rows])
    got = {(r["symbol"], r["initial_investment"], r["start_price"], r["end_price"], r["no_shares"],
            r["current_value"], r["change_percentage"], r["rank"]) for r in compare.compare_prices(df).collect()}
    assert got == expected(raw_rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(min_value=1, max_value=9))
def test_order_partitions_and_interior_dates_do_not_matter(spark, raw_rows, parts):
    base = [(f"{sym} Co", sym, stake, day, price) for sym, stake, day, price in raw_rows]
    df = store(spark, base)
    want = {tuple(r) for r in compare.compare_prices(df).collect()}
    shuffled = df.repartition(parts).orderBy("price", ascending=False)
    assert {tuple(r) for r in compare.compare_prices(shuffled).collect()} == want
    if raw_rows:
        lo, hi = min(r[3] for r in base), max(r[3] for r in base)
        inside = [d for d in (dt.date(2022, 3, 1), dt.date(2022, 9, 1)) if lo < d < hi]
        extra = [(n, s, k, d, 1.0) for (n, s, k, _, _) in base for d in inside]
        assert {tuple(r) for r in compare.compare_prices(store(spark, base + extra)).collect()} == want
