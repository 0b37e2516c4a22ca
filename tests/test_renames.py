"""Rename chains, canonical tickers and the ticker in use on a day."""

import datetime as dt
import random

from pricebook.operators import holdings, renames
from tests.rows import D, listings, renames as rename_rows, store


def events(spark):
    return rename_rows(spark, [
        ("META", "FB", D(2022, 6, 9)), ("ELV", "ANTM", D(2022, 6, 28)),
        ("B", "A", D(2021, 1, 4)), ("C", "B", D(2021, 6, 1)), ("C", "B", D(2021, 6, 1)),
    ])


def test_chains_follow_every_hop(spark):
    got = {r["ticker"]: (r["current_symbol"], r["hops"]) for r in renames.rename_chains(events(spark)).collect()}
    assert got["A"] == ("C", 2) and got["B"] == ("C", 1) and got["C"] == ("C", 0)
    assert got["FB"] == ("META", 1) and got["META"] == ("META", 0)


def test_cycle_stops_before_repeating(spark):
    cyc = rename_rows(spark, [("Y", "X", D(2021, 1, 1)), ("X", "Y", D(2021, 2, 1))])
    got = {r["ticker"]: (r["current_symbol"], r["hops"]) for r in renames.rename_chains(cyc).collect()}
    assert got == {"X": ("Y", 1), "Y": ("X", 1)}


def test_canonical_list_is_exact_match_only(spark):
    # FBHS contains the old ticker FB but is another listing.
    lst = listings(spark, [("\ufeffMeta Platforms", "FB"), ("Fortune Brands", "FBHS"), ("Berkshire", "BRK.B")])
    got = {r["company_name"]: r["symbol"] for r in holdings.canonicalize_symbols(lst, events(spark)).collect()}
    assert got == {"Meta Platforms": "META", "Fortune Brands": "FBHS", "Berkshire": "BRK.B"}


def test_ticker_on_a_day(spark):
    pairs = spark.createDataFrame(
        [("META", D(2022, 6, 8)), ("META", D(2022, 6, 9)), ("ELV", D(2022, 6, 27)), ("ELV", D(2022, 6, 28)),
         ("C", D(2020, 12, 31)), ("C", D(2021, 3, 1)), ("C", D(2021, 6, 1)), ("ZZZ", D(2020, 1, 1))],
        "symbol string, date date")
    got = {(r["symbol"], r["date"]): r["request_symbol"]
           for r in renames.resolve_ticker_asof(pairs, events(spark)).collect()}
    assert got[("META", D(2022, 6, 8))] == "FB" and got[("META", D(2022, 6, 9))] == "META"
    assert got[("ELV", D(2022, 6, 27))] == "ANTM" and got[("ELV", D(2022, 6, 28))] == "ELV"
    assert got[("C", D(2020, 12, 31))] == "A" and got[("C", D(2021, 3, 1))] == "B"
    assert got[("C", D(2021, 6, 1))] == "C" and got[("ZZZ", D(2020, 1, 1))] == "ZZZ"


def test_store_symbols_canonicalized_keep_rows(spark):
    s = store(spark, [("Meta", "FB", 10000.0, D(2022, 1, 3), 1.0), ("Meta", "FB", 10000.0, D(2022, 1, 3), 1.0),
                      ("Meta", "META", 10000.0, D(2023, 1, 3), 2.0)])
    out = renames.canonicalize(s, events(spark)).collect()
    assert len(out) == 3 and {r["symbol"] for r in out} == {"META"}


def test_holdings_collapse_exact_repeats_only(spark):
    lst = listings(spark, [("Acme", "AC"), ("Acme", "AC"), ("Acme ", "AC"), ("Acme", "AD")])
    got = sorted((r["company_name"], r["symbol"], r["initial_investment"])
                 for r in holdings.build_holdings(lst, events(spark), 25000.0).collect())
    assert got == [("Acme", "AC", 25000.0), ("Acme", "AD", 25000.0), ("Acme ", "AC", 25000.0)]


def test_plan_requests_names_old_ticker_before_change(spark):
    lst = listings(spark, [("Meta", "FB")])
    h = holdings.build_holdings(lst, events(spark))
    got = {r["date"]: r["request_symbol"] for r in
           holdings.plan_quote_requests(h, events(spark), dates=["2022-06-08", "2022-06-09", "2022-06-09"]).collect()}
    assert got == {D(2022, 6, 8): "FB", D(2022, 6, 9): "META"}
    path = holdings.build_request_path(holdings.plan_quote_requests(h, events(spark), dates=["2022-06-08"]))
    assert path.collect()[0]["request_path"] == "/v2/aggs/ticker/FB/range/1/day/2022-06-08/2022-06-08"


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds, kept = [], renames.reliable_checkpoint
    monkeypatch.setattr(renames, "reliable_checkpoint", lambda df: rounds.append(df) or kept(df))
    n = 60
    first = D(2021, 1, 1)
    chain = rename_rows(spark, [(f"T{i + 1}", f"T{i}", first + dt.timedelta(days=i)) for i in range(n)])
    found = {r["ticker"]: (r["current_symbol"], r["hops"]) for r in renames.rename_chains(chain).collect()}
    assert found == {f"T{i}": (f"T{n}", n - i) for i in range(n + 1)}
    wanted = {-5: "T0", 0: "T1", 1: "T2", n - 2: f"T{n - 1}", n - 1: f"T{n}", n + 9: f"T{n}"}
    days = spark.createDataFrame([(f"T{n}", first + dt.timedelta(days=d)) for d in wanted], "symbol string, date date")
    got = {(r["date"] - first).days: r["request_symbol"] for r in renames.resolve_ticker_asof(days, chain).collect()}
    assert got == wanted and len(rounds) <= 2 * 8 + 1


def test_random_renames_equal_a_walk_step_by_step(spark):
    rng = random.Random(6)
    days = [D(2021, 1, d) for d in range(1, 20)]
    # Each family of tickers has its own mixture of chains, rings and several changes at once.
    rows = [(f"{family}{rng.randrange(6)}", f"{family}{rng.randrange(6)}", rng.choice(days)) for family in "ABCD" for _ in range(rng.randrange(1, 9))]
    tickers = sorted({t for row in rows for t in row[:2]})

    def current(t):
        seen = [t]
        while changes := [(day, new) for new, old, day in rows if old == seen[-1]]:
            if max(changes)[1] in seen:
                break
            seen.append(max(changes)[1])
        return seen[-1], len(seen) - 1

    def on(t, date):
        seen = [t]
        while changes := [(day, old) for new, old, day in rows if new == seen[-1] and day > date]:
            if min(changes)[1] in seen:
                break
            seen.append(min(changes)[1])
        return seen[-1]

    events_ = rename_rows(spark, rows + rows[:3])
    assert {r["ticker"]: (r["current_symbol"], r["hops"]) for r in renames.rename_chains(events_).collect()} == {t: current(t) for t in tickers}
    pairs = [(t, d) for t in tickers for d in [D(2020, 12, 31), *days]]
    got = renames.resolve_ticker_asof(spark.createDataFrame(pairs, "symbol string, date date"), events_).collect()
    assert {(r["symbol"], r["date"]): r["request_symbol"] for r in got} == {(t, d): on(t, d) for t, d in pairs} and len(got) == len(pairs)
