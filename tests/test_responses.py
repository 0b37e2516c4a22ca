"""Parsing vendor bodies, choosing a day's close and summarising fetch outcomes."""

import datetime as dt

from pricebook.operators import responses
from tests.rows import D, body, responses as response_rows

T = dt.datetime


def test_parse_bodies(spark):
    # Vendor bodies made up for the test, including broken and HTML ones.
    bodies = {
        1: '{"results":[{"c":12.346},{"c":99}]}', 2: '{"results":[{"c":"7.5"}]}', 3: '{"results":[{"c":" 2.675 "}]}',
        4: '{"results":[]}', 5: "{}", 6: '{"results":[{"c":73.36', 7: "<html><body>502</body></html>",
        8: None, 9: '{"results":[{"c":0}]}', 10: '{"resultsCount":0,"status":"OK"}', 11: '{"results":[{"c":"n/a"}]}',
        12: '{"results":[{"c":1.005}]}',
    }
    rows = [(k, "X", D(2022, 1, 3), 200, 1, T(2022, 1, 3, 22), b) for k, b in bodies.items()]
    rows.append((1, "X", D(2022, 1, 3), 200, 1, T(2022, 1, 3, 22), bodies[1]))  # landed twice
    got = {r["response_id"]: r["price"] for r in responses.parse_close_json(response_rows(spark, rows)).collect()}
    assert got == {1: 12.35, 2: 7.5, 3: 2.68, 4: None, 5: None, 6: None, 7: None, 8: None, 9: 0.0, 10: None,
                   11: None, 12: 1.01}


def test_latest_usable_response_wins(spark):
    day = D(2022, 1, 3)
    rows = [
        (1, "X", day, 200, 1, T(2022, 1, 3, 18), body(10.0)),     # partial-day poll
        (2, "X", day, 200, 1, T(2022, 1, 3, 22), body(11.0)),     # final close
        (3, "X", day, 429, 1, T(2022, 1, 4, 9), None),            # later but unusable
        (4, "X", day, 200, 1, T(2022, 1, 4, 9), '{"results":[]}'),
        (5, "X", day, 200, 1, T(2022, 1, 3, 22), body(11.01)),    # same time, larger id wins
        (6, "x", day, 200, 1, T(2022, 1, 5), body(99.0)),         # other ticker (case matters)
        (7, "Y", day, 429, 1, T(2022, 1, 3, 22), None),
    ]
    got = {(r["symbol"], r["date"]): (r["price"], r["response_id"])
           for r in responses.closes_from_responses(response_rows(spark, rows)).collect()}
    assert got == {("X", day): (11.01, 5), ("x", day): (99.0, 6)}


def test_fetch_outcomes(spark):
    day = D(2022, 1, 3)
    rows = [
        (1, "X", day, 429, 1, T(2022, 1, 3, 22), None), (1, "X", day, 429, 1, T(2022, 1, 3, 22), None),
        (2, "X", day, 200, 2, T(2022, 1, 3, 22, 1), body(5.0)),
        (3, "Y", day, 429, 1, T(2022, 1, 3, 22), None), (4, "Y", day, 429, 2, T(2022, 1, 3, 22, 1), None),
        (5, "Z", day, 504, 1, T(2022, 1, 3, 22), None),
    ]
    got = {r["symbol"]: (r["n_responses"], r["n_throttled"], r["last_status"], r["has_close"])
           for r in responses.fetch_outcomes(response_rows(spark, rows)).collect()}
    assert got == {"X": (2, 1, 200, True), "Y": (2, 2, 429, False), "Z": (1, 0, 504, False)}


def test_attach_and_missing(spark):
    day = D(2022, 1, 3)
    planned = spark.createDataFrame(
        [("A Co", "A", 10000.0, day, "A"), ("B Co", "B", 10000.0, day, "B"), ("C Co", "C", 10000.0, day, "OLDC")],
        "company_name string, symbol string, initial_investment double, date date, request_symbol string")
    resp = response_rows(spark, [(1, "A", day, 200, 1, T(2022, 1, 3, 22), body(3.0)),
                                 (2, "B", day, 429, 1, T(2022, 1, 3, 22), None)])
    attached = responses.attach_closes(planned, responses.closes_from_responses(resp))
    assert {r["symbol"]: r["price"] for r in attached.collect()} == {"A": 3.0, "B": None, "C": None}
    missing = {r["symbol"]: r["reason"] for r in responses.missing_quotes(attached, resp).collect()}
    assert missing == {"B": "no_usable", "C": "no_response"}
