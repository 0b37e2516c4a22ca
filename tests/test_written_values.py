"""Values keep the digits, white space and line breaks they are written with."""

import pytest

from pricebook.functions.money import decimal_text_to_money
from pricebook.functions.quotes import close_from_body
from pricebook.operators.quality import DuplicateKeyError, enforce_duplicate_gate
from pricebook.sources import vendor
from pricebook.sources.exports import export_history_csv, plain_decimal, read_history_csv
from pricebook.sources.history_csv import parse_iso_date, parse_number
from tests.rows import D, body, store


def column(spark, make, values, kind="string"):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], f"v {kind}").select(make("v")).collect()]


def test_cents_follow_the_written_digits(spark):
    cases = {"2.6749999999999999999": 2.67, "2.675": 2.68, "-2.675": -2.68, "26.75e-1": 2.68, "1e3": 1000.0, ".5": 0.5, "7.": 7.0,
             "1.23e-11": 0.0, "123456789012345678901234.5": 123456789012345678901234.5, "\t4.2\n": 4.2, "NaN": None, "1,000": None, "": None, None: None}
    assert column(spark, decimal_text_to_money, cases) == list(cases.values())


def test_text_around_the_json_makes_a_response_invalid(spark):
    bodies = [body("10.5"), body("10.5") + " trailing", body("10.5") + "," + body("2"), "", "[]", None, " " + body('" 7.125 "') + "\n"]
    assert column(spark, close_from_body, bodies) == [10.5, None, None, None, None, None, 7.13]


def test_dump_values_ignore_all_white_space_around_them(spark):
    assert column(spark, parse_number, ["\t10000", "5\r\n", " 1 0"]) == [10000.0, 5.0, None]
    assert column(spark, parse_iso_date, ["\t2022-01-03\n"]) == [D(2022, 1, 3)]


def test_doubles_are_exported_with_every_digit(spark):
    cases = {1.123456789012: "1.123456789012", 1.23e-11: "0.0000000000123", 1.5e20: "150000000000000000000", 10.0: "10", -0.5: "-0.5", 0.0: "0"}
    assert column(spark, plain_decimal, cases, "double") == list(cases.values())


def test_history_export_reads_back_equal(spark, scratch_dir):
    rows = [("Two\nlines, \"quoted\"", "A", 1.0, D(2022, 1, 3), 1.123456789012), ("", "B", 1.0, D(2022, 1, 3), 1.23e-11), (None, "C", 1e22, D(2022, 1, 3), None)]
    export_history_csv(store(spark, rows), scratch_dir + "/export")
    assert sorted(map(tuple, read_history_csv(spark, scratch_dir + "/export").collect()), key=lambda r: r[1]) == rows


def test_response_ids_of_different_tasks_differ_in_the_same_millisecond(monkeypatch):
    monkeypatch.setattr(vendor.time, "time_ns", lambda: 1_700_000_000_000_000_000)
    tasks = [vendor._response_ids(task) for task in (0, 1, 1024)]
    ids = [next_id() for _ in range(5000) for next_id in tasks]
    assert len(set(ids)) == len(ids) and max(ids) < 2**63


def test_gate_lists_every_repeated_key(spark):
    repeated = store(spark, [(f"N{k}", "A", 1.0, D(2022, 1, 3), 1.0) for k in range(30) for _ in range(2)])
    with pytest.raises(DuplicateKeyError) as error:
        enforce_duplicate_gate(repeated)
    path = str(error.value).split("listed in ")[1].split(": (")[0]
    assert spark.read.json(path).count() == 30
