"""Fetching runs against a transport that answers in the process; companies, prices and answers are made up."""

import os

import pytest

from pricebook.plans import fetching
from tests.rows import D, body, renames

AS_OF = D(2024, 2, 8)
CLOSES = {"A": 10.0, "OLDB": 20.0, "B": 30.0}
LOG = {"path": None}


class Vendor:
    """Throttles the first request for B, stops after ``limit`` requests and notes each one in a file."""

    limit = None

    def get(self, request):
        with open(LOG["path"], "a+", encoding="utf-8") as log:
            log.seek(0)
            sent = log.read().split()
            ticker = request["request_symbol"]
            if self.limit is not None and len(sent) >= self.limit:
                raise RuntimeError("connection lost")
            log.write(f"{ticker}/{request['date']}\n")
        if ticker == "B" and f"B/{request['date']}" not in sent:
            return 429, '{"status":"ERROR"}'
        return 200, body(CLOSES[ticker]) if ticker in CLOSES else '{"resultsCount":0}'


class Unsteady(Vendor):
    limit = 4


def no_wait(_seconds):
    return None


def requests_sent():
    with open(LOG["path"], encoding="utf-8") as log:
        return sorted(log.read().split())


@pytest.fixture()
def run(spark, scratch_dir):
    LOG["path"] = scratch_dir + "/requests.txt"
    with open(scratch_dir + "/companies.csv", "w", encoding="utf-8", newline="") as f:
        f.write('company_name,symbol\r\n"﻿A, ""Co""\nLtd ",A\r\nB Co,OLDB\r\nB twin,B\r\nSilent,N\r\n')
    events = renames(spark, [("B", "OLDB", D(2023, 1, 2))])

    def start(vendor):
        return fetching.fetch_and_report(
            spark, scratch_dir + "/companies.csv", events, scratch_dir + "/store", scratch_dir + "/answers", scratch_dir + "/out",
            vendor, AS_OF, wave_requests=2, sleep=no_wait)
    return start


EXPECTED = ["A/2022-02-08", "A/2024-02-07", "B/2024-02-07", "B/2024-02-07", "N/2022-02-08", "N/2024-02-07", "OLDB/2022-02-08"]


def test_from_company_list_to_report(spark, scratch_dir, run):
    got = {(r["company_name"], r["symbol"], r["start_price"], r["end_price"]) for r in run(Vendor).collect()}
    assert got == {('A, "Co"\nLtd ', "A", 10.0, 10.0), ("B Co", "B", 20.0, 30.0), ("B twin", "B", 20.0, 30.0), ("Silent", "N", None, None)}
    # Holdings that share a ticker share its request, and the throttled one was sent again.
    assert requests_sent() == EXPECTED
    kept = fetching.read_landed(spark, scratch_dir + "/answers")
    assert sorted(r["status"] for r in kept.collect()) == [200] * 6 + [429]
    assert os.path.exists(scratch_dir + "/out/results_txt") and os.path.exists(scratch_dir + "/out/comparison_csv")
    run(Vendor)
    assert requests_sent() == EXPECTED


def test_a_stopped_run_goes_on_where_it_was(spark, scratch_dir, run):
    with pytest.raises(Exception, match="connection lost"):
        run(Unsteady)
    settled = {f"{r['symbol']}/{r['request_date']}" for r in fetching.read_landed(spark, scratch_dir + "/answers").collect()}
    before = requests_sent()
    assert settled and len(before) == 4
    assert run(Vendor).count() == 4
    again = [r for r in requests_sent() if requests_sent().count(r) > EXPECTED.count(r)]
    assert not settled & set(again)


def test_a_wave_reads_only_its_own_requests(spark, scratch_dir, monkeypatch):
    read, send = [], fetching.fetch_daily_closes

    def noted(wave, *args, **options):
        read.append(wave.inputFiles())
        return send(wave, *args, **options)

    LOG["path"] = scratch_dir + "/requests.txt"
    monkeypatch.setattr(fetching, "fetch_daily_closes", noted)
    planned = spark.range(12).selectExpr("concat('T', id) request_symbol", "date'2024-02-07' date")
    fetching.fetch_open_requests(planned, Vendor, scratch_dir + "/answers", wave_requests=4, sleep=no_wait)
    assert requests_sent() == sorted(f"T{n}/2024-02-07" for n in range(12))
    files = sum(read, [])
    assert len(read) > 1 and all(read) and len(files) == len(set(files))


def test_waves_keep_tickers_together_and_are_of_about_one_size(spark):
    days = [D(2024, 1, 1 + n) for n in range(30)]
    many = spark.createDataFrame([(f"T{n}", day) for n in range(600) for day in days[:2]], "request_symbol string, date date")
    dealt = many.withColumn("wave", fetching._wave(many, 6)).collect()
    assert len({(r["request_symbol"], r["wave"]) for r in dealt}) < 620
    one = spark.createDataFrame([("T", day) for day in days], "request_symbol string, date date")
    for rows, size in ((dealt, 200), (one.withColumn("wave", fetching._wave(one, 3)).collect(), 10)):
        waves = [r["wave"] for r in rows]
        assert max(waves.count(w) for w in set(waves)) < 2 * size
