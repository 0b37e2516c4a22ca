"""Readers and writers: company list CSV, history CSV, exports, snapshots and partition upserts."""

import os

import pytest

from pricebook.operators import compare, portfolio
from pricebook.sources import exports, history_csv, store as store_io, universe
from tests.rows import D, store


def test_universe_csv_with_bom_and_crlf(spark, scratch_dir):
    # A company list made up for the test, shaped like a spreadsheet export.
    path = os.path.join(scratch_dir, "stocks.csv")
    text = ('\ufeffcompany_name,symbol\r\n"Procter & Gamble, Co.",PG\r\nBerkshire Hathaway Class B,BRK.B\r\n'
            'Fenode Founders’ S.A. ,MGN\r\nMeta Platforms,FB')
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = [(r["company_name"], r["symbol"]) for r in universe.read_universe_csv(spark, path).collect()]
    assert sorted(got) == sorted([("Procter & Gamble, Co.", "PG"), ("Berkshire Hathaway Class B", "BRK.B"),
                                  ("Fenode Founders’ S.A. ", "MGN"), ("Meta Platforms", "FB")])


def test_history_text_casts(spark):
    rows = [("0", "A", "A", "10000.0", "2021-03-01", "6.06"), ("1", "A", "A", "1e4", "2021/03/02", " 7.5 "),
            ("2", "A", "A", "10000", "", "NaN"), ("3", "A", "A", "10000.0", "2021-02-30", "1,234.50"),
            ("4", "A", "A", None, " 2021-03-04 ", "n/a"), ("4", "A", "A", "x", None, None)]
    df = spark.createDataFrame(rows, "_c0 string, company_name string, symbol string, initial_investment string, "
                                     "date string, price string")
    got = [(r["initial_investment"], r["date"], r["price"]) for r in history_csv.cast_history_text(df).collect()]
    assert sorted(got, key=str) == sorted([
        (10000.0, D(2021, 3, 1), 6.06), (10000.0, None, 7.5), (10000.0, None, None), (10000.0, None, None),
        (None, D(2021, 3, 4), None), (None, None, None)], key=str)


def test_comparison_csv_round_trip(spark, scratch_dir):
    s = store(spark, [('Big, "Quoted" Co', "BIG", 10000.0, D(2022, 1, 3), 0.001),
                      ('Big, "Quoted" Co', "BIG", 10000.0, D(2023, 1, 3), 12345.67),
                      ("Small", "SM", 10000.0, D(2022, 1, 3), 5.0)])
    cmp = compare.compare_prices(s)
    path = scratch_dir + "/cmp"
    exports.export_comparison_csv(cmp, D(2022, 1, 3), D(2023, 1, 3), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert text.startswith("company_name,symbol,initial_investment,2022-01-03,2023-01-03,no_shares,")
    assert "E7" not in text and "E-" not in text and '"Big, ""Quoted"" Co"' in text
    back = exports.read_comparison_csv(spark, path, D(2022, 1, 3), D(2023, 1, 3)).collect()
    assert [r["rank"] for r in back] == [1, 2]
    assert {tuple(r) for r in back} == {tuple(r) for r in cmp.collect()}


def test_history_csv_round_trip_keeps_nan_and_nulls(spark, scratch_dir):
    rows = [("A é", "A", 10000.0, D(2022, 1, 3), float("nan")), (" B Co ", "B", 25000.0, D(2022, 1, 4), None),
            ("C", "C", 10000.0, D(2022, 1, 4), 12345678.9), ("C", "C", 10000.0, D(2022, 1, 4), 12345678.9)]
    exports.export_history_csv(store(spark, rows), scratch_dir + "/h")
    back = sorted(map(str, exports.read_history_csv(spark, scratch_dir + "/h").collect()))
    assert back == sorted(map(str, store(spark, rows).collect()))


def test_summary_report_lines(spark, scratch_dir):
    s = store(spark, [("Acme", "AC", 10000.0, D(2022, 1, 3), 3.0), ("Acme", "AC", 10000.0, D(2023, 1, 3), 4.0),
                      ("Big", "BG", 10000000.0, D(2022, 1, 3), 1.0), ("Big", "BG", 10000000.0, D(2023, 1, 3), 1.0)])
    raw = compare.compare_unrounded(s, D(2022, 1, 3), D(2023, 1, 3))
    lines = exports.export_summary_report(portfolio.portfolio_summary(raw, D(2022, 1, 3), D(2023, 1, 3)),
                                          scratch_dir + "/report")
    got = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert got == ["Stock price comparison", "", "Current date: 2023-01-03", "Start date: 2022-01-03", "",
                   "Greatest relative increase:  Acme (AC)", "Growth %:  33.33", "Gross profit: $ 3333.33 ", "",
                   "Initial total investment:  10010000.00", "Current total investment (growth):  10013333.33"]
    written = open(next(os.path.join(scratch_dir, "report", f) for f in os.listdir(scratch_dir + "/report")
                        if f.startswith("part-")), encoding="utf-8").read().split("\n")
    assert written[:11] == got


def test_snapshot_and_partition_overwrite(spark, scratch_dir):
    live = scratch_dir + "/store"
    base = store(spark, [("A", "A", 1.0, D(2022, 1, 3), 1.0), ("A", "A", 1.0, D(2022, 1, 4), 2.0)])
    store_io.write_partition_overwrite(base, live)
    batch = store(spark, [("A", "A", 1.0, D(2022, 1, 4), 9.0), ("A", "A", 1.0, D(2022, 1, 4), 9.0),
                          ("A", "A", 1.0, None, 5.0)])
    for _ in range(2):
        rejected = store_io.write_partition_overwrite(batch, live)
    assert rejected.count() == 1
    got = sorted((r["date"], r["price"]) for r in store_io.scan_price_store(spark, live).collect())
    assert got == [(D(2022, 1, 3), 1.0), (D(2022, 1, 4), 9.0), (D(2022, 1, 4), 9.0)]
    with pytest.raises(store_io.LiveStoreTarget):
        store_io.write_snapshot_overwrite(base, live + "/", live_store=live)
    snap = scratch_dir + "/snap"
    store_io.write_snapshot_overwrite(batch, snap)
    store_io.write_snapshot_overwrite(base, snap)
    assert store_io.read_snapshot(spark, snap).count() == 2


def test_quotes_from_records(spark):
    from pricebook.sources.store import quotes_from_records

    df = quotes_from_records(spark, [{"company_name": "A", "symbol": "A", "initial_investment": 10000.0,
                                      "date": "2022-01-03", "price": 1.5}, ("B", "B", 10000.0, "bad", None)])
    assert [(r["date"], r["price"]) for r in df.orderBy("company_name").collect()] == [(D(2022, 1, 3), 1.5), (None, None)]


def test_history_csv_file_typed_and_inferred(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump.csv")
    # An old export, made up for the test: unnamed index column first, text in every column.
    text = (',company_name,symbol,initial_investment,date,price\n'
            '0,"Acme, Inc.",AC,10000.0,2021-03-01,6.06\n'
            '1,Acme Inc.,AC,1e4,2021/03/02, 7.5 \n'
            '0,Acme Inc.,AC,10000,,"1,234.50"\n')
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    typed = sorted(map(tuple, history_csv.read_history_csv_typed(spark, path).collect()), key=str)
    assert typed == sorted([("Acme, Inc.", "AC", 10000.0, D(2021, 3, 1), 6.06), ("Acme Inc.", "AC", 10000.0, None, 7.5),
                            ("Acme Inc.", "AC", 10000.0, None, None)], key=str)
    inferred = history_csv.read_history_csv_inferred(spark, path)
    assert inferred.columns == ["_c0", "company_name", "symbol", "initial_investment", "date", "price"]
    assert dict(inferred.dtypes)["initial_investment"] == "double" and inferred.count() == 3


def test_checkpoint_root_comes_from_the_session(spark):
    from pricebook.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root + "/pricebook/job-") and a != b
