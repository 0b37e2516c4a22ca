"""Bringing a small old export, made up for the test, into a store."""

from pricebook.plans.imports import import_history_dump
from pricebook.sources.store import write_partition_overwrite
from tests.rows import D, renames, store


def test_only_lacking_days_are_added_and_unusable_rows_set_aside(spark, scratch_dir):
    day = D(2022, 1, 3)
    stored = [("A Co", "A", 10000.0, day, None), ("A Co", "A", 10000.0, day, None)]
    path = scratch_dir + "/store"
    write_partition_overwrite(store(spark, stored), path)
    text = [
        ("0", "Other name", "A", "1e4", "2022-01-03", "5"),        # the store has this day
        ("1", "B Co", "OLDB", " 10,000.0", "2022/01/03 ", "1,234.50"), ("0", "B Co", "B", "10000", "2022-01-03", "1234.5"),
        ("2", "C Co", "C", "10000", "2022-01-03", "1"), ("3", "C Co", "C", "10000", "2022-01-03", "2"),  # disagree
        ("4", "D Co", "D", "10000", "2022-02-30", "1"), ("5", "D Co", "D", "10000", "2022-01/03", "1"), ("6", "D Co", "D", "10000", "2022-01-03", "1,23"),
        ("7", "D Co", "D", "10000", "2022-01-03", " NaN"), ("8", "D Co", "D", None, "2022-01-03", "1"), ("9", "D Co", "D", "1", "2022-01-03", "1e999"),
    ]
    dump = spark.createDataFrame(text, "_c0 string, company_name string, symbol string, initial_investment string, date string, price string")
    events = renames(spark, [("B", "OLDB", D(2022, 6, 1))])
    for run in range(2):
        aside = f"{scratch_dir}/aside-{run}"
        got = import_history_dump(spark, dump, events, path, aside)
        assert sorted(map(str, got.collect())) == sorted(map(str, store(spark, [*stored, ("B Co", "B", 10000.0, day, 1234.5)]).collect()))
        assert sorted(map(tuple, spark.read.parquet(aside).collect()), key=str) == sorted(text[3:], key=str)
