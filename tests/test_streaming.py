"""The continuously updated close table: batches, late rows, redelivery and restarts."""

import datetime as dt
import os

from pricebook.operators.responses import closes_from_responses
from pricebook.streaming import latest_closes
from tests.comparison import spark_rows
from tests.rows import D, body, responses

T = dt.datetime


def land(spark, folder, rows, n):
    df = responses(spark, rows).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch-{n:03d}"))


def test_stream_matches_batch_rule_across_restarts(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    day1, day2 = D(2022, 1, 3), D(2022, 1, 4)
    batches = [
        [(1, "X", day1, 200, 1, T(2022, 1, 3, 18), body(10.0)), (2, "Y", day1, 429, 1, T(2022, 1, 3, 22), None)],
        [(3, "X", day1, 200, 1, T(2022, 1, 3, 22), body(11.0)), (4, "Y", day1, 200, 2, T(2022, 1, 3, 22, 1), body(5.0))],
        # Late and redelivered rows: an older poll for day1, a copy of response 3, a new day.
        [(5, "X", day1, 200, 1, T(2022, 1, 3, 17), body(9.0)), (3, "X", day1, 200, 1, T(2022, 1, 3, 22), body(11.0)),
         (6, "X", day2, 200, 1, T(2022, 1, 4, 22), body(12.0))],
        # Re-fetched weeks later, one cent off: it arrives last, so it wins.
        [(7, "X", day1, 200, 1, T(2022, 2, 1, 10), body(11.01)), (8, "Z", day2, 200, 1, T(2022, 1, 4, 22), "{}")],
    ]
    table, checkpoint = scratch_dir + "/table", scratch_dir + "/checkpoint"
    # First run sees two batches, stops; the second run picks up the rest.
    for n, rows in enumerate(batches[:2]):
        land(spark, landing, rows, n)
    latest_closes.run_to_completion(spark, landing + "/*", table, checkpoint, max_files_per_trigger=1, buckets=3)
    for n, rows in enumerate(batches[2:], start=2):
        land(spark, landing, rows, n)
    out = latest_closes.run_to_completion(spark, landing + "/*", table, checkpoint, max_files_per_trigger=1, buckets=3)
    every = responses(spark, [r for b in batches for r in b])
    assert spark_rows(out) == spark_rows(closes_from_responses(every))
    again = latest_closes.run_to_completion(spark, landing + "/*", table, checkpoint, max_files_per_trigger=1, buckets=3)
    assert spark_rows(again) == spark_rows(out)


def test_replayed_batch_after_stop_inside_a_batch(spark, scratch_dir):
    # A stop after staging but before the swap: the replay finds the staged rows and finishes the swap.
    table = scratch_dir + "/table"
    upsert = latest_closes.CloseTableUpsert(table, scratch_dir + "/staging", buckets=4)
    day = D(2022, 1, 3)
    first = responses(spark, [(1, "X", day, 200, 1, T(2022, 1, 3, 22), body(10.0))])
    upsert(first, 0)
    second = responses(spark, [(2, "X", day, 200, 1, T(2022, 1, 3, 23), body(10.5))])
    upsert(second, 1)
    upsert(second, 1)
    got = latest_closes.read_close_table(spark, table).collect()
    assert [(r["symbol"], r["price"], r["response_id"]) for r in got] == [("X", 10.5, 2)]
