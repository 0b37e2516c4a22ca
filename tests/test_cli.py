"""The command line drives the same jobs as the library."""

import datetime as dt
import os

from pricebook.cli import main
from pricebook.sources import store as store_io
from tests.rows import D, body, listings, renames, responses


def test_daily_and_compare_commands(spark, scratch_dir):
    paths = {name: os.path.join(scratch_dir, name) for name in ("listings", "renames", "responses", "store", "out", "cmp")}
    listings(spark, [("A Co", "A"), ("B Co", "B")]).write.parquet(paths["listings"])
    renames(spark, [("B", "OLDB", D(2023, 1, 2))]).write.parquet(paths["renames"])
    responses(spark, [
        (1, "A", D(2022, 2, 8), 200, 1, dt.datetime(2022, 2, 8, 22), body(10.0)),
        (2, "A", D(2024, 2, 7), 200, 1, dt.datetime(2024, 2, 7, 22), body(15.0)),
        (3, "OLDB", D(2022, 2, 8), 200, 1, dt.datetime(2022, 2, 8, 22), body(20.0)),
        (4, "B", D(2024, 2, 7), 200, 1, dt.datetime(2024, 2, 7, 22), body(20.0)),
    ]).write.parquet(paths["responses"])
    assert main(["daily", "--listings", paths["listings"], "--renames", paths["renames"],
                 "--responses", paths["responses"], "--store", paths["store"], "--out", paths["out"],
                 "--as-of", "2024-02-08"], spark) == 0
    assert store_io.scan_price_store(spark, paths["store"]).count() == 4
    assert sorted(os.listdir(paths["out"])) == ["comparison_csv", "names_with_several_tickers", "results_txt"]
    assert main(["compare", "--store", paths["store"], "--out", paths["cmp"]], spark) == 0
    text = "".join(open(os.path.join(paths["cmp"], f), encoding="utf-8").read()
                   for f in sorted(os.listdir(paths["cmp"])) if f.endswith(".csv"))
    assert text.splitlines()[1].startswith("A Co,A,10000,10,15,1000,15000,50,1")


def test_stream_command_processes_what_has_landed(spark, scratch_dir):
    from pricebook.streaming.latest_closes import read_close_table

    landing = os.path.join(scratch_dir, "landing")
    responses(spark, [(1, "A", D(2022, 1, 3), 200, 1, dt.datetime(2022, 1, 3, 22), body(10.0)),
                      (2, "A", D(2022, 1, 3), 200, 1, dt.datetime(2022, 1, 3, 23), body(10.5))]
              ).coalesce(1).write.parquet(os.path.join(landing, "batch-000"))
    table = os.path.join(scratch_dir, "table")
    assert main(["stream", "--responses", landing + "/*", "--table", table,
                 "--checkpoint", os.path.join(scratch_dir, "checkpoint"), "--once"], spark) == 0
    assert [(r["symbol"], r["price"]) for r in read_close_table(spark, table).collect()] == [("A", 10.5)]
