"""What the report said after each past run, from the store's write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.money import nan_to_null
from pricebook.operators.audit import committed_runs, run_order
from pricebook.operators.compare import measures
from pricebook.operators.portfolio import SUMMARY_COLUMNS, summary_measures
from pricebook.schemas import HOLDING_KEY
from pricebook.session import reliable_checkpoint

#: The log of who wrote which end of a period goes to all tasks up to so many rows (two a run); beyond, rows are shuffled to it.
MOST_SENT_ENDS = 100_000
PERIOD = ["start_date", "end_date", "start_run", "end_run"]


def periods(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Per committed run: the store's first and last date after it, and the runs that had last written them.

    Runs after which the store is still empty are left out.  All of this
    concerns (run, date) pairs, not the rows written.
    """
    committed = committed_runs(runs)
    written = reliable_checkpoint(writes.where("date is not null").select("run_id", "date").distinct().join(committed, "run_id"))
    dates = written.groupBy("run_id").agg(F.min("date").alias("low"), F.max("date").alias("high"))
    so_far = Window.orderBy("committed_at", "run_id")  # one row a run
    out = committed.join(dates, "run_id", "left").select(
        "run_id", "committed_at", F.min("low").over(so_far).alias("start_date"), F.max("high").over(so_far).alias("end_date")
    ).where("start_date is not null")
    for day, writer in (("start_date", "start_run"), ("end_date", "end_run")):
        wrote = written.select(F.col("date").alias(day), run_order().alias("wrote"))
        latest = out.join(wrote, day).where(F.col("wrote") <= run_order()).groupBy("run_id").agg(F.max("wrote")["run_id"].alias(writer))
        out = out.join(latest, "run_id")
    return out


def report_history(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Per committed run, the summary of the store as it stood right after it.

    A report needs only the rows of its first and last date, each as the latest
    run up to then wrote them.  Those rows are shuffled once, by holding;
    every report that they belong to is then worked out where they lie.
    """
    after = periods(runs, writes)
    # Runs that changed neither end repeat an earlier report.
    after = reliable_checkpoint(after.withColumn("report", F.min("run_id").over(Window.partitionBy(*PERIOD))))
    ends = after.select("report", *PERIOD).distinct().select("report", "start_date", "end_date", F.explode(F.array_distinct(F.array(
        F.struct(F.col("start_run").alias("run_id"), F.col("start_date").alias("date")),
        F.struct(F.col("end_run").alias("run_id"), F.col("end_date").alias("date"))))).alias("end")).select("report", "start_date", "end_date", "end.*")
    sent = F.broadcast if after.count() * 2 <= MOST_SENT_ENDS else lambda df: df
    rows = writes.join(sent(ends.select("run_id", "date").distinct()), ["run_id", "date"], "left_semi").repartition(*HOLDING_KEY)
    price = nan_to_null("price")
    prices = rows.join(sent(ends), ["run_id", "date"]).groupBy("report", *HOLDING_KEY).agg(
        F.sum(F.when(F.col("date") == F.col("start_date"), price)).alias("start_price"),
        F.sum(F.when(F.col("date") == F.col("end_date"), price)).alias("end_price"))
    reports = measures(prices).groupBy("report").agg(*summary_measures(F.col("change_percentage").isNotNull()))
    return after.join(reports, "report").select("run_id", "committed_at", *SUMMARY_COLUMNS)
