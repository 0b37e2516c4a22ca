"""A table of the latest usable close per (ticker, day), upserted as vendor responses land.

Responses are read as a file stream with a declared schema.  Each micro-batch
is reduced to its own winners (``closes_from_responses``: map-side partial
aggregation, so a hot ticker costs one row per day), merged with the stored
rows of the days it touches, and those whole days are rewritten in the output
table, which is partitioned by ``date``.

The winner rule is a maximum over (received_at, response_id), so merging is
idempotent: replaying a batch or a redelivered response changes nothing.  To
survive a stop at any point, a batch first writes its merged days to a staging
folder named after the batch id and marks it ready; only then are the days
swapped into the table.  A batch replayed after a stop finds its ready staging
folder and repeats the swap from it, so it never merges against a half-swapped
table.  Progress is tracked by the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricebook.operators.responses import CLOSE_COLUMNS, closes_from_responses
from pricebook.schemas import QUOTE_RESPONSES

CLOSE_TABLE_SCHEMA = (
    "symbol string, price double, response_id bigint, received_at timestamp, date date, bucket int"
)


def ticker_bucket(buckets: int):
    """Bucket of a ticker within a day's partition: a late response rewrites only its own bucket."""
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file stream can watch a data set stored as a single file.

    A file stream source watches a folder; wrapping the last character in a
    character class turns the path into a pattern with the same single match,
    whether it names a file or a folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_responses_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing vendor responses as a stream, oldest files first."""
    reader = spark.readStream.schema(QUOTE_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _try_read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def merge_winners(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Per (ticker, day), the row with the greatest (received_at, response_id) of both inputs."""
    rows = candidates.select(*CLOSE_COLUMNS)
    if existing is not None:
        rows = rows.unionByName(existing.select(*CLOSE_COLUMNS))
    best = F.max_by(F.struct("price", "response_id", "received_at"), F.struct("received_at", "response_id"))
    return rows.groupBy("symbol", "date").agg(best.alias("w")).select(
        "symbol", "date", "w.price", "w.response_id", "w.received_at"
    )


class CloseTableUpsert:
    """``foreachBatch`` handler that upserts a batch's winners into the close table."""

    def __init__(self, table_path: str, staging_path: str, buckets: int = 1):
        self.table_path = table_path.rstrip("/")
        self.staging_path = staging_path.rstrip("/")
        self.buckets = buckets

    def _staged(self, batch_id: int) -> str:
        return f"{self.staging_path}/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = self._staged(batch_id)
        ready = _try_read(spark, staged + "/_ready", "batch_id bigint")
        if ready is None or ready.isEmpty():
            candidates = closes_from_responses(batch).withColumn("bucket", ticker_bucket(self.buckets))
            touched = candidates.select("date", "bucket").distinct()
            existing = _try_read(spark, self.table_path, CLOSE_TABLE_SCHEMA)
            if existing is not None:
                # A semi-join on the partition columns: only the touched (day, bucket) partitions are read.
                existing = existing.join(touched, ["date", "bucket"], "left_semi")
            merged = merge_winners(existing, candidates).withColumn("bucket", ticker_bucket(self.buckets))
            merged.select(*CLOSE_COLUMNS, "bucket").write.mode("overwrite").parquet(staged + "/rows")
            spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
                "overwrite"
            ).parquet(staged + "/_ready")
        rows = spark.read.schema(CLOSE_TABLE_SCHEMA).parquet(staged + "/rows")
        # One bucket needs no directory level of its own.
        layout = ["date"] if self.buckets == 1 else ["date", "bucket"]
        (
            rows.hint("rebalance", *layout)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*layout)
            .parquet(self.table_path)
        )


def start_latest_closes(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        buckets: int = 1):
    """Start the upsert stream; with ``available_now`` it stops once every landed file is processed.

    ``buckets`` splits each day of the table by ticker hash; with many tickers a
    day, more buckets make a late response rewrite less.
    """
    stream = read_responses_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(CloseTableUpsert(table_path, checkpoint + "/staging", buckets))
        .option("checkpointLocation", checkpoint + "/offsets")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_close_table(spark: SparkSession, table_path: str) -> DataFrame:
    df = _try_read(spark, table_path, CLOSE_TABLE_SCHEMA)
    if df is None:
        return spark.createDataFrame([], CLOSE_TABLE_SCHEMA).select(*CLOSE_COLUMNS)
    return df.select(*CLOSE_COLUMNS)


def run_to_completion(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, buckets: int = 1) -> DataFrame:
    """Process every landed response, then return the close table."""
    query = start_latest_closes(spark, source, table_path, checkpoint, max_files_per_trigger, buckets=buckets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_close_table(spark, table_path)
