"""Keep a bar table, outcome counts and price alerts up to date while quote responses land.

All jobs read a folder of landed response files as a stream. Files may land in
any order and days late: nothing is dropped by age, and a response_id landed twice
is told apart when the results are read. Progress is saved in a checkpoint folder, so a stopped job restarts
where it left off.

Sinks are change logs: each micro-batch writes only the rows it changed into
its own ``batch=<id>`` folder, overwriting that folder if the batch is rerun
after a failure. Readers merge the log with the same idempotent rule the batch
jobs use (latest response wins; each response counts once), so a batch applied
twice changes nothing and late rows count where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.columns import epoch_to_exchange_time
from barsmith.operators.merge import BAR_HISTORY_COLUMNS, latest_bar_per_key
from barsmith.sources import quotes

# Schema of a landed quote response file.
RESPONSE_SCHEMA = (
    "response_id bigint, ticker string, requested_at timestamp, landed_at timestamp, status int, body string"
)

#: A ticker alerts when its close has changed by this much, or fallen further, since the bar before.
ALERT_CHANGE = -0.03


def _landed(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _classified(stream: DataFrame) -> DataFrame:
    return quotes.parse_responses(stream).withColumn("outcome", quotes.outcome_column())


def start_bar_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each landed ok response's bars into the bar table at ``table``.

    Also keeps every response's outcome under ``table/outcomes``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(
            "response_id", "ticker", "requested_at", "outcome",
            quotes.error_class_column(F.col("outcome")).alias("error_class"),
        ).write.mode("overwrite").parquet(f"{table}/outcomes/batch={batch_id}")
        # copies of a response change nothing here
        changed = latest_bar_per_key(batch.select("response_id", "ticker", "requested_at", F.inline("bars")))
        changed.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
        batch.unpersist()

    # decoded, since both outputs read the batch: what is kept of it has neither bodies nor parsed JSON
    decoded = quotes.decode_responses(_landed(spark, source, files_per_batch))
    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bar_table(spark: SparkSession, table: str) -> DataFrame:
    """The current bar table: one row per (ticker, date), the latest response's bar."""
    changes = spark.read.parquet(f"{table}/changes").drop("batch")
    return latest_bar_per_key(changes).select(*BAR_HISTORY_COLUMNS)


def start_outcome_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly (UTC, by requested_at) counts of response outcomes, kept as responses land.

    The stream keeps each response's hour and outcome; they are counted on reading, so
    a response landing days late still counts in its own hour.
    """
    counts = _classified(_landed(spark, source, files_per_batch)).select(
        "response_id", F.window("requested_at", "1 hour").start.alias("window_start"), "outcome"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    writer = counts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outcome_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts; copies of a response, which share its outcome, count once."""
    landed = spark.read.parquet(f"{table}/changes").select("response_id", "window_start", "outcome").distinct()
    return landed.groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("responses"))


def start_price_alerts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Log each response that shows its ticker 3% or more below the bar before, on the exchange's day of the request."""
    changes = quotes.newest_change(quotes.decode_responses(_landed(spark, source, files_per_batch)))
    day = F.to_date(epoch_to_exchange_time(F.unix_seconds("requested_at")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = (F.round("change", 6) <= ALERT_CHANGE) & (F.to_date("date") == F.col("day"))
        batch.filter(alerts).drop("date").write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    writer = changes.withColumn("day", day).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_price_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per ticker and day: its earliest alert, and the deepest fall of any. Copies and late rows change nothing."""
    earliest = F.min(F.struct("requested_at", "response_id", "change")).alias("_a")
    alerts = spark.read.parquet(f"{table}/changes").groupBy("ticker", "day").agg(earliest, F.min("change").alias("worst_change"))
    return alerts.select(
        "ticker", "day", F.col("_a.requested_at").alias("alert_at"), "_a.response_id", "_a.change", "worst_change"
    )
