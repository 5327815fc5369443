"""Incremental feature refresh after a bar-history merge.

The feature store is partitioned by a hash bucket of the ticker. After a merge
only tickers with a new or changed bar are recomputed; the buckets holding
them are rewritten with dynamic partition overwrite, and every other bucket's
files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.features import technical_features
from barsmith.plans.ingest import landing_midpoint, merge_into_history, read_history, start_history
from barsmith.schemas import FEATURE_TABLE_COLUMNS
from barsmith.sources import quotes
from barsmith.sources.tables import new_work_dir, read_table, store

N_BUCKETS = 64


def _bucket(col: str = "ticker"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(N_BUCKETS)).cast("int")


def _features(history: DataFrame) -> DataFrame:
    bars = history.select("date", "open", "high", "low", "close", "volume", "ticker")
    return technical_features(bars, select_one_per_key=False)


def _by_bucket(rows: DataFrame) -> DataFrame:
    """The rows of a bucket together, so that it has few files and not one of every task; large buckets are split."""
    return rows.hint("rebalance", "ticker_bucket")


def build_store(history: DataFrame, path: str) -> None:
    """Write the whole feature store from a bar history (one bar per key)."""
    _by_bucket(_features(history).withColumn("ticker_bucket", _bucket())).write.mode("overwrite").partitionBy(
        "ticker_bucket"
    ).parquet(path)


def refresh_store(spark: SparkSession, changed: DataFrame, history: DataFrame, path: str) -> int:
    """Recompute the features of the ``changed`` tickers from the merged history.

    Returns the number of changed tickers. The rewritten buckets are staged first, so
    the store is never read and overwritten by one job.
    """
    changed = store(changed.select(F.col("ticker").alias("_changed"), _bucket().alias("_bucket")), "changed_tickers")
    n = changed.count()
    if n == 0:
        return 0
    # at most N_BUCKETS values
    touched = [r[0] for r in changed.select("_bucket").distinct().collect()]
    is_changed = F.col("ticker").eqNullSafe(F.col("_changed"))
    current = spark.read.parquet(path).filter(F.col("ticker_bucket").isin(touched))
    kept = current.join(changed, is_changed, "left_anti").select(*FEATURE_TABLE_COLUMNS, "ticker_bucket")
    fresh = _features(history.join(changed, is_changed, "left_semi")).withColumn("ticker_bucket", _bucket())
    rewritten = store(kept.unionByName(fresh), "refreshed_features")
    _by_bucket(rewritten).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ticker_bucket").parquet(path)
    return n


def incremental_feature_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from the history before a landing cutoff, merge the rest, refresh changed tickers."""
    responses = read_table(spark, data_dir, "quote_responses")
    out = new_work_dir(spark, "incremental_refresh")
    cutoff = landing_midpoint(responses)
    first = responses.filter(F.col("landed_at") < cutoff)
    later = responses.filter(F.coalesce(F.col("landed_at") >= cutoff, F.lit(True)))
    start_history(quotes.decode_payloads(first, dedupe=False), f"{out}/history")
    build_store(read_history(spark, f"{out}/history"), f"{out}/store")
    changed = merge_into_history(spark, quotes.decode_payloads(later, dedupe=False), f"{out}/history")
    refresh_store(spark, changed, read_history(spark, f"{out}/history"), f"{out}/store")
    return spark.read.parquet(f"{out}/store").select(*FEATURE_TABLE_COLUMNS)
