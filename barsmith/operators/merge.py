"""Latest-wins merges of bars coming from many responses.

'Latest' means greatest requested_at, then greatest response_id. Each merge is
one ``max`` over a struct led by that ordering key: a hash aggregate with
map-side combining, idempotent (merging the same rows twice changes nothing)
and independent of the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import OHLCV

# Columns of a merged bar table, keyed by (ticker, date).
BAR_HISTORY_COLUMNS = ["ticker", "date", *OHLCV, "response_id", "requested_at"]

# The same as stored, by month.
BAR_HISTORY_SCHEMA = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double, "
    "response_id bigint, requested_at timestamp, month int"
)


def latest_bar_per_key(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date): the bar of the latest response that gave one."""
    latest = F.max(F.struct("requested_at", "response_id", *OHLCV)).alias("_b")
    return bars.groupBy("ticker", "date").agg(latest).select(
        "ticker", "date", *(F.col(f"_b.{c}").alias(c) for c in OHLCV), "_b.response_id", "_b.requested_at"
    )


def latest_bar_per_day(bars: DataFrame) -> DataFrame:
    """One row per ticker and calendar day: the day's last bar of the latest response that gave one."""
    latest = F.max(F.struct("requested_at", "response_id", "date", *OHLCV)).alias("_b")
    return bars.groupBy("ticker", F.to_date("date").alias("_day")).agg(latest).select("ticker", "_b.*")


def merge_bar_history(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Upsert decoded bars into a bar history; an older response never replaces a newer bar."""
    return latest_bar_per_key(history.select(*BAR_HISTORY_COLUMNS).unionByName(new_bars.select(*BAR_HISTORY_COLUMNS)))


def latest_response_per_ticker(classified: DataFrame, outcome: str | None = None) -> DataFrame:
    """Per ticker, its latest response (optionally only among those with ``outcome``)."""
    df = classified if outcome is None else classified.filter(F.col("outcome") == outcome)
    return df.groupBy("ticker").agg(F.max(F.struct("requested_at", "response_id", "outcome")).alias("_r")).select(
        "ticker", F.col("_r.response_id").alias("response_id"), F.col("_r.outcome").alias("outcome")
    )


def changed_tickers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tickers with a bar in ``after`` that is new or differs from ``before`` (NULL equals NULL)."""
    cols = ["ticker", "date", *OHLCV]
    return after.select(*cols).exceptAll(before.select(*cols)).select("ticker").distinct()
