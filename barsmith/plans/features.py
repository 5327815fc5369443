"""Feature jobs over the landed bar panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div
from barsmith.operators.clean import one_bar_per_key
from barsmith.operators.features import feature_view, technical_features
from barsmith.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_panel")


def technical_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen features and the label for every bar of every ticker."""
    return technical_features(_bars(spark, data_dir))


def forward_fill_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last known close carried over bars with a missing close."""
    return feature_view(_bars(spark, data_dir), ["close", "close_filled"])


def lagged_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-, 5- and 21-bar simple returns of the forward-filled close."""
    return feature_view(_bars(spark, data_dir), ["return_1d", "return_5d", "return_21d"])


def rolling_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of 1-bar returns over 5 and 21 bars."""
    return feature_view(_bars(spark, data_dir), ["volatility_5d", "volatility_21d"])


def moving_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-, 21- and 50-bar simple moving averages of the raw close."""
    return feature_view(_bars(spark, data_dir), ["sma_5", "sma_21", "sma_50"])


def sma_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close's relative distance from its 5- and 21-bar averages."""
    return feature_view(_bars(spark, data_dir), ["distance_sma5", "distance_sma21"])


def gain_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's change in raw close split into a non-negative gain and loss."""
    return feature_view(_bars(spark, data_dir), ["gain", "loss"])


def rsi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar relative strength index from simple means of gains and losses."""
    return feature_view(_bars(spark, data_dir), ["rsi"])


def volume_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-bar simple moving average of volume."""
    return feature_view(_bars(spark, data_dir), ["volume_sma_21"])


def volume_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume over its 21-bar average, the current bar included."""
    return feature_view(_bars(spark, data_dir), ["volume_ratio"])


def high_low_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's high-low range as a share of its close."""
    bars = one_bar_per_key(_bars(spark, data_dir))
    return bars.select("ticker", "date", safe_div(F.col("high") - F.col("low"), F.col("close")).alias("hl_ratio"))


def forward_return_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label: the forward-filled close's return over the next 5 bars."""
    return feature_view(_bars(spark, data_dir), ["target"])


# The same features in SQL over the bar panel, for checking the Spark plan.
# sel picks one bar per key; c is the forward-filled close.
FEATURE_SQL_BODY = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM bar_panel),
sel AS (
  SELECT date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, ticker
  FROM ranked WHERE rn = 1),
filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM sel),
l1 AS (
  SELECT *,
    close_filled / nullif(lag(close_filled, 1) OVER w, 0) - 1 AS return_1d,
    close_filled / nullif(lag(close_filled, 5) OVER w, 0) - 1 AS return_5d,
    close_filled / nullif(lag(close_filled, 21) OVER w, 0) - 1 AS return_21d,
    CASE WHEN count(close) OVER (w ROWS 4 PRECEDING) = 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS sma_5,
    CASE WHEN count(close) OVER (w ROWS 20 PRECEDING) = 21 THEN avg(close) OVER (w ROWS 20 PRECEDING) END AS sma_21,
    CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) = 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
    coalesce(greatest(close - lag(close, 1) OVER w, 0), 0) AS gain,
    coalesce(greatest(lag(close, 1) OVER w - close, 0), 0) AS loss,
    CASE WHEN count(volume) OVER (w ROWS 20 PRECEDING) = 21 THEN avg(volume) OVER (w ROWS 20 PRECEDING) END AS volume_sma_21,
    (high - low) / nullif(close, 0) AS hl_ratio,
    lead(close_filled, 5) OVER w / nullif(close_filled, 0) - 1 AS target
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)),
l2 AS (
  SELECT *,
    CASE WHEN count(return_1d) OVER (w ROWS 4 PRECEDING) = 5 THEN stddev_samp(return_1d) OVER (w ROWS 4 PRECEDING) END AS volatility_5d,
    CASE WHEN count(return_1d) OVER (w ROWS 20 PRECEDING) = 21 THEN stddev_samp(return_1d) OVER (w ROWS 20 PRECEDING) END AS volatility_21d,
    (close - sma_5) / nullif(sma_5, 0) AS distance_sma5,
    (close - sma_21) / nullif(sma_21, 0) AS distance_sma21,
    CASE WHEN count(gain) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(gain) OVER (w ROWS 13 PRECEDING) END AS g14,
    CASE WHEN count(loss) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(loss) OVER (w ROWS 13 PRECEDING) END AS l14,
    volume / nullif(volume_sma_21, 0) AS volume_ratio
  FROM l1 WINDOW w AS (PARTITION BY ticker ORDER BY date)),
feat AS (
  SELECT *, 100.0 * g14 / nullif(g14 + l14, 0) AS rsi FROM l2)
"""

TECHNICAL_FEATURES_SQL = FEATURE_SQL_BODY + """
SELECT date, open, high, low, close, volume, ticker, return_1d, return_5d, return_21d,
       volatility_5d, volatility_21d, sma_5, sma_21, sma_50, distance_sma5, distance_sma21,
       rsi, volume_sma_21, volume_ratio, hl_ratio, target
FROM feat
"""


def feature_view_sql(columns: list[str]) -> str:
    """SQL for ``ticker``, ``date`` and the named columns of the feature table."""
    return FEATURE_SQL_BODY + f"SELECT ticker, date, {', '.join(columns)} FROM feat"


FORWARD_FILL_CLOSE_SQL = feature_view_sql(["close", "close_filled"])
LAGGED_RETURNS_SQL = feature_view_sql(["return_1d", "return_5d", "return_21d"])
ROLLING_VOLATILITY_SQL = feature_view_sql(["volatility_5d", "volatility_21d"])
MOVING_AVERAGES_SQL = feature_view_sql(["sma_5", "sma_21", "sma_50"])
SMA_DISTANCE_SQL = feature_view_sql(["distance_sma5", "distance_sma21"])
GAIN_LOSS_SQL = feature_view_sql(["gain", "loss"])
RSI_SQL = feature_view_sql(["rsi"])
VOLUME_AVERAGE_SQL = feature_view_sql(["volume_sma_21"])
VOLUME_RATIO_SQL = feature_view_sql(["volume_ratio"])
HIGH_LOW_RATIO_SQL = feature_view_sql(["hl_ratio"])
FORWARD_RETURN_TARGET_SQL = feature_view_sql(["target"])
