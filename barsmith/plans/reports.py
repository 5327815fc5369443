"""Reports over several years of bars: quarantined bars, risk per ticker and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import clean, reports, splits
from barsmith.operators.features import feature_view, technical_features
from barsmith.plans.training import SKIP_DAYS, TRAINING_SQL_BODY, VALID_DAYS
from barsmith.plans.features import FEATURE_SQL_BODY
from barsmith.schemas import FEATURE_COLUMNS
from barsmith.sources.tables import new_work_dir, read_table, store


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_panel")


def quarantine_bad_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suspicious bars with their reasons; sound and suspicious bars are written as one table each."""
    flagged = reports.flag_bars(_bars(spark, data_dir)).selectExpr(
        "*", "if(size(reasons) = 0, 'passed', 'quarantined') AS state"
    )
    path = new_work_dir(spark, "checked_bars")
    flagged.write.partitionBy("state").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).filter("state = 'quarantined'").drop("state")


def ticker_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's deepest fall, volatility and one-day value at risk over its whole history."""
    series = feature_view(_bars(spark, data_dir), ["close_filled", "return_1d"])
    return reports.risk_report(store(series, "daily_returns"))


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution on the validation dates is from that on the training dates."""
    rows = store(clean.drop_incomplete_rows(technical_features(_bars(spark, data_dir))), "complete_rows")
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    split_rows = splits.filter_by_dates(rows, calendar).select("split", *FEATURE_COLUMNS)
    return reports.drift_report(store(split_rows, "split_features"), FEATURE_COLUMNS)


QUARANTINE_BAD_BARS_SQL = """
WITH bars AS (SELECT DISTINCT date, open, high, low, close, volume, ticker FROM training_panel),
keys AS (
  SELECT ticker, date, count(*) AS n, max(close) FILTER (WHERE close > 0) AS top FROM bars GROUP BY ticker, date),
known AS (
  SELECT ticker, date, n, last_value(top IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM keys),
flagged AS (
  SELECT b.*, list_filter([
      CASE WHEN coalesce(open, high, low, close, volume) IS NULL THEN 'no_values' END,
      CASE WHEN coalesce(open, high, low, close, volume) IS NOT NULL
            AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) THEN 'incomplete' END,
      CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
      CASE WHEN high < open OR high < low OR high < close OR low > open OR low > close THEN 'bad_range' END,
      CASE WHEN n > 1 THEN 'conflict' END,
      CASE WHEN close >= 2 * previous OR close <= previous / 2 THEN 'jump' END], lambda x: x IS NOT NULL) AS reasons
  FROM bars b JOIN known k ON b.ticker = k.ticker AND b.date = k.date)
SELECT date, open, high, low, close, volume, ticker, reasons FROM flagged WHERE len(reasons) > 0
"""

TICKER_RISK_REPORT_SQL = FEATURE_SQL_BODY.replace("bar_panel", "training_panel") + """,
peaks AS (
  SELECT *, max(close_filled) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM feat),
falls AS (SELECT *, CASE WHEN peak > 0 THEN 1 - close_filled / peak END AS fall FROM peaks),
deepest AS (SELECT *, max(fall) OVER (PARTITION BY ticker) AS worst FROM falls)
SELECT ticker, count(*) AS bars, max(fall) AS max_drawdown, min(date) FILTER (WHERE fall = worst) AS trough_date,
       stddev_samp(return_1d) AS volatility, quantile_disc(return_1d, 0.05) AS var_95
FROM deepest GROUP BY ticker
"""

_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, s.split, round(c.{f}, 6) AS value FROM complete c JOIN split s USING (date) WHERE s.split <> 'skip'"
    for f in FEATURE_COLUMNS
)

FEATURE_DRIFT_REPORT_SQL = TRAINING_SQL_BODY.replace("bar_panel", "training_panel") + f""",
long AS ({_LONG}),
edges AS (
  SELECT feature, quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM long WHERE split = 'train' GROUP BY feature),
binned AS (
  SELECT feature, split, len(list_filter(edges, lambda e: e < value)) AS bin FROM long JOIN edges USING (feature)),
sizes AS (
  SELECT feature, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'valid') AS n_valid
  FROM binned GROUP BY feature),
shares AS (
  SELECT feature, n_train, n_valid,
         greatest(count(*) FILTER (WHERE split = 'train' AND bin = b.b) / n_train, 0.0001) AS a,
         greatest(count(*) FILTER (WHERE split = 'valid' AND bin = b.b) / n_valid, 0.0001) AS b
  FROM binned JOIN sizes USING (feature), range(10) b(b) GROUP BY feature, n_train, n_valid, b.b)
SELECT feature, n_train, n_valid, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY feature, n_train, n_valid
"""
