"""Jobs that clean and profile the landed bar panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import clean, narrow, profile
from barsmith.operators.features import technical_features
from barsmith.plans.features import TECHNICAL_FEATURES_SQL
from barsmith.schemas import FEATURE_TABLE_COLUMNS, NON_FEATURE_COLUMNS, OHLCV
from barsmith.sinks import files
from barsmith.sources.tables import job_dir, read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_panel")


def drop_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar rows equal in every column kept once."""
    return clean.drop_duplicate_rows(_bars(spark, data_dir))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT date, open, high, low, close, volume, ticker FROM bar_panel"


def drop_empty_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with at least one of the five values."""
    return clean.drop_empty_rows(_bars(spark, data_dir))


DROP_EMPTY_ROWS_SQL = """
SELECT date, open, high, low, close, volume, ticker FROM bar_panel
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with no NULL anywhere, as training needs them."""
    return clean.drop_incomplete_rows(technical_features(_bars(spark, data_dir)))


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows of the feature table."""
    return training_rows(spark, data_dir)


DROP_INCOMPLETE_ROWS_SQL = TECHNICAL_FEATURES_SQL.replace(
    "FROM feat", "FROM feat WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_TABLE_COLUMNS)
)


def sort_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel ordered by ticker, then date."""
    return clean.sort_panel(_bars(spark, data_dir))


SORT_PANEL_SQL = """
SELECT date, open, high, low, close, volume, ticker FROM bar_panel
ORDER BY ticker ASC NULLS LAST, date ASC NULLS LAST
"""


def bars_per_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per ticker."""
    return profile.bars_per_ticker(_bars(spark, data_dir))


BARS_PER_TICKER_SQL = "SELECT ticker, count(*) AS bars FROM bar_panel GROUP BY ticker"


def panel_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tickers, bar times and columns of the panel."""
    return profile.panel_summary(_bars(spark, data_dir))


PANEL_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS dates,
       CAST(7 AS INTEGER) AS columns
FROM bar_panel
"""


def column_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the five bar values."""
    return profile.column_ranges(_bars(spark, data_dir), OHLCV)


COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min_value, max({c}) AS max_value FROM bar_panel" for c in OHLCV
)


def trading_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bar times, numbered from 0."""
    return profile.trading_calendar(_bars(spark, data_dir))


TRADING_CALENDAR_SQL = """
SELECT date, row_number() OVER (ORDER BY date) - 1 AS date_idx
FROM (SELECT DISTINCT date FROM bar_panel)
"""


def ticker_date_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's span, bar days and market days missed."""
    return profile.ticker_date_coverage(_bars(spark, data_dir))


TICKER_DATE_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS day FROM bar_panel),
m AS (SELECT DISTINCT day FROM d),
t AS (SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS bar_days FROM d GROUP BY ticker)
SELECT t.ticker, t.first_day, t.last_day, t.bar_days,
       (SELECT count(*) FROM m WHERE m.day BETWEEN t.first_day AND t.last_day) - t.bar_days AS missing_days
FROM t
"""


def conflicting_bar_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding two or more different bars."""
    return profile.conflicting_bar_keys(_bars(spark, data_dir))


CONFLICTING_BAR_KEYS_SQL = """
SELECT ticker, date, count(*) AS versions, min(close) AS min_close, max(close) AS max_close
FROM (SELECT DISTINCT * FROM bar_panel)
GROUP BY ticker, date HAVING count(*) >= 2
"""


def select_feature_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature columns, in table order, from the feature table's schema."""
    table = technical_features(_bars(spark, data_dir), materialize=False)
    names = profile.feature_columns_of(table.columns, NON_FEATURE_COLUMNS)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def narrow_numeric_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow types for the training table's numeric columns; writes the cast table."""
    rows = training_rows(spark, data_dir).persist()
    plan = narrow.narrowing_plan(rows)
    plan_rows = plan.collect()
    narrow.apply_narrowing(rows, plan_rows).write.mode("overwrite").parquet(
        job_dir(spark, "narrowed_training_table", data_dir)
    )
    rows.unpersist()
    return plan


def write_combined_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel without copies or empty rows, written as CSV and read back."""
    panel = clean.drop_empty_rows(clean.drop_duplicate_rows(_bars(spark, data_dir)), subset=[
        "date", *OHLCV, "ticker"])
    path = job_dir(spark, "combined_csv", data_dir)
    if not files.write_combined_csv(panel, path):
        return spark.createDataFrame([], files.BAR_SCHEMA)
    return files.read_combined_csv(spark, path)


WRITE_COMBINED_CSV_SQL = DROP_DUPLICATE_ROWS_SQL


def feature_store_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as Parquet and read back."""
    path = job_dir(spark, "feature_store", data_dir)
    files.write_feature_store(technical_features(_bars(spark, data_dir)), path)
    return files.read_feature_store(spark, path)


FEATURE_STORE_ROUNDTRIP_SQL = TECHNICAL_FEATURES_SQL
