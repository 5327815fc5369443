"""Jobs over the per-ticker CSV bar files.

The landed ``eod_lines`` table holds the files as lines; ``read_bar_lines``
gives the same form for a real folder, so these jobs run on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import clean
from barsmith.operators.features import technical_features
from barsmith.schemas import BAR_COLUMNS, BAR_SCHEMA, FEATURE_TABLE_SCHEMA
from barsmith.sinks import files
from barsmith.sources import bar_files
from barsmith.sources.tables import job_dir, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eod_lines")


def _folder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_files.files_in_folder(_lines(spark, data_dir))


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each .csv file's header and its lower-cased column names."""
    return bar_files.normalize_headers(_lines(spark, data_dir).filter("file_path like '%.csv'"))


NORMALIZE_HEADERS_SQL = """
SELECT file_path, line AS header,
       list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: lower(x)) AS columns
FROM eod_lines WHERE line_no = 1 AND file_path LIKE '%.csv'
"""


def parse_bar_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text of each .csv data line parsed into a wall-clock timestamp."""
    return bar_files.parse_bar_timestamps(_lines(spark, data_dir).filter("file_path like '%.csv'"))


PARSE_BAR_TIMESTAMPS_SQL = """
WITH t AS (
  SELECT file_path, line_no, split_part(regexp_replace(line, '\\r$', ''), ',', 1) AS date_text
  FROM eod_lines WHERE line_no > 1 AND file_path LIKE '%.csv')
SELECT file_path, line_no, date_text,
       CASE WHEN regexp_full_match(date_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS date
FROM t
"""


def scan_folder(spark: SparkSession, lines: DataFrame, rejects_path: str) -> DataFrame:
    """Bars of the folder's good files; writes the rejects table to ``rejects_path``.

    The fully parsed lines are kept (persisted) before rejects are looked for,
    so column pruning cannot hide a bad field from the reject check.
    """
    parsed = bar_files.parse_bar_lines(lines).persist()
    rejects = bar_files.rejected_files(parsed, lines)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return bar_files.scan_bars(parsed, spark.read.parquet(rejects_path))


def scan_bars_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-ticker CSV file of the folder as one bar table, malformed files skipped."""
    return scan_folder(spark, _folder_lines(spark, data_dir), job_dir(spark, "eod_rejects", data_dir))


def scan_skip_bad_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's files that cannot be loaded, with their bad-line counts."""
    path = job_dir(spark, "eod_rejects", data_dir)
    scan_folder(spark, _folder_lines(spark, data_dir), path)
    return spark.read.parquet(path)


def combine_ticker_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step: the folder's bars, copies and empty rows dropped, as one CSV."""
    out = job_dir(spark, "combine_ticker_files", data_dir)
    bars = scan_folder(spark, _folder_lines(spark, data_dir), f"{out}/rejects")
    cleaned = clean.drop_empty_rows(clean.drop_duplicate_rows(bars), subset=BAR_COLUMNS)
    if not files.write_combined_csv(cleaned, f"{out}/combined"):
        return spark.createDataFrame([], BAR_SCHEMA)
    return files.read_combined_csv(spark, f"{out}/combined")


def build_feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files' bars to the feature table, stored as Parquet and read back."""
    out = job_dir(spark, "file_feature_store", data_dir)
    bars = scan_folder(spark, _folder_lines(spark, data_dir), f"{out}/rejects")
    features = technical_features(bars)
    files.write_feature_store(features, f"{out}/features")
    stored = files.read_feature_store(spark, f"{out}/features")
    if not stored.columns:
        return spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
    return stored


# The folder scan in SQL over the landed lines: header matching by name, the
# malformed-line rules and whole-file rejects.
_SCAN_SQL_BODY = r"""
WITH l AS (SELECT * FROM eod_lines WHERE regexp_full_match(file_path, 'data/raw/eod/[^/]+\.csv')),
h AS (SELECT file_path, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: lower(x)) AS cols
      FROM l WHERE line_no = 1),
d AS (SELECT l.file_path, l.line_no, string_split(regexp_replace(l.line, '\r$', ''), ',') AS f, h.cols
      FROM l JOIN h USING (file_path) WHERE l.line_no > 1),
t AS (
  SELECT file_path, line_no, len(f) <> len(cols) AS bad_count,
    f[coalesce(list_position(cols, 'date'), 0)] AS date_t, f[coalesce(list_position(cols, 'open'), 0)] AS open_t,
    f[coalesce(list_position(cols, 'high'), 0)] AS high_t, f[coalesce(list_position(cols, 'low'), 0)] AS low_t,
    f[coalesce(list_position(cols, 'close'), 0)] AS close_t, f[coalesce(list_position(cols, 'volume'), 0)] AS volume_t
  FROM d),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(date_t, '%Y-%m-%d %H:%M:%S') END AS date,
    try_cast(nullif(open_t, '') AS DOUBLE) AS open, try_cast(nullif(high_t, '') AS DOUBLE) AS high,
    try_cast(nullif(low_t, '') AS DOUBLE) AS low, try_cast(nullif(close_t, '') AS DOUBLE) AS close,
    try_cast(nullif(volume_t, '') AS DOUBLE) AS volume
  FROM t),
m AS (
  SELECT *, bad_count
    OR (date_t IS NOT NULL AND date IS NULL)
    OR (open_t IS NOT NULL AND open_t <> '' AND open IS NULL)
    OR (high_t IS NOT NULL AND high_t <> '' AND high IS NULL)
    OR (low_t IS NOT NULL AND low_t <> '' AND low IS NULL)
    OR (close_t IS NOT NULL AND close_t <> '' AND close IS NULL)
    OR (volume_t IS NOT NULL AND volume_t <> '' AND volume IS NULL) AS malformed
  FROM v),
bad AS (
  SELECT file_path, line_no FROM m WHERE malformed
  UNION ALL
  SELECT file_path, 1 FROM h WHERE NOT list_has_any(cols, ['date', 'open', 'high', 'low', 'close', 'volume'])),
rejects AS (
  SELECT file_path, regexp_extract(file_path, '([^/]+)\.csv$', 1) AS ticker, count(*) AS bad_lines,
         CAST(min(line_no) AS INTEGER) AS first_bad_line
  FROM bad GROUP BY file_path),
bars AS (
  SELECT date, open, high, low, close, volume, regexp_extract(file_path, '([^/]+)\.csv$', 1) AS ticker
  FROM m WHERE file_path NOT IN (SELECT file_path FROM rejects))
"""

SCAN_BARS_CSV_SQL = _SCAN_SQL_BODY + "SELECT * FROM bars"
SCAN_SKIP_BAD_FILES_SQL = _SCAN_SQL_BODY + "SELECT * FROM rejects"
COMBINE_TICKER_FILES_SQL = _SCAN_SQL_BODY + "SELECT DISTINCT * FROM bars"


def _build_feature_store_sql() -> str:
    from barsmith.plans.features import TECHNICAL_FEATURES_SQL

    return _SCAN_SQL_BODY + ", bar_panel AS (SELECT * FROM bars)" + TECHNICAL_FEATURES_SQL.replace(
        "WITH ranked AS", ", ranked AS", 1
    )


BUILD_FEATURE_STORE_SQL = _build_feature_store_sql()
