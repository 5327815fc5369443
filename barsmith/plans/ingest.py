"""Ingest jobs over landed quote responses and the tracked-ticker list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import utc_day
from barsmith.operators import clean, merge
from barsmith.schemas import BAR_COLUMNS, BAR_SCHEMA, OHLCV
from barsmith.sinks import files
from barsmith.sources import quotes
from barsmith.sources.tables import job_dir, new_work_dir, read_table, store


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tracked ticker string once; case and white space count."""
    return read_table(spark, data_dir, "tickers").select("ticker").distinct()


def classify_quote_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct response with its outcome and error class."""
    return quotes.classify_responses(_responses(spark, data_dir))


def decode_quote_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar rows of every usable response, first result only."""
    return quotes.decode_payloads(_responses(spark, data_dir))


def project_ohlcv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the five bar values each response's bars carry."""
    return quotes.ohlcv_keys_present(_responses(spark, data_dir))


def epoch_to_exchange_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bar epochs and their São Paulo wall-clock time."""
    return quotes.bar_epochs(_responses(spark, data_dir))


def filter_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses for tracked tickers only (exact string match)."""
    narrow = _responses(spark, data_dir).select("response_id", "ticker", "requested_at", "status")
    kept = narrow.join(_universe(spark, data_dir), "ticker", "left_semi")
    return kept.dropDuplicates(["response_id"]).select("response_id", "ticker", "requested_at", "status")


FILTER_UNIVERSE_SQL = """
SELECT DISTINCT response_id, ticker, requested_at, status FROM quote_responses
WHERE ticker IN (SELECT ticker FROM tickers)
"""


def missing_tickers(universe: DataFrame, classified: DataFrame) -> DataFrame:
    """Tracked tickers without an ok response: their response count and latest outcome."""
    per = classified.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.struct("requested_at", "response_id", "outcome")).alias("_r"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("_ok"),
    )
    joined = universe.join(per, "ticker", "left")
    return joined.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "ticker",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        F.col("_r.outcome").alias("last_outcome"),
    )


def missing_universe_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked tickers that gave no usable data, with what their requests returned."""
    classified = quotes.classify_responses(_responses(spark, data_dir))
    return missing_tickers(_universe(spark, data_dir), classified)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Responses and distinct tickers per UTC request day and outcome."""
    return classified.groupBy(utc_day(F.col("requested_at")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("ticker").alias("tickers")
    )


def response_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest health: responses per request day and outcome."""
    return outcome_counts(quotes.classify_responses(_responses(spark, data_dir)))


def conflicting_quote_bars(decoded: DataFrame) -> DataFrame:
    """(ticker, date) keys whose bars differ between responses (NULL equals NULL)."""
    per_key = decoded.groupBy("ticker", "date").agg(
        F.count_distinct(F.struct(*OHLCV)).alias("versions"),
        F.count_distinct("response_id").alias("responses"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    return per_key.filter(F.col("versions") >= 2)


def conflicting_quote_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that differ between responses for one ticker and date, such as vendor revisions."""
    return conflicting_quote_bars(quotes.decode_payloads(_responses(spark, data_dir), dedupe=False))


def approx_panel_summary(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bar count and HyperLogLog++ estimates of distinct tickers, dates and keys.

    One pass with fixed-size sketches merged across partitions, so the cost does
    not grow with the number of distinct values; ``rsd`` 0.01 keeps estimates
    well inside 5%.
    """
    return decoded.agg(
        F.count(F.lit(1)).alias("bars"),
        F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers_est"),
        F.approx_count_distinct("date", rsd).cast("double").alias("dates_est"),
        F.approx_count_distinct(F.struct("ticker", "date"), rsd).cast("double").alias("keys_est"),
    )


def approx_panel_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimates of how many tickers, dates and keys the landed responses cover."""
    return approx_panel_summary(quotes.decode_payloads(_responses(spark, data_dir)))


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed panel stacked with the decoded response bars, columns matched by name."""
    panel = read_table(spark, data_dir, "bar_panel")
    decoded = quotes.decode_payloads(_responses(spark, data_dir)).select(
        *BAR_COLUMNS, "response_id", "requested_at"
    )
    return clean.union_by_name([panel, decoded]).select(*BAR_COLUMNS, "response_id", "requested_at")


def latest_ok_bars(decoded: DataFrame) -> DataFrame:
    """Bars of each ticker's latest ok response, from stored ``quotes.decode_responses``."""
    latest = merge.latest_response_per_ticker(decoded, "ok").select("response_id")
    names = ["response_id", "ticker", "requested_at"]
    bars = decoded.join(latest, "response_id", "left_semi").select(*names, F.posexplode("bars").alias("_pos", "_bar"))
    # a response can have landed twice
    return bars.dropDuplicates(["response_id", "_pos"]).select(*names, "_bar.*")


def write_bars_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest fetched bars written to its own folder, then read back."""
    decoded = store(quotes.decode_responses(_responses(spark, data_dir)), "decoded_responses")
    path = job_dir(spark, "bars_by_ticker", data_dir)
    files.write_bars_by_ticker(latest_ok_bars(decoded), path)
    return files.read_bars_by_ticker(spark, path)


def land_ticker_files(universe: DataFrame, responses: DataFrame, path: str) -> DataFrame:
    """Write each tracked ticker's latest ok bars to its folder and report per ticker.

    A ticker whose latest fetch failed keeps the folder of its latest ok response.
    """
    tracked = store(quotes.decode_responses(responses.join(universe, "ticker", "left_semi")), "decoded_responses")
    bars = store(latest_ok_bars(tracked), "latest_bars")
    files.write_bars_by_ticker(bars, path)
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    last = merge.latest_response_per_ticker(tracked).select("ticker", F.col("outcome").alias("last_outcome"))
    last_ok = merge.latest_response_per_ticker(tracked, "ok").select(
        "ticker", F.col("response_id").alias("file_response_id")
    )
    report = (
        universe.join(last, "ticker", "left")
        .join(last_ok, "ticker", "left")
        .join(counts, "ticker", "left")
        .select("ticker", "last_outcome", "file_response_id", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"))
    )
    return report


def land_ticker_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch step: per tracked ticker, its latest good bars written to its own files."""
    path = job_dir(spark, "bars_by_ticker_tracked", data_dir)
    report = land_ticker_files(_universe(spark, data_dir), _responses(spark, data_dir), path)
    out = job_dir(spark, "land_report", data_dir)
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_and_clean(spark: SparkSession, responses: DataFrame, universe: DataFrame, out_dir: str) -> DataFrame:
    """Responses of tracked tickers become per-ticker bar files and one cleaned panel.

    Writes, under ``out_dir``: ``outcomes`` (every response's outcome),
    ``missing`` (tracked tickers without an ok response), ``by_ticker`` (one
    folder per ticker, replacing only refreshed tickers) and ``combined`` (the
    cleaned panel as CSV). Each write overwrites its own output, so rerunning
    after a stop gives the same files. Returns the combined panel read back.
    """
    tracked = responses.join(universe, "ticker", "left_semi")
    decoded = store(quotes.decode_responses(tracked), "decoded_responses")
    classified = decoded.select(
        "response_id", "ticker", "requested_at", "outcome",
        quotes.error_class_column(F.col("outcome")).alias("error_class"),
    ).dropDuplicates(["response_id"])
    classified.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    missing_tickers(universe, classified).write.mode("overwrite").parquet(f"{out_dir}/missing")
    files.write_bars_by_ticker(latest_ok_bars(decoded), f"{out_dir}/by_ticker")
    panel = files.read_bars_by_ticker(spark, f"{out_dir}/by_ticker")
    cleaned = clean.drop_empty_rows(clean.drop_duplicate_rows(panel), subset=BAR_COLUMNS)
    if not files.write_combined_csv(cleaned, f"{out_dir}/combined"):
        return spark.createDataFrame([], BAR_SCHEMA)
    return files.read_combined_csv(spark, f"{out_dir}/combined")


def ingest_and_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job over the landed responses and tracked tickers."""
    return ingest_and_clean(
        spark, _responses(spark, data_dir), _universe(spark, data_dir), job_dir(spark, "ingest", data_dir)
    )


def _month() -> Column:
    return (F.year("date") * 100 + F.month("date")).alias("month")


def _write_history(bars: DataFrame, history_dir: str, mode: str) -> None:
    by_month = bars.hint("rebalance", F.col("month")).write.partitionBy("month")
    by_month.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(history_dir)


def start_history(bars: DataFrame, history_dir: str) -> None:
    """Write a new bar history, partitioned by month, from decoded bars."""
    _write_history(merge.latest_bar_per_key(bars).select("*", _month()), history_dir, "errorifexists")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The bar history: one bar per ticker and date, and the ``month`` it is stored under."""
    return spark.read.schema(merge.BAR_HISTORY_SCHEMA).parquet(history_dir)


def merge_into_history(spark: SparkSession, bars: DataFrame, history_dir: str) -> DataFrame:
    """Merge newly decoded bars into the history; returns the tickers whose bars changed.

    Only months that the new bars touch are read and rewritten. They are staged first,
    so the history is never read and overwritten by one job, and merging the same bars
    again changes nothing.
    """
    landed = store(merge.latest_bar_per_key(bars).select("*", _month()), "landed_bars")
    # as many months as the history is long
    months = [r.month for r in landed.select("month").distinct().collect()]
    current = read_history(spark, history_dir).filter(F.col("month").isin(months))
    merged = store(merge.merge_bar_history(current, landed).select("*", _month()), "merged_months")
    changed = store(merge.changed_tickers(current, merged), "changed_tickers")
    _write_history(merged, history_dir, "overwrite")
    return changed


def landing_midpoint(responses: DataFrame):
    """The median landing time, found with one approximate-percentile pass."""
    row = responses.select(
        F.percentile_approx(F.unix_micros("landed_at"), 0.5).alias("m")
    ).collect()[0]
    return F.timestamp_micros(F.lit(row["m"] if row["m"] is not None else 0))


def merge_bar_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch upsert of newly landed responses into the bar history, latest response wins."""
    responses, history_dir = _responses(spark, data_dir), new_work_dir(spark, "bar_history")
    cutoff = landing_midpoint(responses)
    start_history(quotes.decode_payloads(responses.filter(F.col("landed_at") < cutoff), dedupe=False), history_dir)
    # responses without a landing time count as new
    later = responses.filter(F.coalesce(F.col("landed_at") >= cutoff, F.lit(True)))
    merge_into_history(spark, quotes.decode_payloads(later, dedupe=False), history_dir)
    return read_history(spark, history_dir).drop("month")


# Outcome of every distinct response, in SQL over the landed table: the same
# first-match rules, read with the JSON functions of the SQL engine.
RESPONSE_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT response_id, ticker, requested_at, status, body FROM quote_responses),
p AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM r),
q AS (
  SELECT *,
    CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_array_length(j, '$.results') ELSE 0 END AS n_results,
    CASE WHEN json_type(j, '$.results[0].historicalDataPrice') = 'ARRAY'
         THEN json_array_length(j, '$.results[0].historicalDataPrice') ELSE 0 END AS n_bars,
    CASE WHEN json_type(j, '$.results[0].historicalDataPrice') = 'ARRAY'
         THEN CAST(json_extract(j, '$.results[0].historicalDataPrice') AS JSON[]) END AS bars
  FROM p),
o AS (
  SELECT response_id, ticker, requested_at, body,
    CASE WHEN status IS NULL THEN 'transport_error'
         WHEN status = 401 THEN 'auth_error'
         WHEN status = 429 THEN 'rate_limited'
         WHEN status >= 400 THEN 'http_error'
         WHEN j IS NULL THEN 'bad_json'
         WHEN n_results = 0 THEN 'no_results'
         WHEN n_bars = 0 THEN 'no_history'
         WHEN list_bool_and(list_transform(bars, lambda b: json_type(b) = 'OBJECT' AND len(json_keys(b)) = 0))
              THEN 'empty_frame'
         WHEN NOT coalesce(list_bool_or(list_transform(bars, lambda b: json_type(b) = 'OBJECT'
              AND len(list_intersect(json_keys(b), ['open', 'high', 'low', 'close', 'volume'])) > 0)), false)
              THEN 'no_ohlcv'
         WHEN list_bool_or(list_transform(bars, lambda b: json_type(b) IS DISTINCT FROM 'OBJECT'
              OR json_type(b, '$.date') IS NULL
              OR json_type(b, '$.date') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR try_cast(json_extract_string(b, '$.date') AS DOUBLE)
                 <> floor(try_cast(json_extract_string(b, '$.date') AS DOUBLE))))
              THEN 'bad_data'
         ELSE 'ok' END AS outcome
  FROM q)
"""

CLASSIFY_QUOTE_RESPONSES_SQL = RESPONSE_OUTCOMES_SQL + """
SELECT response_id, ticker, requested_at, outcome,
  CASE WHEN outcome = 'auth_error' THEN 'auth'
       WHEN outcome IN ('transport_error', 'rate_limited', 'http_error', 'bad_json') THEN 'general'
       WHEN outcome = 'ok' THEN NULL ELSE 'data' END AS error_class
FROM o
"""

# Bars of ok responses; São Paulo wall clock from Unix seconds.
DECODED_BARS_SQL = RESPONSE_OUTCOMES_SQL + """,
b AS (
  SELECT response_id, ticker, requested_at,
         unnest(CAST(json_extract(body, '$.results[0].historicalDataPrice') AS JSON[])) AS bar
  FROM o WHERE outcome = 'ok'),
d AS (
  SELECT response_id, ticker, requested_at,
    CAST(timezone('America/Sao_Paulo', to_timestamp(CAST(json_extract_string(bar, '$.date') AS BIGINT))) AS TIMESTAMP) AS date,
    try_cast(json_extract_string(bar, '$.open') AS DOUBLE) AS open,
    try_cast(json_extract_string(bar, '$.high') AS DOUBLE) AS high,
    try_cast(json_extract_string(bar, '$.low') AS DOUBLE) AS low,
    try_cast(json_extract_string(bar, '$.close') AS DOUBLE) AS close,
    try_cast(json_extract_string(bar, '$.volume') AS DOUBLE) AS volume
  FROM b)
"""

DECODE_QUOTE_PAYLOADS_SQL = DECODED_BARS_SQL + "SELECT * FROM d"

RESPONSE_OUTCOME_COUNTS_SQL = RESPONSE_OUTCOMES_SQL + """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, outcome,
       count(*) AS responses, count(DISTINCT ticker) AS tickers
FROM o GROUP BY 1, 2
"""

MISSING_UNIVERSE_TICKERS_SQL = RESPONSE_OUTCOMES_SQL + """,
u AS (SELECT DISTINCT ticker FROM tickers),
per AS (
  SELECT ticker, count(*) AS responses, bool_or(outcome = 'ok') AS any_ok,
         arg_max(outcome, (requested_at, response_id)) AS last_outcome
  FROM o GROUP BY ticker)
SELECT u.ticker, coalesce(per.responses, 0) AS responses, per.last_outcome
FROM u LEFT JOIN per USING (ticker)
WHERE NOT coalesce(per.any_ok, false)
"""

CONFLICTING_QUOTE_BARS_SQL = DECODED_BARS_SQL + """,
v AS (SELECT ticker, date, count(*) AS versions
      FROM (SELECT DISTINCT ticker, date, open, high, low, close, volume FROM d) GROUP BY ticker, date),
k AS (SELECT ticker, date, count(DISTINCT response_id) AS responses, min(volume) AS min_volume,
             max(volume) AS max_volume FROM d GROUP BY ticker, date)
SELECT v.ticker, v.date, v.versions, k.responses, k.min_volume, k.max_volume
FROM v JOIN k USING (ticker, date) WHERE v.versions >= 2
"""

PRICE_ALERTS_SQL = DECODED_BARS_SQL + """,
priced AS (
  SELECT response_id, ticker, requested_at, date, max(close) AS close FROM d WHERE close > 0
  GROUP BY response_id, ticker, requested_at, date),
changes AS (
  SELECT *, close / lag(close) OVER w - 1 AS change, lead(date) OVER w IS NULL AS newest,
         CAST(timezone('America/Sao_Paulo', CAST(requested_at AS TIMESTAMPTZ)) AS DATE) AS day
  FROM priced WINDOW w AS (PARTITION BY response_id ORDER BY date)),
alerts AS (SELECT * FROM changes WHERE newest AND round(change, 6) <= -0.03 AND CAST(date AS DATE) = day)
SELECT ticker, day, min(requested_at) AS alert_at, arg_min(response_id, (requested_at, response_id)) AS response_id,
       arg_min(change, (requested_at, response_id)) AS change, min(change) AS worst_change
FROM alerts GROUP BY ticker, day
"""

MERGE_BAR_HISTORY_SQL = DECODED_BARS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                         ORDER BY requested_at DESC, response_id DESC) AS rn FROM d)
SELECT ticker, date, open, high, low, close, volume, response_id, requested_at FROM ranked WHERE rn = 1
"""

# Latest ok response per ticker and its bars, as the per-ticker files hold them.
_LATEST_OK_SQL = """,
latest AS (SELECT ticker, arg_max(response_id, (requested_at, response_id)) AS rid
           FROM o WHERE outcome = 'ok' GROUP BY ticker),
files AS (SELECT d.date, d.open, d.high, d.low, d.close, d.volume, d.ticker
          FROM d JOIN latest ON d.response_id = latest.rid)
"""

WRITE_BARS_BY_TICKER_SQL = DECODED_BARS_SQL + _LATEST_OK_SQL + "SELECT * FROM files"

INGEST_AND_CLEAN_SQL = (
    DECODED_BARS_SQL
    + _LATEST_OK_SQL
    + """
SELECT DISTINCT * FROM files WHERE ticker IN (SELECT ticker FROM tickers)
  AND NOT (date IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL
           AND volume IS NULL AND ticker IS NULL)
"""
)

LAND_TICKER_FILES_SQL = (
    DECODED_BARS_SQL
    + _LATEST_OK_SQL
    + """,
u AS (SELECT DISTINCT ticker FROM tickers),
last AS (SELECT ticker, arg_max(outcome, (requested_at, response_id)) AS last_outcome FROM o GROUP BY ticker),
n AS (SELECT ticker, count(*) AS bars FROM files GROUP BY ticker)
SELECT u.ticker, last.last_outcome, latest.rid AS file_response_id, coalesce(n.bars, 0) AS bars
FROM u LEFT JOIN last USING (ticker) LEFT JOIN latest USING (ticker) LEFT JOIN n USING (ticker)
"""
)

PROJECT_OHLCV_SQL = RESPONSE_OUTCOMES_SQL.replace("),\no AS (", "),\nunused AS (", 1) + """
SELECT response_id, ticker,
  list_filter(['open', 'high', 'low', 'close', 'volume'], lambda k: list_bool_or(list_transform(bars,
      lambda b: json_type(b) = 'OBJECT' AND list_contains(json_keys(b), k)))) AS kept,
  len(list_filter(['open', 'high', 'low', 'close', 'volume'], lambda k: list_bool_or(list_transform(bars,
      lambda b: json_type(b) = 'OBJECT' AND list_contains(json_keys(b), k))))) > 0 AS has_ohlcv
FROM q WHERE j IS NOT NULL AND n_bars > 0
"""

EPOCH_TO_EXCHANGE_TIME_SQL = """
WITH b AS (
  SELECT unnest(CAST(json_extract(body, '$.results[0].historicalDataPrice') AS JSON[])) AS bar
  FROM quote_responses
  WHERE body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.results[0].historicalDataPrice') = 'ARRAY'),
e AS (
  SELECT DISTINCT CAST(json_extract_string(bar, '$.date') AS BIGINT) AS epoch_seconds FROM b
  WHERE json_type(bar) = 'OBJECT' AND json_type(bar, '$.date') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND try_cast(json_extract_string(bar, '$.date') AS DOUBLE) = floor(try_cast(json_extract_string(bar, '$.date') AS DOUBLE)))
SELECT epoch_seconds,
       CAST(timezone('America/Sao_Paulo', to_timestamp(epoch_seconds)) AS TIMESTAMP) AS local_time
FROM e
"""

STREAM_OUTCOME_COUNTS_SQL = RESPONSE_OUTCOMES_SQL + """
SELECT date_trunc('hour', requested_at) AS window_start, outcome, count(*) AS responses
FROM o GROUP BY 1, 2
"""

UNION_BY_NAME_SQL = DECODED_BARS_SQL + """
SELECT date, open, high, low, close, volume, ticker, CAST(NULL AS BIGINT) AS response_id,
       CAST(NULL AS TIMESTAMPTZ) AS requested_at
FROM bar_panel
UNION ALL
SELECT date, open, high, low, close, volume, ticker, response_id, requested_at FROM d
"""
