"""Technical features and the forward-return label, per ticker, in date order.

Windows count rows, not days, and tickers never affect each other.

Execution plan. A plain ``Window.partitionBy("ticker")`` would put a whole
ticker's history in one task, so one hot ticker would make one straggler task
that holds a third of the data. Instead:

1. Bars are hash-partitioned by (ticker, month); one bar per (ticker, date) is
   chosen there (``one_bar_per_key``'s rule) and numbered inside its month.
2. A small table of row counts and last known closes per (ticker, month) is
   prefix-summed per ticker, giving every row its global position ``_i`` in
   its ticker's series and the close to carry into each month.
3. Rows are cut into chunks of ``chunk_rows`` consecutive positions. The last
   ``LOOKBACK`` rows of a chunk are copied into the next chunk and its first
   ``LOOKAHEAD`` rows into the previous one, so every window frame of every row
   lies inside its own chunk. The features are computed per (ticker, chunk),
   and the copies are dropped again.

Every task therefore holds at most one month of one ticker, or one chunk plus
its halo, however the rows are spread over tickers. The result is exact: equal
to one window over each whole ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null, safe_div
from barsmith.schemas import BAR_COLUMNS, FEATURE_COLUMNS, OHLCV, TARGET
from barsmith.sources.tables import ensure_checkpoint_dir

# Longest look back of any feature: sma_50 reads the 49 rows before the current one
# (return_21d reads 21, volatility_21d 21 via return_1d, rsi 14).
LOOKBACK = 49
# The label reads the close 5 rows ahead.
HORIZON = 5
LOOKAHEAD = HORIZON

DEFAULT_CHUNK_ROWS = 50_000
# Unit of the (ticker, period) groups rows are first numbered in: year, quarter, month or week.
DEFAULT_BUCKET = "month"

_W_ALL_BEFORE = (Window.unboundedPreceding, -1)
_W_UP_TO_NOW = (Window.unboundedPreceding, 0)


def index_series(
    bars: DataFrame,
    bucket: str = DEFAULT_BUCKET,
    select_one_per_key: bool = True,
    materialize: bool = True,
) -> DataFrame:
    """One bar per (ticker, date) with its 0-based position ``_i`` and ``close_filled``.

    ``close_filled`` is the latest non-NULL close at or before the row in its
    ticker, NULL only before the ticker's first close. With
    ``select_one_per_key=False`` the caller promises unique keys and the
    selection aggregate is skipped. With ``materialize`` (the default) the
    series is checkpointed to ``spark.checkpoint.dir`` here, which runs a job.
    """
    s = bars.select(
        "ticker",
        "date",
        *(nan_to_null(F.col(c)).alias(c) for c in OHLCV),
    ).withColumn("_bucket", F.trunc(F.to_date("date"), bucket))
    s = s.repartition("ticker", "_bucket")
    if select_one_per_key:
        ranked = F.struct(*(F.col(c) for c in ["close", "volume", "open", "high", "low"]))
        s = s.groupBy("ticker", "_bucket", "date").agg(F.max(ranked).alias("_bar")).select(
            "ticker", "_bucket", "date", *(F.col(f"_bar.{c}").alias(c) for c in OHLCV)
        )
    if materialize:
        # Both the per-month offsets and the numbering read the series; a reliable
        # checkpoint computes it once, keeps its (ticker, month) partitioning so
        # neither reader shuffles it again, and cuts the lineage back to the input.
        ensure_checkpoint_dir(s.sparkSession)
        s = s.checkpoint(eager=True)

    per_bucket = s.groupBy("ticker", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("_last_close"),
    )
    wt = Window.partitionBy("ticker").orderBy("_bucket").rowsBetween(*_W_ALL_BEFORE)
    per_bucket = per_bucket.select(
        "ticker",
        "_bucket",
        F.coalesce(F.sum("_n").over(wt), F.lit(0)).alias("_offset"),
        F.last("_last_close", ignorenulls=True).over(wt).alias("_carry"),
    )

    wb = Window.partitionBy("ticker", "_bucket").orderBy("date")
    # bars without a ticker or a date form series of their own
    per_bucket = per_bucket.select(F.col("ticker").alias("_t"), F.col("_bucket").alias("_b"), "_offset", "_carry")
    same = F.col("ticker").eqNullSafe(F.col("_t")) & F.col("_bucket").eqNullSafe(F.col("_b"))
    return s.join(per_bucket, same).select(
        "ticker",
        "date",
        *OHLCV,
        (F.col("_offset") + F.row_number().over(wb) - 1).alias("_i"),
        F.coalesce(
            F.last("close", ignorenulls=True).over(wb.rowsBetween(*_W_UP_TO_NOW)), F.col("_carry")
        ).alias("close_filled"),
    )


def with_halo(indexed: DataFrame, chunk_rows: int, lookback: int = LOOKBACK, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Copy each chunk's edge rows into its neighbours; ``_own`` marks the original."""
    if chunk_rows < lookback + lookahead:
        raise ValueError(f"chunk_rows must be at least {lookback + lookahead}")
    chunk = F.floor(F.col("_i") / chunk_rows)
    pos = F.pmod(F.col("_i"), F.lit(chunk_rows))
    targets = F.array_compact(
        F.array(
            chunk,
            F.when(pos >= chunk_rows - lookback, chunk + 1),
            F.when((pos < lookahead) & (chunk > 0), chunk - 1),
        )
    )
    return indexed.select("*", chunk.alias("_home"), F.explode(targets).alias("_chunk")).withColumn(
        "_own", F.col("_chunk") == F.col("_home")
    )


def _all_present(running_count: str, n: int, w: Window) -> Column:
    """True when the n rows ending here all hold a value.

    ``running_count`` is the running count of non-NULL values; the difference
    with its value n rows back is an O(1) test, where a count over the frame
    would revisit all n rows for every row. Before the n-th row the lag is
    NULL (taken as 0) and the running count is below n, so the test fails.
    """
    return (F.col(running_count) - F.coalesce(F.lag(running_count, n).over(w), F.lit(0))) == n


def _layers(w: Window) -> list[list[Column]]:
    """Feature columns in three layers; each layer reads only columns made before it."""
    c = F.col("close_filled")
    close = F.col("close")
    running = w.rowsBetween(*_W_UP_TO_NOW)

    def mean(col: str, n: int) -> Column:
        return F.avg(col).over(w.rowsBetween(-(n - 1), 0))

    first = [
        (safe_div(c, F.lag(c, 1).over(w)) - 1).alias("return_1d"),
        (safe_div(c, F.lag(c, 5).over(w)) - 1).alias("return_5d"),
        (safe_div(c, F.lag(c, 21).over(w)) - 1).alias("return_21d"),
        (close - F.lag(close, 1).over(w)).alias("_delta"),
        F.count(close).over(running).alias("_n_close"),
        F.count("volume").over(running).alias("_n_volume"),
        safe_div(F.col("high") - F.col("low"), close).alias("hl_ratio"),
        (safe_div(F.lead(c, HORIZON).over(w), c) - 1).alias(TARGET),
    ]
    d = F.col("_delta")
    second = [
        F.when(d > 0, d).otherwise(F.lit(0.0)).alias("gain"),
        F.when(d < 0, -d).otherwise(F.lit(0.0)).alias("loss"),
        F.when(_all_present("_n_close", 5, w), mean("close", 5)).alias("sma_5"),
        F.when(_all_present("_n_close", 21, w), mean("close", 21)).alias("sma_21"),
        F.when(_all_present("_n_close", 50, w), mean("close", 50)).alias("sma_50"),
        F.when(_all_present("_n_volume", 21, w), mean("volume", 21)).alias("volume_sma_21"),
        F.count("return_1d").over(running).alias("_n_return"),
    ]
    # gain and loss are never NULL, so 14 rows are present once a row 13 back exists
    has_14 = F.lag("gain", 13).over(w).isNotNull()
    g14 = F.when(has_14, mean("gain", 14))
    l14 = F.when(has_14, mean("loss", 14))
    third = [
        F.when(_all_present("_n_return", 5, w), F.stddev_samp("return_1d").over(w.rowsBetween(-4, 0))).alias(
            "volatility_5d"
        ),
        F.when(_all_present("_n_return", 21, w), F.stddev_samp("return_1d").over(w.rowsBetween(-20, 0))).alias(
            "volatility_21d"
        ),
        safe_div(close - F.col("sma_5"), F.col("sma_5")).alias("distance_sma5"),
        safe_div(close - F.col("sma_21"), F.col("sma_21")).alias("distance_sma21"),
        (F.lit(100.0) * safe_div(g14, g14 + l14)).alias("rsi"),
        safe_div(F.col("volume"), F.col("volume_sma_21")).alias("volume_ratio"),
    ]
    return [first, second, third]


def feature_frame(
    bars: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    bucket: str = DEFAULT_BUCKET,
    select_one_per_key: bool = True,
    materialize: bool = True,
) -> DataFrame:
    """All features plus the helper columns ``close_filled``, ``gain`` and ``loss``.

    Column pruning removes the windows a caller does not select, so the
    single-feature views below cost only what they read.
    """
    halo = with_halo(index_series(bars, bucket, select_one_per_key, materialize), chunk_rows)
    w = Window.partitionBy("ticker", "_chunk").orderBy("_i")
    out = halo.select(*BAR_COLUMNS, "close_filled", "_i", "_chunk", "_own")
    for layer in _layers(w):
        out = out.select("*", *layer)
    return out.filter("_own").drop("_own", "_chunk", "_i", "_delta", "_n_close", "_n_volume", "_n_return")


def technical_features(
    bars: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    bucket: str = DEFAULT_BUCKET,
    select_one_per_key: bool = True,
    materialize: bool = True,
) -> DataFrame:
    """The bar columns, the fourteen features and ``target``, one row per (ticker, date).

    Warm-up NULLs are kept. Where a key holds several bars, the one with the
    largest close (NULL lowest, then largest volume) is used.
    """
    return feature_frame(bars, chunk_rows, bucket, select_one_per_key, materialize).select(
        *BAR_COLUMNS, *FEATURE_COLUMNS, TARGET
    )


def feature_view(bars: DataFrame, columns: list[str], **kwargs) -> DataFrame:
    """``ticker``, ``date`` and the named feature columns only."""
    return feature_frame(bars, **kwargs).select("ticker", "date", *columns)
