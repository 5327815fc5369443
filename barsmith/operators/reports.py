"""Checks and reports on bar panels: suspicious bars, risk per ticker and feature drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.quantiles import exact_quantiles
from barsmith.schemas import BAR_COLUMNS, OHLCV

PRICES = ["open", "high", "low", "close"]

#: Shares below this count as this much in the stability index.
LEAST_SHARE = 0.0001


def _any(conditions: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, conditions), F.lit(False))


def _carried(rows: DataFrame, value: str, pick, include_row: bool) -> Column:
    """``pick`` of ``value`` over the ticker's rows of the same month up to each row."""
    w = Window.partitionBy("ticker", "_month").orderBy("date")
    return pick(value).over(w.rowsBetween(Window.unboundedPreceding, 0 if include_row else -1))


def flag_bars(bars: DataFrame) -> DataFrame:
    """Each distinct bar with ``reasons``, the array of everything suspicious about it (empty when sound).

    The reasons, in this order: no_values (all five NULL), incomplete (some NULL),
    bad_price (a price of 0 or less), bad_range (high below or low above another price),
    conflict (another bar has the same ticker and date) and jump (the close is at least
    twice or at most half the last earlier close above 0).

    The last close is found within each ticker's month and carried between months, so no
    task holds a ticker's whole history.
    """
    rows = bars.select(*BAR_COLUMNS).distinct()
    keys = (
        rows.groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("_bars"), F.max(F.when(F.col("close") > 0, F.col("close"))).alias("_top"))
        .withColumn("_month", F.trunc(F.to_date("date"), "month"))
    )
    known = F.when(F.col("_top").isNotNull(), F.col("date"))
    before = Window.partitionBy("ticker").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = keys.groupBy("ticker", "_month").agg(F.max_by("_top", known).alias("_last"))
    months = months.select(
        F.col("ticker").alias("_t"),
        F.col("_month").alias("_m"),
        F.last("_last", ignorenulls=True).over(before).alias("_carry"),
    )
    same_month = F.col("ticker").eqNullSafe(F.col("_t")) & F.col("_month").eqNullSafe(F.col("_m"))
    last_known = _carried(keys, "_top", lambda c: F.last(c, ignorenulls=True), include_row=False)
    keys = keys.join(months, same_month).select(
        F.col("ticker").alias("_t"),
        F.col("date").alias("_d"),
        "_bars",
        F.coalesce(last_known, F.col("_carry")).alias("_previous"),
    )

    missing = [F.col(c).isNull() for c in OHLCV]
    all_missing = reduce(lambda a, b: a & b, missing)
    others = lambda price: [F.col(c) for c in PRICES if c != price]
    previous = F.col("_previous")
    reasons = {
        "no_values": all_missing,
        "incomplete": ~all_missing & _any(missing),
        "bad_price": F.least(*map(F.col, PRICES)) <= 0,
        "bad_range": _any(
            [F.coalesce(F.col("high") < F.greatest(*others("high")), F.lit(False)), F.col("low") > F.least(*others("low"))]
        ),
        "conflict": F.col("_bars") > 1,
        "jump": (F.col("close") >= 2 * previous) | (F.col("close") <= previous / 2),
    }
    same_key = F.col("ticker").eqNullSafe(F.col("_t")) & F.col("date").eqNullSafe(F.col("_d"))
    listed = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()]))
    return rows.join(keys, same_key).select(*BAR_COLUMNS, listed.alias("reasons"))


def risk_report(series: DataFrame) -> DataFrame:
    """Per ticker: bars, deepest fall from a peak and its date, volatility and one-day value at risk.

    ``series`` has ticker, date, close_filled and return_1d, one row per ticker and date;
    it is read several times and should be stored. Peaks are found within each month and
    carried between months. ``var_95`` is the return that 5% of days do not exceed.
    """
    rows = series.withColumn("_month", F.trunc(F.to_date("date"), "month"))
    before = Window.partitionBy("ticker").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("ticker", "_month").agg(F.max("close_filled").alias("_top"))
    months = months.select(
        F.col("ticker").alias("_t"), F.col("_month").alias("_m"), F.max("_top").over(before).alias("_carry")
    )
    same_month = F.col("ticker").eqNullSafe(F.col("_t")) & F.col("_month").eqNullSafe(F.col("_m"))
    peak = F.greatest(_carried(rows, "close_filled", F.max, include_row=True), F.col("_carry"))
    falls = rows.join(months, same_month).select("ticker", "date", "close_filled", "return_1d", peak.alias("_peak"))
    rise = F.when(F.col("_peak") > 0, F.col("close_filled") / F.col("_peak") - 1)
    report = falls.withColumn("_rise", rise).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(F.when(F.col("_rise").isNotNull(), F.struct("_rise", "date"))).alias("_trough"),
        F.stddev_samp("return_1d").alias("volatility"),
    )
    at_risk = exact_quantiles(series, "ticker", "return_1d", [5]).select(
        F.col("ticker").alias("_t"), F.col("quantile").alias("var_95")
    )
    return report.join(at_risk, F.col("ticker").eqNullSafe(F.col("_t")), "left").select(
        "ticker",
        "bars",
        F.abs("_trough._rise").alias("max_drawdown"),
        F.col("_trough.date").alias("trough_date"),
        "volatility",
        "var_95",
    )


def drift_report(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the population stability index between the train and the valid rows of ``split``.

    Values are rounded to six decimals and fall into ten bins, cut at the tenths of the
    training values. The index is 0 when both parts fill the bins alike and grows as they
    differ. ``rows`` is read several times and should be stored.
    """
    values = rows.unpivot("split", features, "feature", "value").withColumn("value", F.round("value", 6))
    edges = exact_quantiles(values.filter("split = 'train'"), "feature", "value", list(range(10, 100, 10)))
    edges = edges.groupBy("feature").agg(F.collect_list("quantile").alias("edges"))
    # one row per feature
    binned = values.join(F.broadcast(edges), "feature").withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    part = {"n_train": F.col("split") == "train", "n_valid": F.col("split") == "valid"}
    counts = binned.groupBy("feature").agg(
        *[F.count_if(of).alias(n) for n, of in part.items()],
        *[F.count_if(of & (F.col("bin") == b)).alias(f"{n}_{b}") for n, of in part.items() for b in range(10)],
    )

    def term(b: int) -> Column:
        train, valid = (F.greatest(F.col(f"{n}_{b}") / F.col(n), F.lit(LEAST_SHARE)) for n in part)
        return (valid - train) * F.ln(valid / train)

    return counts.select("feature", *part, reduce(lambda a, b: a + b, map(term, range(10))).alias("psi"))
