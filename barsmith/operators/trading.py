"""Split-adjusted bars, and what holding them would have earned: rule returns, trades and portfolio risk."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div, whole_window
from barsmith.operators.clean import one_bar_per_key
from barsmith.operators.features import DEFAULT_CHUNK_ROWS, index_series, with_halo
from barsmith.schemas import BAR_COLUMNS

PRICES = ["open", "high", "low", "close"]

#: Lengths of the moving averages that crossover rules compare.
LENGTHS = [5, 10, 21, 50, 100]

OVERSOLD, RECOVERED, STOP_LOSS = 30.0, 70.0, -0.1

TRADE_SCHEMA = (
    "ticker string, entry_date timestamp_ntz, entry_price double, exit_date timestamp_ntz, "
    "exit_price double, reason string, trade_return double"
)


def _months(rows: DataFrame, *values: Column) -> DataFrame:
    """One small row per ticker and month, keyed ``_t`` and ``_m``, to carry values between months."""
    found = rows.groupBy("ticker", "_month").agg(*values)
    return found.withColumnsRenamed({"ticker": "_t", "_month": "_m"})


def _same_month() -> Column:
    return F.col("ticker").eqNullSafe(F.col("_t")) & F.col("_month").eqNullSafe(F.col("_m"))


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """One bar per ticker and date on the newest price scale, with the ``factor`` that its prices were multiplied by.

    A close that is at least twice or at most half the ticker's last close above 0 is taken
    for an unadjusted split or grouping. Prices before it are multiplied, and volumes
    divided, by its ratio. NULL stays NULL.

    Closes and ratios are combined within each ticker's month and carried between months,
    so no task holds a ticker's whole history.
    """
    rows = one_bar_per_key(bars).withColumn("_month", F.trunc(F.to_date("date"), "month"))
    known = F.when(F.col("close") > 0, F.col("close"))

    across = Window.partitionBy("_t").orderBy("_m")
    earlier, later = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    within = Window.partitionBy("ticker", "_month").orderBy("date")
    before, after = within.rowsBetween(Window.unboundedPreceding, -1), within.rowsBetween(1, Window.unboundedFollowing)

    months = _months(rows, F.max_by("close", F.when(known.isNotNull(), F.col("date"))).alias("_last"))
    months = months.select("_t", "_m", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    previous = F.coalesce(F.last(known, ignorenulls=True).over(before), F.col("_carried"))
    jumps = (known >= 2 * F.col("_previous")) | (known <= F.col("_previous") / 2)
    rows = rows.join(months, _same_month()).withColumn("_previous", previous).drop("_t", "_m", "_carried")
    rows = rows.withColumn("_ratio", F.when(jumps, known / F.col("_previous")))

    months = _months(rows, F.product("_ratio").alias("_product"))
    months = months.select("_t", "_m", F.product("_product").over(later).alias("_carried"))
    factor = F.coalesce(F.product("_ratio").over(after), F.lit(1.0)) * F.coalesce("_carried", F.lit(1.0))
    rows = rows.join(months, _same_month()).withColumn("factor", factor)
    scaled = {c: F.col(c) * F.col("factor") for c in PRICES} | {"volume": F.col("volume") / F.col("factor")}
    return rows.withColumns(scaled).select(*BAR_COLUMNS, "factor")


def rule_returns(bars: DataFrame, test_from, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What each crossover rule would have earned on each ticker before and from the day ``test_from``.

    A rule holds a bar if at the ticker's bar before it the fast average of closes was above the
    slow one. ``bars`` has one row per ticker and date. One row per ticker and pair of
    lengths; ``hold_return`` is that of holding every bar from ``test_from`` on.
    """
    longest = max(LENGTHS)
    rows = with_halo(index_series(bars, select_one_per_key=False), chunk_rows, lookback=longest, lookahead=0)
    w = Window.partitionBy("ticker", "_chunk").orderBy("_i")
    grown = F.coalesce(safe_div(F.col("close_filled"), F.lag("close_filled").over(w)), F.lit(1.0))
    averages = {f"_sma_{n}": F.round(whole_window(F.avg, "close", n, w), 6) for n in LENGTHS}
    rows = rows.withColumns({"_grown": grown, "_test": F.to_date("date") >= F.lit(test_from), **averages})
    rules = list(combinations(LENGTHS, 2))
    held = {f"_{f}_{s}": F.lag(F.col(f"_sma_{f}") > F.col(f"_sma_{s}")).over(w) for f, s in rules}
    rows = rows.withColumns(held).filter("_own")

    def earned(held: Column) -> Column:
        return F.coalesce(F.product(F.when(held, F.col("_grown"))), F.lit(1.0)) - 1

    # all rules in one aggregate, so that no row is copied per rule
    per_rule = [
        F.struct(
            F.lit(f).alias("fast"),
            F.lit(s).alias("slow"),
            earned(F.col(f"_{f}_{s}") & ~F.col("_test")).alias("train_return"),
            earned(F.col(f"_{f}_{s}") & F.col("_test")).alias("test_return"),
        )
        for f, s in rules
    ]
    found = rows.groupBy("ticker").agg(F.array(*per_rule).alias("_rules"), earned(F.col("_test")).alias("hold_return"))
    return found.select("ticker", F.inline("_rules"), "hold_return")


def best_rules(returns: DataFrame) -> DataFrame:
    """Each ticker's rule with the highest training return; ties go to the shorter fast, then slow average."""
    rank = F.struct(F.round("train_return", 6), -F.col("fast"), -F.col("slow"))
    columns = [c for c in returns.columns if c != "ticker"]
    return returns.groupBy("ticker").agg(F.max_by(F.struct(*columns), rank).alias("_best")).select("ticker", "_best.*")


def simulate_trades(bars: DataFrame) -> DataFrame:
    """Every trade of buying a ticker when it is oversold and selling it on recovery or at a stop loss.

    ``bars`` has ticker, date, close and rsi, one row per ticker and date. What a bar does
    depends on the trade that is open, so each ticker is walked in date order; rows stream
    through in Arrow batches and only the open trade is carried from one to the next, so a
    long history needs no more memory than a short one. A trade still open at the end has
    reason ``open`` and no exit.
    """
    ordered = bars.select("ticker", "date", "close", F.round("rsi", 6).alias("rsi"))
    # bars that can neither open nor close a trade need no walking
    ordered = ordered.filter("close is not null").repartition("ticker").sortWithinPartitions("ticker", "date")
    return ordered.mapInPandas(_walk, TRADE_SCHEMA)


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in TRADE_SCHEMA.split(", ")]
    current, entry = None, None
    for batch in batches:
        trades = []
        for ticker, date, close, rsi in zip(batch.ticker, batch.date, batch.close, batch.rsi):
            if ticker != current:
                if entry:
                    trades.append((current, *entry, None, None, "open", None))
                current, entry = ticker, None
            if entry is None:
                if rsi < OVERSOLD and close > 0:
                    entry = date, close
                continue
            gained = close / entry[1] - 1
            reason = "stop" if round(gained, 6) <= STOP_LOSS else "recovery" if rsi > RECOVERED else None
            if reason:
                trades.append((ticker, *entry, date, close, reason, gained))
                entry = None
        yield pd.DataFrame(trades, columns=columns)
    if entry:
        yield pd.DataFrame([(current, *entry, None, None, "open", None)], columns=columns)


def portfolio_risk(returns: DataFrame) -> DataFrame:
    """Per ticker, its beta to a portfolio of equal parts of all tickers and its share of that portfolio's risk.

    ``returns`` has ticker, day and r, one row per ticker and day; it is read twice and should be
    stored. The shares of all tickers sum to 1. Both are NULL where the portfolio's return
    does not vary or there are fewer than two days.
    """
    rows = returns.filter("r is not null")
    days = rows.groupBy("day").agg(F.avg("r").alias("m"), F.count(F.lit(1)).alias("n"))
    whole = days.agg(
        F.count(F.lit(1)).alias("days"), F.avg("m").alias("mean"), F.var_pop("m").alias("variance"), F.min("m") < F.max("m")
    ).first()
    # a day without the ticker adds nothing to this sum, because only the portfolio's return is taken around its mean
    shared = F.sum(F.col("r") / F.col("n") * (F.col("m") - F.lit(whole.mean))) / F.lit(whole.days)
    return rows.join(days, "day").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(F.min("m") < F.max("m"), safe_div(F.covar_pop("r", "m"), F.var_pop("m"))).alias("beta"),
        (safe_div(shared, F.lit(whole.variance)) if whole[3] else F.lit(None).cast("double")).alias("risk_share"),
    )
