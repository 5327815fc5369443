"""Profiles of a bar panel: counts, ranges, calendar, coverage and key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType



def bars_per_ticker(df: DataFrame) -> DataFrame:
    """Rows per exact ticker string; repeats, conflicts and empty bars all count."""
    return df.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))


def panel_summary(df: DataFrame) -> DataFrame:
    """One row: rows, distinct tickers, distinct bar times and the column count."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("date").alias("dates"),
    ).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def column_ranges(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min and max of each numeric column, ignoring NULLs; one aggregate pass, then unpivot."""
    cols = columns or numeric_columns(df)
    wide = df.agg(
        *(F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in cols),
        *(F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in cols),
    )
    rows = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in cols
        )
    )
    return wide.select(F.inline(rows))


def trading_calendar(df: DataFrame) -> DataFrame:
    """Distinct bar times over all tickers, numbered from 0 in ascending order.

    The distinct step is a distributed aggregate; only its result, one row per
    bar time (about 252 a year for daily bars), is numbered in one ordered window.
    """
    dates = df.select("date").distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("bigint").alias("date_idx"))


def ticker_date_coverage(df: DataFrame) -> DataFrame:
    """Per ticker: first and last day, days with a bar, and market days missed in between.

    Market days are the distinct days over all tickers. With them numbered in
    order, the market days inside a ticker's span are a difference of two
    numbers, so no range join is needed.
    """
    days = df.select("ticker", F.to_date("date").alias("day"))
    market = trading_calendar(days.select(F.col("day").alias("date"))).select(
        F.col("date").alias("day"), F.col("date_idx").alias("idx")
    )
    per_ticker = days.groupBy("ticker").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("bar_days"),
    )
    first = market.select(F.col("day").alias("first_day"), F.col("idx").alias("first_idx"))
    last = market.select(F.col("day").alias("last_day"), F.col("idx").alias("last_idx"))
    return (
        per_ticker.join(first, "first_day")
        .join(last, "last_day")
        .select(
            "ticker",
            "first_day",
            "last_day",
            "bar_days",
            (F.col("last_idx") - F.col("first_idx") + 1 - F.col("bar_days")).alias("missing_days"),
        )
    )


def conflicting_bar_keys(df: DataFrame) -> DataFrame:
    """(ticker, date) keys with two or more different bars, copies counted once."""
    return (
        df.dropDuplicates()
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("versions") >= 2)
    )


def feature_columns_of(columns: list[str], excluded: set[str]) -> list[str]:
    """Model inputs: every column not excluded, in table order."""
    return [c for c in columns if c not in excluded]


__all__ = [
    "bars_per_ticker",
    "column_ranges",
    "conflicting_bar_keys",
    "feature_columns_of",
    "numeric_columns",
    "panel_summary",
    "ticker_date_coverage",
    "trading_calendar",
]
