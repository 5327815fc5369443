"""Scalar and window column helpers.

All of them stay inside the JVM (no Python UDF), give the same answer under any
session time zone, and never raise under ANSI mode: a zero divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barsmith.schemas import EXCHANGE_TZ

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or den is 0 (never an error or infinity)."""
    return F.try_divide(num, den)


def nan_to_null(col: Column) -> Column:
    """Turn a floating NaN into NULL; in Spark NaN compares greater than every number."""
    return F.when(~F.isnan(col), col)


def whole_window(agg: Callable[[Column], Column], col: str | Column, n: int, w: WindowSpec) -> Column:
    """agg(col) over the n rows ending at the current row, NULL unless all n values exist.

    ``w`` must be ordered; the frame is set here. A bare Spark aggregate would
    average a partial frame at the start of a series or across a gap.
    """
    c = F.col(col) if isinstance(col, str) else col
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def epoch_to_exchange_time(epoch_seconds: Column, tz: str = EXCHANGE_TZ) -> Column:
    """Unix seconds to the exchange's wall-clock time as TIMESTAMP_NTZ.

    The instant is built as a UTC wall-clock value and converted by zone rules,
    so daylight-saving history applies and the session time zone plays no part.
    """
    utc_wall = F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def parse_bar_time(text: Column) -> Column:
    """Text of the form yyyy-MM-dd HH:mm:ss to TIMESTAMP_NTZ; any other text gives NULL."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    seconds = part(18, 2)
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(strict & (seconds < 60), stamp)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant, as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
