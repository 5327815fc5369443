"""Cleaning operators for bar panels.

Every function takes and returns a DataFrame and composes with ``df.transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null
from barsmith.schemas import BAR_COLUMNS, OHLCV


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; NULL equals NULL here.

    Two bars with one key but any other difference both stay. The hash aggregate
    behind ``dropDuplicates`` combines copies on the map side before the shuffle.
    """
    return df.dropDuplicates()


def drop_empty_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows whose ``subset`` columns (default: the five bar values) are all NULL."""
    cols = [c for c in (subset or OHLCV) if c in df.columns]
    return df.na.drop(how="all", subset=cols)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL (and no NaN) in any column, as model training requires."""
    return df.na.drop(how="any")


def project_columns(df: DataFrame, wanted: list[str] = OHLCV, keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` plus whichever ``wanted`` columns exist, in ``wanted`` order."""
    present = [c for c in wanted if c in df.columns]
    if not present:
        raise ValueError(f"none of {wanted} is present in {df.columns}")
    return df.select(*(keep or []), *present)


def one_bar_per_key(df: DataFrame, keys: tuple[str, str] = ("ticker", "date")) -> DataFrame:
    """The series the feature jobs need: one bar per ticker and date.

    Where a key holds several different bars, the one with the largest close
    wins (NULL lowest), then the largest volume, then the other values, so the
    choice is deterministic. A single ``max`` over a struct does this as a hash
    aggregate with map-side combining; no sort and no per-key buffering, so a
    key with many copies costs no more than one with a few. NaN becomes NULL.
    """
    ranked = F.struct(
        *(nan_to_null(F.col(c)).alias(c) for c in ["close", "volume", "open", "high", "low"])
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_bar"))
    return best.select(
        "date", *(F.col(f"_bar.{c}").alias(c) for c in OHLCV), "ticker"
    )


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column one side lacks is NULL on its rows."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_panel(df: DataFrame) -> DataFrame:
    """Order by ticker then date, ascending, NULLs last (a range-partitioned global sort)."""
    return df.orderBy(F.col("ticker").asc_nulls_last(), F.col("date").asc_nulls_last())


def select_bar_columns(df: DataFrame) -> DataFrame:
    """The seven bar-panel columns in their stored order."""
    return df.select(*BAR_COLUMNS)
