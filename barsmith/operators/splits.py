"""Chronological date split, interleaved folds and the weighted R-squared score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.profile import trading_calendar


class TooFewDatesError(ValueError):
    """The table has too few distinct dates for the requested split."""


def chronological_split(rows: DataFrame, skip_days: int = 100, valid_days: int = 60) -> DataFrame:
    """Calendar of the table's distinct dates: (date, date_idx, split, train_idx).

    The last ``valid_days`` dates validate, the first ``skip_days`` are skipped
    and the rest train. Dates are full timestamps. Fails unless there are more
    than ``skip_days + valid_days`` dates and ``valid_days`` is at least 1.
    """
    if valid_days < 1:
        raise ValueError("valid_days must be at least 1")
    calendar = trading_calendar(rows.select("date"))
    n = calendar.count()
    if n <= skip_days + valid_days:
        raise TooFewDatesError(f"{n} dates; the split needs more than {skip_days + valid_days}")
    idx = F.col("date_idx")
    split = F.when(idx >= n - valid_days, "valid").when(idx >= skip_days, "train").otherwise("skip")
    return calendar.select(
        "date",
        "date_idx",
        split.alias("split"),
        F.when(split == "train", idx - skip_days).cast("bigint").alias("train_idx"),
    )


def interleaved_folds(calendar: DataFrame, n_folds: int = 5) -> DataFrame:
    """(fold, date, role): fold k trains on train dates with train_idx mod n != k; all validate alike."""
    roles = calendar.filter(F.col("split").isin("train", "valid")).select(
        "date", "split", "train_idx", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")
    )
    keep = (F.col("split") == "valid") | (F.pmod(F.col("train_idx"), F.lit(n_folds)) != F.col("fold"))
    return roles.filter(keep).select(F.col("fold").cast("int"), "date", F.col("split").alias("role"))


def split_summary(folds: DataFrame, rows: DataFrame) -> DataFrame:
    """Per fold and role: first and last date, date count and training-table row count.

    Rows are counted per date before the join, so the join and the aggregate
    see one row per date, not one per bar.
    """
    per_date = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    joined = folds.join(per_date, "date", "left")
    return joined.groupBy("fold", "role").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def filter_by_dates(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows on train or valid dates, with the date's split."""
    roles = calendar.filter(F.col("split").isin("train", "valid")).select("date", "split")
    return rows.join(roles, "date")


def weighted_r2(df: DataFrame, y: str = "target", p: str = "prediction", w: str = "weight") -> DataFrame:
    """Uncentred weighted R-squared in one aggregate: 1 - mean_w (p-y)^2 / (mean_w y^2 + 1e-38).

    Predicting 0 scores 0 and perfect predictions score 1.
    """
    sw = F.sum(F.col(w))
    err = F.sum(F.col(w) * (F.col(p) - F.col(y)) * (F.col(p) - F.col(y))) / sw
    scale = F.sum(F.col(w) * F.col(y) * F.col(y)) / sw
    return df.agg(F.count(F.lit(1)).alias("n"), (F.lit(1.0) - err / (scale + F.lit(1e-38))).alias("r2"))


def weighted_r2_by(df: DataFrame, by: str, y: str = "target", p: str = "prediction", w: str = "weight") -> DataFrame:
    """``weighted_r2`` per value of ``by``."""
    sw = F.sum(F.col(w))
    err = F.sum(F.col(w) * (F.col(p) - F.col(y)) * (F.col(p) - F.col(y))) / sw
    scale = F.sum(F.col(w) * F.col(y) * F.col(y)) / sw
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), (F.lit(1.0) - err / (scale + F.lit(1e-38))).alias("r2"))
