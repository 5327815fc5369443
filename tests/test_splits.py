"""Date split, folds, weighted R-squared, type narrowing and panel profiles on built rows."""

from datetime import datetime, timedelta

import pytest

from barsmith.operators import narrow, profile, splits
from barsmith.schemas import BAR_SCHEMA


def dates_table(spark, n):
    start = datetime(2024, 1, 1, 10)
    return spark.createDataFrame([(start + timedelta(days=i), "T") for i in range(n)], "date timestamp_ntz, ticker string")


def test_split_roles_and_folds(spark):
    cal = splits.chronological_split(dates_table(spark, 20), skip_days=3, valid_days=5)
    rows = {r["date_idx"]: (r["split"], r["train_idx"]) for r in cal.collect()}
    assert [rows[i][0] for i in range(20)] == ["skip"] * 3 + ["train"] * 12 + ["valid"] * 5
    assert rows[3][1] == 0 and rows[14][1] == 11 and rows[15][1] is None
    folds = splits.interleaved_folds(cal, 5).collect()
    fold0_train = sorted(r["date"] for r in folds if r["fold"] == 0 and r["role"] == "train")
    idx = {r["date"]: r["date_idx"] for r in cal.collect()}
    assert sorted(set(range(3, 15)) - {idx[d] for d in fold0_train}) == [3, 8, 13]
    left_out = {}
    for k in range(5):
        used = {idx[r["date"]] for r in folds if r["fold"] == k and r["role"] == "train"}
        for i in set(range(3, 15)) - used:
            left_out[i] = left_out.get(i, 0) + 1
    assert left_out == {i: 1 for i in range(3, 15)}
    assert all(sum(1 for r in folds if r["fold"] == k and r["role"] == "valid") == 5 for k in range(5))


def test_split_fails_with_too_few_dates(spark):
    with pytest.raises(splits.TooFewDatesError):
        splits.chronological_split(dates_table(spark, 8), skip_days=3, valid_days=5)
    with pytest.raises(splits.TooFewDatesError):
        splits.chronological_split(dates_table(spark, 160))


def test_split_summary_counts_rows_per_date(spark):
    rows = dates_table(spark, 20).unionByName(dates_table(spark, 20).selectExpr("date", "'U' AS ticker"))
    cal = splits.chronological_split(rows, skip_days=3, valid_days=5)
    summary = {(r["fold"], r["role"]): r for r in splits.split_summary(splits.interleaved_folds(cal, 5), rows).collect()}
    assert summary[(0, "train")]["n_dates"] == 9 and summary[(0, "train")]["n_rows"] == 18
    assert summary[(4, "valid")]["n_dates"] == 5 and summary[(4, "valid")]["n_rows"] == 10


def test_weighted_r2(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 1.0, 3.0)], "target double, prediction double, weight double")
    assert splits.weighted_r2(df).collect()[0]["r2"] == pytest.approx(10 / 13)
    perfect = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 2.0, 1.0)], "target double, prediction double, weight double")
    assert splits.weighted_r2(perfect).collect()[0]["r2"] == pytest.approx(1.0)
    zeros = spark.createDataFrame([(1.0, 0.0, 1.0), (2.0, 0.0, 1.0)], "target double, prediction double, weight double")
    assert splits.weighted_r2(zeros).collect()[0]["r2"] == pytest.approx(0.0)


def test_narrowing_thresholds_are_strict(spark):
    df = spark.createDataFrame(
        [(126, 127, 32767, 2147483647, 1.5), (0, 0, 0, 0, -2.0)], "a long, b long, c long, d long, x double"
    )
    got = {r["column_name"]: r["narrow_type"] for r in narrow.narrowing_plan(df).collect()}
    assert got == {"a": "TINYINT", "b": "SMALLINT", "c": "INT", "d": "BIGINT", "x": "FLOAT"}


def test_profiles_on_dirty_panel(spark):
    d = datetime(2024, 1, 2, 10)
    rows = [
        (d, 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
        (d, 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
        (d, 1.0, 1.0, 1.0, 2.0, 1.0, "A"),
        (d + timedelta(days=2), None, None, None, None, None, "A"),
        (d + timedelta(days=1), 5.0, 5.0, 5.0, 5.0, 5.0, "B"),
        (d + timedelta(days=1, hours=4), 5.0, 5.0, 5.0, 5.0, 5.0, "B"),
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    assert {r["ticker"]: r["bars"] for r in profile.bars_per_ticker(df).collect()} == {"A": 4, "B": 2}
    s = profile.panel_summary(df).collect()[0]
    assert (s["rows"], s["tickers"], s["dates"], s["columns"]) == (6, 2, 4, 7)
    conflicts = profile.conflicting_bar_keys(df).collect()
    assert [(r["ticker"], r["versions"], r["min_close"], r["max_close"]) for r in conflicts] == [("A", 2, 1.0, 2.0)]
    cov = {r["ticker"]: r for r in profile.ticker_date_coverage(df).collect()}
    assert cov["A"]["bar_days"] == 2 and cov["A"]["missing_days"] == 1 and cov["B"]["missing_days"] == 0
    cal = profile.trading_calendar(df).orderBy("date_idx").collect()
    assert [r["date_idx"] for r in cal] == [0, 1, 2, 3]
