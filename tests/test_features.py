"""Feature formulas on hand-built series with answers derived by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.operators.features import feature_frame, technical_features
from barsmith.schemas import BAR_SCHEMA, FEATURE_TABLE_COLUMNS
from tests.compare import assert_same_rows, spark_frame

START = datetime(2020, 1, 1, 10, 0, 0)


def bars(spark, closes, ticker="T", high=None, low=None, volume=None):
    rows = []
    for i, c in enumerate(closes):
        h = high(i + 1) if high else c
        lo = low(i + 1) if low else c
        v = volume(i + 1) if volume else 100.0
        rows.append((START + timedelta(days=i), c, h, lo, c, v, ticker))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_bar(df):
    return [r.asDict() for r in df.orderBy("ticker", "date").collect()]


def test_ramp_values_at_bar_50(spark):
    n = 60
    df = bars(spark, [float(t) for t in range(1, n + 1)], high=lambda t: t + 1.0, low=lambda t: t - 1.0)
    rows = by_bar(technical_features(df))
    r = rows[49]
    assert r["return_1d"] == pytest.approx(1 / 49)
    assert r["return_5d"] == pytest.approx(1 / 9)
    assert r["return_21d"] == pytest.approx(21 / 29)
    assert r["sma_5"] == pytest.approx(48)
    assert r["sma_21"] == pytest.approx(40)
    assert r["sma_50"] == pytest.approx(25.5)
    assert r["distance_sma5"] == pytest.approx(1 / 24)
    assert r["distance_sma21"] == pytest.approx(0.25)
    assert r["rsi"] == pytest.approx(100)
    assert r["volume_ratio"] == pytest.approx(1)
    assert r["hl_ratio"] == pytest.approx(0.04)
    assert r["target"] == pytest.approx(0.1)
    assert rows[48]["sma_50"] is None
    complete = [i + 1 for i, row in enumerate(rows) if all(v is not None for v in row.values())]
    assert complete == list(range(50, 56))


def test_falling_series_rsi(spark):
    rows = by_bar(technical_features(bars(spark, [100.0 - t for t in range(1, 31)])))
    assert all(r["rsi"] is None for r in rows[:13])
    assert all(r["rsi"] == 0 for r in rows[13:])


def test_flat_series(spark):
    rows = by_bar(technical_features(bars(spark, [10.0] * 40)))
    assert rows[30]["return_1d"] == 0 and rows[30]["volatility_5d"] == 0
    assert all(r["rsi"] is None for r in rows)


def test_zigzag_rsi(spark):
    rows = by_bar(technical_features(bars(spark, [10.0 if t % 2 else 11.0 for t in range(1, 31)])))
    assert rows[13]["rsi"] == pytest.approx(700 / 13)
    assert rows[14]["rsi"] == pytest.approx(50)


def test_sample_deviation(spark):
    rows = by_bar(technical_features(bars(spark, [100.0, 110.0, 99.0, 108.9, 98.01, 98.01])))
    assert rows[5]["volatility_5d"] == pytest.approx(0.1)
    assert rows[4]["volatility_5d"] is None


def test_gap_forward_fill_and_gains(spark):
    df = bars(spark, [10.0, 11.0, None, 12.0])
    rows = by_bar(feature_frame(df))
    assert [r["return_1d"] for r in rows[:1]] == [None]
    assert rows[1]["return_1d"] == pytest.approx(0.1)
    assert rows[2]["return_1d"] == 0
    assert rows[3]["return_1d"] == pytest.approx(1 / 11)
    assert [r["gain"] for r in rows] == [0, 1, 0, 0]
    assert [r["close_filled"] for r in rows] == [10, 11, 11, 12]


def test_zero_divisors_give_null(spark):
    closes = [5.0] * 10 + [0.0] + [5.0] * 20
    df = bars(spark, closes, volume=lambda t: 0.0)
    rows = by_bar(technical_features(df))
    assert rows[10]["hl_ratio"] is None
    assert rows[11]["return_1d"] is None
    assert all(r["volume_ratio"] is None for r in rows)


def test_duplicate_keys_choose_largest_close(spark):
    d = START
    rows = [
        (d, 1.0, 1.0, 1.0, 5.0, 10.0, "A"),
        (d, 1.0, 1.0, 1.0, 5.0, 10.0, "A"),
        (d, 2.0, 2.0, 2.0, 7.0, 1.0, "A"),
        (d, 2.0, 2.0, 2.0, None, 99.0, "A"),
        (d, 3.0, 3.0, 3.0, 6.0, 5.0, "B"),
    ]
    out = technical_features(spark.createDataFrame(rows, BAR_SCHEMA))
    got = {r["ticker"]: (r["close"], r["volume"]) for r in out.collect()}
    assert got == {"A": (7.0, 1.0), "B": (6.0, 5.0)}


def test_tickers_are_independent_and_order_free(spark):
    a = bars(spark, [float(10 + (t * 7) % 13) for t in range(200)], ticker="A")
    b = bars(spark, [float(50 + (t * 5) % 11) for t in range(150)], ticker="B")
    both = technical_features(a.unionByName(b).repartition(7).sortWithinPartitions(F.rand(3)))
    alone = technical_features(a).unionByName(technical_features(b))
    assert_same_rows(both, spark_frame(alone), rel=1e-12)


@pytest.mark.parametrize("chunk_rows", [54, 64, 97])
def test_chunked_windows_equal_whole_series(spark, chunk_rows):
    # long series spread over many months and chunks, with gaps and a hot ticker
    closes = [None if t % 37 == 0 else float(100 + (t * 17) % 29) for t in range(700)]
    hot = bars(spark, closes, ticker="HOT")
    small = bars(spark, [float(t % 9 + 1) for t in range(80)], ticker="SMALL")
    df = hot.unionByName(small)
    whole = technical_features(df, chunk_rows=1_000_000, bucket="year")
    chunked = technical_features(df, chunk_rows=chunk_rows, bucket="week")
    assert chunked.columns == FEATURE_TABLE_COLUMNS
    assert_same_rows(chunked, spark_frame(whole), rel=1e-9)


def test_future_bar_never_changes_past_features(spark):
    closes = [float(20 + (t * 3) % 7) for t in range(120)]
    base = by_bar(technical_features(bars(spark, closes)))
    changed = closes[:]
    changed[100] = 999.0
    after = by_bar(technical_features(bars(spark, changed)))
    for r0, r1 in zip(base[:100], after[:100]):
        assert {k: v for k, v in r0.items() if k != "target"} == {k: v for k, v in r1.items() if k != "target"}


def test_rsi_stays_in_range_and_target_matches_later_return(spark):
    closes = [float(30 + ((t * 7919) % 23) - (t % 5)) for t in range(300)]
    rows = by_bar(technical_features(bars(spark, closes)))
    assert all(0 <= r["rsi"] <= 100 for r in rows if r["rsi"] is not None)
    for i in range(len(rows) - 5):
        t, r5 = rows[i]["target"], rows[i + 5]["return_5d"]
        assert (t is None and r5 is None) or t == pytest.approx(r5)


@pytest.mark.parametrize("tz", ["America/Sao_Paulo", "Pacific/Kiritimati"])
def test_session_time_zone_does_not_matter(spark, tz):
    # wall-clock bars around a São Paulo daylight-saving gap (2018-11-04 00:00 did not exist there)
    start = datetime(2018, 10, 20, 0, 30)
    rows = [(start + timedelta(days=i), 1.0, 1.0, 1.0, float(10 + i % 7), 5.0, "T") for i in range(80)]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = spark_frame(technical_features(df, chunk_rows=64))
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        got = technical_features(df, chunk_rows=64)
        assert_same_rows(got, expected, rel=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bars_without_ticker_or_date_are_kept(spark):
    bars = spark.createDataFrame(
        [(None, "A", 1.0), ("2024-01-02", None, 2.0), ("2024-01-02", "A", 3.0)], "day string, ticker string, close double"
    ).selectExpr("cast(day as timestamp_ntz) as date", "close as open", "close as high", "close as low", "close", "close as volume", "ticker")
    from barsmith.operators.features import technical_features

    assert technical_features(bars).count() == 3
