"""Quote-response outcomes, decoding and latest-wins merges on hand-built responses.

All response bodies, tickers and prices here are made up for the tests.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barsmith.operators.merge import latest_bar_per_key, merge_bar_history
from barsmith.sources import quotes
from barsmith.streaming.quotes_stream import RESPONSE_SCHEMA

T0 = datetime(2024, 1, 2, 12, 0, 0)
BAR = {"date": 1760706000, "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 100}


def body(bars, extra_results=None):
    results = [{"symbol": "X", "historicalDataPrice": bars}] + (extra_results or [])
    return json.dumps({"results": results, "requestedAt": "now"})


CASES = [
    ("transport_error", None, None),
    ("auth_error", 401, '{"error": "no"}'),
    ("rate_limited", 429, None),
    ("http_error", 503, "<html>busy</html>"),
    ("bad_json", 200, '{"results": [{"historicalDataPrice": [{"date": 1'),
    ("bad_json", 200, None),
    ("no_results", 200, '{"results": []}'),
    ("no_results", 200, '{"other": 1}'),
    ("no_history", 200, '{"results": [{"symbol": "X"}]}'),
    ("no_history", 200, '{"results": [{"historicalDataPrice": null}]}'),
    ("empty_frame", 200, body([{}, {}])),
    ("no_ohlcv", 200, body([{"date": 1760706000, "adjustedClose": 1.0}])),
    ("bad_data", 200, body([BAR, {"open": 1.0}])),
    ("bad_data", 200, body([{**BAR, "date": "2025-10-17"}])),
    ("bad_data", 200, body([{**BAR, "date": 1760706000.5}])),
    ("bad_data", 200, body([BAR, 7])),
    ("ok", 200, body([BAR, {"date": 1516021200, "open": None, "close": 2.0, "volume": 5.0}], [{"historicalDataPrice": []}])),
]


@pytest.fixture()
def responses(spark):
    rows = [
        (i, "ABCD3", T0, T0, status, text)
        for i, (_, status, text) in enumerate(CASES)
    ]
    rows.append(rows[-1])  # the same response landed twice
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_each_response_gets_its_outcome(responses):
    got = {r["response_id"]: (r["outcome"], r["error_class"]) for r in quotes.classify_responses(responses).collect()}
    assert len(got) == len(CASES)
    for i, (expected, _, _) in enumerate(CASES):
        assert got[i][0] == expected, (i, got[i], expected)
        assert got[i][1] == quotes.ERROR_CLASS.get(expected)


def test_decode_uses_first_result_and_exchange_time(spark, responses):
    for tz in ["UTC", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows = sorted(quotes.decode_payloads(responses).collect(), key=lambda r: r["date"])
        assert [r["date"] for r in rows] == [datetime(2018, 1, 15, 11, 0), datetime(2025, 10, 17, 10, 0)]
        assert rows[0]["open"] is None and rows[0]["close"] == 2.0 and rows[0]["high"] is None
        assert rows[1]["volume"] == 100.0
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_project_ohlcv_lists_present_keys(spark, responses):
    got = {r["response_id"]: (r["kept"], r["has_ohlcv"]) for r in quotes.ohlcv_keys_present(responses).collect()}
    assert got[len(CASES) - 1] == (["open", "high", "low", "close", "volume"], True)
    assert got[11] == ([], False)
    assert 0 not in got and 4 not in got


def test_bar_epochs_are_whole_numbers(responses):
    epochs = {r["epoch_seconds"] for r in quotes.bar_epochs(responses).collect()}
    assert epochs == {1760706000, 1516021200}


def _bars(spark, rows):
    return spark.createDataFrame(
        rows,
        "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
        "volume double, response_id bigint, requested_at timestamp",
    )


def test_latest_response_wins_whatever_the_order(spark):
    d = datetime(2024, 1, 2, 10)
    rows = [
        ("A", d, 1.0, 1.0, 1.0, 1.0, 10.0, 1, datetime(2024, 1, 3)),
        ("A", d, 1.0, 1.0, 1.0, 1.0, 20.0, 2, datetime(2024, 1, 5)),
        ("A", d, 1.0, 1.0, 1.0, 1.0, 30.0, 3, datetime(2024, 1, 4)),
        ("A", d, 1.0, 1.0, 1.0, 1.0, None, 4, datetime(2024, 1, 5)),
    ]
    out = latest_bar_per_key(_bars(spark, rows)).collect()
    assert len(out) == 1 and out[0]["response_id"] == 4 and out[0]["volume"] is None
    first, later = _bars(spark, rows[:2]), _bars(spark, rows[2:])
    merged = merge_bar_history(latest_bar_per_key(first), later)
    assert merged.collect() == out
    again = merge_bar_history(merged, later)
    assert again.collect() == out


def test_copies_count_once_in_classification(responses):
    assert quotes.classify_responses(responses).count() == len(CASES)
    assert quotes.classify_responses(responses).filter(F.col("outcome") == "ok").count() == 1


def test_approx_summary_counts_bars_exactly_and_estimates_closely(spark, sf001):
    from barsmith.plans.ingest import approx_panel_summary_job
    from barsmith.sources.tables import read_table

    responses = read_table(spark, sf001, "quote_responses")
    got = approx_panel_summary_job(spark, sf001).collect()[0]
    bars = quotes.decode_payloads(responses)
    exact = bars.agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("ticker").alias("t"),
        F.count_distinct("date").alias("d"),
        F.count_distinct("ticker", "date").alias("k"),
    ).collect()[0]
    assert got["bars"] == exact["bars"]
    for est, true in [("tickers_est", "t"), ("dates_est", "d"), ("keys_est", "k")]:
        assert abs(got[est] - exact[true]) <= 0.05 * exact[true]


def test_text_after_a_json_value_is_bad_json(spark):
    # made-up bodies
    bodies = ['{"results": []} x', '{"results": []}', '{"results": []}, 1', "", None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id int, status int, body string")
    from barsmith.sources import quotes

    found = quotes.parse_responses(rows).withColumn("outcome", quotes.outcome_column()).orderBy("response_id")
    assert [r.outcome for r in found.collect()] == ["bad_json", "no_results", "bad_json", "bad_json", "bad_json"]
