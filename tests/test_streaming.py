"""Streaming upsert and outcome counts over landed files, with a stop and restart.

The responses are made up for the tests.
"""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barsmith.operators.merge import latest_bar_per_key
from barsmith.sources import quotes
from barsmith.streaming import quotes_stream
from barsmith.streaming.quotes_stream import RESPONSE_SCHEMA

T0 = datetime(2024, 3, 1, 12, 0, 0)


def body(close, volume):
    bars = [{"date": 1709294400 + 86400 * k, "open": 1.0, "high": 2.0, "low": 0.5, "close": close + k, "volume": volume} for k in range(3)]
    return json.dumps({"results": [{"historicalDataPrice": bars}]})


def landed_rows():
    rows = []
    for i in range(12):
        requested = T0 + timedelta(hours=i % 5)
        landed = T0 + timedelta(hours=i)
        status = 429 if i % 4 == 3 else 200
        rows.append((i, "AB" + str(i % 2), requested, landed, status, body(10.0 + i, 100.0 * i)))
    rows.append(rows[5])  # a copy landing in the same file
    return rows


def test_stream_restart_matches_batch(spark, scratch_dir):
    rows = landed_rows()
    all_rows = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "bars")
    counts = os.path.join(scratch_dir, "counts")
    for wave in (rows[:6], rows[6:]):
        spark.createDataFrame(wave, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        q1 = quotes_stream.start_bar_upsert(spark, landing, table, os.path.join(scratch_dir, "ck1"))
        q1.awaitTermination()
        q2 = quotes_stream.start_outcome_counts(spark, landing, counts, os.path.join(scratch_dir, "ck2"))
        q2.awaitTermination()
    expected = latest_bar_per_key(quotes.decode_payloads(all_rows)).collect()
    got = quotes_stream.read_bar_table(spark, table).collect()
    assert sorted(got) == sorted(expected)
    # the same input again adds nothing
    q = quotes_stream.start_bar_upsert(spark, landing, table, os.path.join(scratch_dir, "ck1"))
    q.awaitTermination()
    assert sorted(quotes_stream.read_bar_table(spark, table).collect()) == sorted(expected)
    classified = quotes.classify_responses(all_rows)
    batch = classified.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "outcome").agg(
        F.count(F.lit(1)).alias("responses")
    )
    assert sorted(quotes_stream.read_outcome_counts(spark, counts).collect()) == sorted(batch.collect())


def test_price_alerts_do_not_depend_on_landing_order(spark, scratch_dir):
    day = datetime(2024, 3, 4)

    def response(i, ticker, hour, closes, days_back=0):
        # made-up bars at 13:00 UTC, the last of them on the day of the request unless days_back says otherwise
        at = [day + timedelta(days=k - len(closes) + 1 - days_back, hours=13) for k in range(len(closes))]
        bars = [{"date": int((t - datetime(1970, 1, 1)).total_seconds()), "close": c} for t, c in zip(at, closes)]
        return i, ticker, F.to_timestamp(F.lit(f"{day + timedelta(hours=hour)} UTC")), json.dumps({"results": [{"historicalDataPrice": bars}]})

    rows = [
        response(1, "A", 14, [100.0, 98.0]),  # not enough
        response(2, "A", 15, [100.0, None, 97.0]),  # exactly 3%, over a missing close
        response(3, "A", 16, [100.0, 90.0]),
        response(4, "A", 26, [100.0, 95.0]),  # next day in UTC, the same day at the exchange
        response(5, "B", 15, [100.0, 50.0], days_back=1),  # an old bar
        response(6, "C", 15, [50.0]),
    ]
    frames = [
        spark.range(1).select(
            F.lit(i).cast("bigint").alias("response_id"), F.lit(t).alias("ticker"), at.alias("requested_at"),
            at.alias("landed_at"), F.lit(200).alias("status"), F.lit(body).alias("body"),
        )
        for i, t, at, body in rows
    ]
    found = []
    for name, order in (("forward", frames), ("backward", frames[::-1] + frames[2:3])):
        landing, table, saved = (os.path.join(scratch_dir, name, part) for part in ("landing", "table", "saved"))
        for wave in (order[:3], order[3:]):
            for frame in wave:
                frame.write.mode("append").parquet(landing)
            quotes_stream.start_price_alerts(spark, landing, table, saved, files_per_batch=2).awaitTermination()
        found.append(quotes_stream.read_price_alerts(spark, table).collect())
    assert found[0] == found[1] and len(found[0]) == 1
    alert = found[0][0]
    assert (alert.ticker, alert.day, alert.response_id) == ("A", day.date(), 2)
    assert (round(alert.change, 9), round(alert.worst_change, 9)) == (-0.03, -0.1)
