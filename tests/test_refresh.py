"""Incremental feature refresh: only changed tickers' buckets are rewritten, and the
result equals a full recompute. Tickers and prices are made up for the tests."""

import os
from datetime import datetime, timedelta

from barsmith.operators.features import technical_features
from barsmith.operators.merge import changed_tickers
from barsmith.plans.ingest import merge_into_history, read_history, start_history
from barsmith.plans.refresh import build_store, refresh_store
from barsmith.schemas import FEATURE_TABLE_COLUMNS
from tests.compare import assert_same_rows, spark_frame

SCHEMA = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "volume double, response_id bigint, requested_at timestamp"
)


def history(spark, tickers, n, bump=None):
    rows = []
    for t in tickers:
        for i in range(n):
            close = 10.0 + (i * 7 + len(t)) % 11
            if bump and t == bump[0] and i == bump[1]:
                close += 100.0
            rows.append((t, datetime(2023, 1, 2, 10) + timedelta(days=i), close, close, close, close, 100.0, 1, datetime(2023, 6, 1)))
    return spark.createDataFrame(rows, SCHEMA)


def bucket_files(store):
    out = {}
    for d in sorted(os.listdir(store)):
        if d.startswith("ticker_bucket="):
            path = os.path.join(store, d)
            out[d] = {f: open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".parquet")}
    return out


def test_refresh_touches_only_changed_buckets(spark, scratch_dir):
    tickers = [f"T{i:03d}" for i in range(20)]
    before = history(spark, tickers, 80)
    after = history(spark, tickers, 80, bump=("T007", 60))
    store = os.path.join(scratch_dir, "store")
    build_store(before, store)
    files_before = bucket_files(store)
    changed = refresh_store(spark, changed_tickers(before, after), after, store)
    assert changed == 1
    files_after = bucket_files(store)
    differing = [b for b in files_before if files_before[b] != files_after.get(b)]
    assert len(differing) == 1
    got = spark.read.parquet(store).select(*FEATURE_TABLE_COLUMNS)
    full = technical_features(after.select("date", "open", "high", "low", "close", "volume", "ticker"))
    assert_same_rows(got, spark_frame(full), rel=1e-12)
    assert refresh_store(spark, changed_tickers(after, after), after, store) == 0


def test_merge_rewrites_only_touched_months(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    start_history(history(spark, ["A", "B"], 80), path)
    month_files = lambda: {m: sorted(os.listdir(os.path.join(path, m))) for m in os.listdir(path) if m.startswith("month=")}
    before = month_files()
    assert len(before) == 3
    newer = datetime(2023, 6, 2)
    landed = [
        ("A", datetime(2023, 2, 1, 10), 1.0, 1.0, 1.0, 1.0, 1.0, 2, newer),
        ("B", datetime(2023, 2, 1, 10), 9.0, 9.0, 9.0, 9.0, 9.0, 0, datetime(2023, 5, 1)),  # an older response
    ]
    landed = spark.createDataFrame(landed, SCHEMA)
    assert [r.ticker for r in merge_into_history(spark, landed, path).collect()] == ["A"]
    after = month_files()
    assert [m for m in sorted(before) if before[m] != after[m]] == ["month=202302"]
    bars = sorted(read_history(spark, path).collect())
    assert len(bars) == 160 and [r.ticker for r in bars if r.response_id != 1] == ["A"]
    assert merge_into_history(spark, landed, path).isEmpty() and sorted(read_history(spark, path).collect()) == bars


def test_store_has_few_files_however_many_tasks_write_it(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        build_store(history(spark, [f"T{i:03d}" for i in range(200)], 5), path)
    finally:
        spark.conf.unset(setting)
    assert {len(files) for files in bucket_files(path).values()} == {1}
    assert spark.read.parquet(path).count() == 1000
