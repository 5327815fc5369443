"""Per-ticker CSV files on disk: header matching, rejects, and the file sinks.

The files and prices are made up for the tests.
"""

import os
from datetime import datetime

from pyspark.sql import functions as F

from barsmith.plans.files import scan_folder
from barsmith.schemas import BAR_SCHEMA
from barsmith.sinks import files
from barsmith.sources import bar_files

FILES = {
    "data/raw/eod/AAAA3.csv": "date,open,high,low,close,volume\n2024-01-02 10:00:00,1,2,0.5,1.5,100\n2024-01-03 10:00:00,,,,,\n",
    "data/raw/eod/BBBB4.csv": "Date,Open,High,Low,Close,Volume\r\n2024-01-02 10:00:00,3,4,2,3.5,100.0\r\n",
    "data/raw/eod/CCCC3.csv": "date,close,open,high,low,volume\n2024-01-02 10:00:00,9,8,10,7,5\n",
    "data/raw/eod/DDDD3.csv": "date,open,high,low,close\n2024-01-02 14:55:40,1,1,1,1\n",
    "data/raw/eod/EEEE3.csv": "date,open,high,low,close,volume,adj_close\n2024-01-02 10:00:00,1,1,1,1,7,0.9\n",
    "data/raw/eod/FFFF3.csv": "date,open,high,low,close,volume\n2024-01-02 10:00:00,1,1,1,1,7\n2024-01-03 10:00:00,x,1,1,1,7\n2024-01-04,1,1,1,1,7\n",
    "data/raw/eod/GGGG3.csv": "date,open,high,low,close,volume\n",
    "data/raw/eod/HHHH3.txt": "notes\n",
    "data/raw/eod/archive/IIII3.csv": "date,open,high,low,close,volume\n2024-01-02 10:00:00,1,1,1,1,1\n",
}


def write_files(root):
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)


def test_folder_scan_matches_headers_and_rejects_bad_files(spark, scratch_dir):
    write_files(scratch_dir)
    lines = bar_files.read_bar_lines(spark, scratch_dir)
    assert {r["file_path"] for r in lines.select("file_path").distinct().collect()} == {
        p for p in FILES if p.endswith(".csv") and "archive" not in p
    }
    bars = scan_folder(spark, lines, os.path.join(scratch_dir, "rejects"))
    got = {(r["ticker"], r["date"]): r for r in bars.collect()}
    assert set(t for t, _ in got) == {"AAAA3", "BBBB4", "CCCC3", "DDDD3", "EEEE3"}
    c = got[("CCCC3", datetime(2024, 1, 2, 10))]
    assert (c["open"], c["high"], c["low"], c["close"], c["volume"]) == (8, 10, 7, 9, 5)
    assert got[("DDDD3", datetime(2024, 1, 2, 14, 55, 40))]["volume"] is None
    assert got[("BBBB4", datetime(2024, 1, 2, 10))]["volume"] == 100.0
    empty = got[("AAAA3", datetime(2024, 1, 3, 10))]
    assert all(empty[c] is None for c in ["open", "high", "low", "close", "volume"])
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects")).collect()
    assert [(r["ticker"], r["bad_lines"], r["first_bad_line"]) for r in rejects] == [("FFFF3", 2, 3)]


def test_headers_are_lower_cased(spark, scratch_dir):
    write_files(scratch_dir)
    lines = bar_files.read_bar_lines(spark, scratch_dir)
    got = {r["file_path"]: r["columns"] for r in bar_files.normalize_headers(lines).collect()}
    assert got["data/raw/eod/BBBB4.csv"] == ["date", "open", "high", "low", "close", "volume"]


def test_combined_csv_round_trip_and_empty_input(spark, scratch_dir):
    rows = [
        (datetime(2024, 1, 2, 10), 1.25, None, 0.5, 1.0, 100.0, "AAAA3"),
        (datetime(2024, 1, 2, 14, 55, 40), 0.0001, 2.0, 0.5, 1.0, None, "abcd3"),
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    path = os.path.join(scratch_dir, "combined")
    assert files.write_combined_csv(df, path)
    assert sorted(files.read_combined_csv(spark, path).collect()) == sorted(df.collect())
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "date,open,high,low,close,volume,ticker"
    empty_path = os.path.join(scratch_dir, "empty")
    assert not files.write_combined_csv(df.limit(0), empty_path)
    assert not os.path.exists(empty_path)


def test_refresh_replaces_only_present_tickers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_ticker")
    d = datetime(2024, 1, 2, 10)
    first = spark.createDataFrame(
        [(d, 1.0, 1.0, 1.0, 1.0, 1.0, "AAAA3"), (d, 2.0, 2.0, 2.0, 2.0, 2.0, "BBBB4")], BAR_SCHEMA
    )
    files.write_bars_by_ticker(first, path)
    b_dir = os.path.join(path, "ticker=BBBB4")
    before = {f: open(os.path.join(b_dir, f), "rb").read() for f in os.listdir(b_dir)}
    refresh = spark.createDataFrame([(d, 9.0, 9.0, 9.0, 9.0, None, "AAAA3")], BAR_SCHEMA)
    files.write_bars_by_ticker(refresh, path)
    after = {f: open(os.path.join(b_dir, f), "rb").read() for f in os.listdir(b_dir)}
    assert before == after
    got = {r["ticker"]: (r["close"], r["volume"]) for r in files.read_bars_by_ticker(spark, path).collect()}
    assert got == {"AAAA3": (9.0, None), "BBBB4": (2.0, 2.0)}


def test_parse_bar_timestamps_rejects_impossible_dates(spark):
    lines = spark.createDataFrame(
        [("data/raw/eod/A.csv", 2, "2024-02-30 10:00:00,1"), ("data/raw/eod/A.csv", 3, "2024-02-28 10:00:00\r"),
         ("data/raw/eod/A.csv", 4, "20240228"), ("data/raw/eod/A.csv", 5, "2024-02-28 10:00:61,1")],
        "file_path string, line_no int, line string",
    )
    got = {r["line_no"]: r["date"] for r in bar_files.parse_bar_timestamps(lines).collect()}
    assert got == {2: None, 3: datetime(2024, 2, 28, 10), 4: None, 5: None}
    assert lines.filter(F.col("line_no") > 0).count() == 4


def test_number_fields_hold_numbers_only(spark):
    from barsmith.sources.bar_files import parse_bar_lines

    # made-up lines
    text = ["date,close", "2024-01-02 10:00:00,1.5", "2024-01-03 10:00:00,12d", "2024-01-04 10:00:00,NaN", "2024-01-05 10:00:00,-2e1"]
    lines = spark.createDataFrame([("a/X.csv", i + 1, t) for i, t in enumerate(text)], "file_path string, line_no int, line string")
    assert [r.malformed for r in parse_bar_lines(lines).orderBy("line_no").collect()] == [False, True, True, False]


def test_spaces_in_tickers_survive_csv(spark, scratch_dir):
    from barsmith.sinks import files

    bars = spark.sql("select timestamp_ntz'2024-01-02 10:00:00' as date, 1d as open, 1d as high, 1d as low, 1d as close, 1d as volume, 'AB ' as ticker")
    files.write_combined_csv(bars, f"{scratch_dir}/panel")
    assert files.read_combined_csv(spark, f"{scratch_dir}/panel").first().ticker == "AB "
