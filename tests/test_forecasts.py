"""Training and forecasting jobs from end to end, on a made-up panel and with few trees."""

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from barsmith.operators import clean, splits
from barsmith.operators.features import technical_features
from barsmith.plans import forecasts, training
from barsmith.schemas import BAR_SCHEMA, FEATURE_COLUMNS

SMALL = {
    "lgb": {"maxIter": 4, "stepSize": 0.3, "maxDepth": 3, "minInstancesPerNode": 5},
    "xgb": {"maxIter": 4, "stepSize": 0.3, "maxDepth": 2, "maxBins": 64},
    "cbt": {"maxIter": 4, "stepSize": 0.2, "maxDepth": 3, "subsamplingRate": 0.8},
}
START = datetime(2020, 1, 1)


def _bar(t: int, i: int) -> tuple:
    close = 50.0 + 10 * t + 8 * math.sin(i * 0.21 + t) + 3 * math.cos(i * 0.7 * (t + 1))
    return close - 0.5, close + 1, close - 1, close, 1000.0 + 10 * ((i * (t + 3)) % 17)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder of landed tables: 300 days of seven tickers, and quotes of the last 80 days of some."""
    path = str(tmp_path_factory.mktemp("landed"))
    panel = [(START + timedelta(days=i), *_bar(t, i), f"T{t}") for t in range(7) for i in range(300)]
    for table in ("bar_panel", "training_panel"):
        spark.createDataFrame(panel, BAR_SCHEMA).write.parquet(f"{path}/{table}.parquet")

    def response(n: int, ticker: str, t: int, days: range) -> tuple:
        bars = []
        for i in days:
            at = START + timedelta(days=i, hours=15)
            values = dict(zip(("open", "high", "low", "close", "volume"), _bar(t, i)))
            bars.append({"date": int((at - datetime(1970, 1, 1)).total_seconds()), **values})
        return n, ticker, START + timedelta(days=400 + n), 200, json.dumps({"results": [{"historicalDataPrice": bars}]})

    responses = [
        response(1, "T0", 0, range(220, 299)),
        response(2, "T0", 0, range(290, 300)),
        response(3, "T1", 1, range(295, 300)),  # too short for most features
        response(4, "t0", 0, range(220, 300)),  # not a tracked ticker
    ]
    schema = "response_id long, ticker string, requested_at timestamp, status int, body string"
    landed = spark.createDataFrame(responses, schema).withColumn("landed_at", F.col("requested_at"))
    landed.write.parquet(f"{path}/quote_responses.parquet")
    spark.createDataFrame([("T0",), ("T0",), ("T1",), ("T5",), (None,)], "ticker string").write.parquet(f"{path}/tickers.parquet")
    return path


@pytest.fixture(scope="module")
def complete(spark, data_dir):
    """The complete training rows with their split, computed apart from the jobs."""
    rows = clean.drop_incomplete_rows(technical_features(spark.read.parquet(f"{data_dir}/training_panel.parquet")))
    return splits.filter_by_dates(rows, splits.chronological_split(rows)).toPandas()


def test_training_saves_members_that_predict_alike_after_reload(spark, data_dir, complete):
    report = training.train_ensemble_job(spark, data_dir).collect()
    assert len(report) == 15 and {r.n_valid for r in report} == {int((complete.split == "valid").sum())}
    checked = training.ensemble_save_load_job(spark, data_dir).collect()
    assert len(checked) == 15 and all(r.max_abs_diff == 0 and r.n_features == 14 for r in checked)
    scored = training.score_saved_ensemble_job(spark, data_dir)
    assert scored.filter("prediction is null").isEmpty() and scored.count() > len(complete)


def test_changed_bars_are_trained_on_afresh(spark, data_dir, tmp_path):
    bars = spark.read.parquet(f"{data_dir}/bar_panel.parquet")
    folder = training._model_dir(spark, data_dir)
    bars.withColumn("close", F.col("close") + 1).write.parquet(f"{tmp_path}/bar_panel.parquet")
    bars.write.parquet(f"{tmp_path}/same/bar_panel.parquet")
    assert training._model_dir(spark, data_dir) == folder != training._model_dir(spark, str(tmp_path))


def test_backtest_buys_the_best_forecasts(spark, data_dir, complete):
    found = {r.date: r for r in forecasts.signal_backtest_job(spark, data_dir).collect()}
    valid = complete[complete.split == "valid"]
    assert len(found) == valid.date.nunique() == 60
    for date, rows in valid.groupby("date"):
        r = found[date.to_pydatetime()]
        assert (r.tickers, r.picks) == (len(rows), math.ceil(len(rows) / 5))
        assert r.market_return == pytest.approx(rows.target.mean())
        assert rows.target.min() - 1e-12 <= r.picked_return <= rows.target.max() + 1e-12


def test_picks_break_ties_by_ticker(spark):
    rows = [("d", t, p) for t, p in [("b", 1.0), ("a", 1.0), ("B", 1.0), ("c", 0.5), ("d", 0.1), ("e", 0.0)]]
    scored = spark.createDataFrame(rows, "date string, ticker string, prediction double")
    assert {r.ticker for r in forecasts.pick_highest(scored).filter("picked").collect()} == {"B", "a"}


def test_cross_validation_forecasts_every_training_row_once(spark, data_dir, complete):
    found = forecasts.cross_validate_ensemble_job(spark, data_dir).orderBy("fold").collect()
    train = complete[complete.split == "train"]
    order = {d: i % 5 for i, d in enumerate(sorted(train.date.unique()))}
    for r in found:
        rows = train[train.date.map(order) == r.fold]
        assert (r.n_dates, r.n_rows) == (rows.date.nunique(), len(rows)) and r.r2 <= 1
        naive = 1 - ((rows.return_5d - rows.target) ** 2).mean() / (rows.target**2).mean()
        assert r.naive_r2 == pytest.approx(naive)
    assert sum(r.n_rows for r in found) == len(train) and len(found) == 5


def test_importance_sums_to_one(spark, data_dir):
    found = forecasts.member_feature_importance_job(spark, data_dir).collect()
    assert [r.position for r in found] == list(range(1, 15)) * 16
    assert [r.feature for r in found[:14]] == FEATURE_COLUMNS and found[-1].member == "ensemble"
    for at in range(0, len(found), 14):
        assert sum(r.importance for r in found[at : at + 14]) == pytest.approx(1)


def test_signals_come_from_the_newest_bars_of_tracked_tickers(spark, data_dir):
    found = {r.ticker: r for r in forecasts.daily_signal_run_job(spark, data_dir).collect()}
    assert set(found) == {"T0", "T1"}
    assert all(r.date.date() == (START + timedelta(days=299)).date() for r in found.values())
    assert found["T0"].close == _bar(0, 299)[3] and found["T1"].prediction is None
    # the panel has the same bars, so the ensemble must say the same of them
    model_dir = training.trained_on_history(spark, data_dir)
    known = training.score_saved(spark, model_dir).filter("ticker = 'T0'").orderBy(F.desc("date")).first()
    assert found["T0"].prediction == pytest.approx(known.prediction)
