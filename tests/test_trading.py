"""Split adjustment, trading rules, simulated trades and portfolio risk, on made-up bars and against SQL."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.operators import trading
from barsmith.plans import trading as jobs
from barsmith.schemas import BAR_SCHEMA
from tests.compare import assert_same_rows, duckdb_frame

START = datetime(2024, 1, 30)


def panel(spark, closes: dict[str, list]):
    """One bar a day per ticker, with the given closes."""
    rows = [
        (START + timedelta(days=i), c, c, c, c, 100.0, ticker) for ticker, series in closes.items() for i, c in enumerate(series)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.adjust_for_splits_job, jobs.ADJUST_FOR_SPLITS_SQL),
        (jobs.optimize_crossover_rule_job, jobs.OPTIMIZE_CROSSOVER_RULE_SQL),
        (jobs.portfolio_risk_report_job, jobs.PORTFOLIO_RISK_REPORT_SQL),
    ],
)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_frame(sf001, sql), rel=1e-7)


def test_splits_are_undone_across_gaps_and_months(spark):
    # a split 1:4 over a missing and a zero close, then a grouping 3:1 in the next month
    bars = panel(spark, {"A": [40.0, 44.0, None, 0.0, 11.0, 12.0, 36.0, 35.0], "B": [5.0, 6.0], None: [1.0, 2.0]})
    rows = trading.adjust_for_splits(bars).orderBy("ticker", "date").collect()
    found = {t: [(r.close, r.factor, r.volume) for r in rows if r.ticker == t] for t in ("A", "B", None)}
    assert [c for c, _, _ in found["A"]] == pytest.approx([30.0, 33.0, None, 0.0, 33.0, 36.0, 36.0, 35.0])
    assert [f for _, f, _ in found["A"]] == pytest.approx([0.75, 0.75, 0.75, 0.75, 3.0, 3.0, 1.0, 1.0])
    assert found["A"][0][2] == pytest.approx(100 / 0.75)
    assert found["B"] == [(5.0, 1.0, 100.0), (6.0, 1.0, 100.0)]
    assert [c for c, _, _ in found[None]] == [2.0, 2.0]
    assert trading.adjust_for_splits(bars.limit(0)).isEmpty()


def test_rules_do_not_depend_on_how_a_series_is_cut(spark):
    closes = [50 + 9 * math.sin(i / 9) + 4 * math.cos(i / 3) for i in range(420)]
    bars, day = panel(spark, {"A": closes, "B": closes[::-1]}), (START + timedelta(days=300)).date()
    whole = trading.rule_returns(bars, day).orderBy("ticker", "fast", "slow").collect()
    cut = trading.rule_returns(bars, day, chunk_rows=110).orderBy("ticker", "fast", "slow").collect()
    assert len(whole) == 20 and any(r.train_return > 0 for r in whole)
    for a, b in zip(whole, cut):
        assert tuple(a) == pytest.approx(tuple(b))


def test_trades_end_at_a_stop_or_on_recovery(spark):
    steps = [  # close, rsi
        (10.0, None), (10.0, 29.0), (9.5, 20.0), (None, 90.0), (9.0, 80.0),  # a loss of a tenth comes first
        (8.0, 25.0), (8.8, 71.0), (8.9, 10.0), (9.0, 70.0),  # recovery, then a trade that stays open
    ]
    rows = [(t, START + timedelta(days=i), c, r) for t in ("A", "B") for i, (c, r) in enumerate(steps)]
    rows += [("C", START, 0.0, 10.0), ("C", START + timedelta(days=1), 5.0, 30.0)]
    bars = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, close double, rsi double")
    found = trading.simulate_trades(bars).orderBy("ticker", "entry_date").collect()
    assert [r.ticker for r in found] == ["A"] * 3 + ["B"] * 3
    for trades in (found[:3], found[3:]):
        assert [(r.entry_date - START).days for r in trades] == [1, 5, 7]
        assert [r.exit_date and (r.exit_date - START).days for r in trades] == [4, 6, None]
        assert [r.reason for r in trades] == ["stop", "recovery", "open"]
        assert [r.trade_return for r in trades] == pytest.approx([-0.1, 0.1, None])
    assert trading.simulate_trades(bars.limit(0)).isEmpty()


def test_simulated_trades_follow_the_adjusted_bars(spark, sf001):
    trades = jobs.simulate_rsi_trades_job(spark, sf001)
    closes = jobs.adjusted_bars(spark, sf001).select("ticker", F.col("date").alias("entry_date"), "close")
    joined = trades.join(closes, ["ticker", "entry_date"])
    assert joined.count() == trades.count() > 0
    assert joined.filter("abs(close - entry_price) > 1e-9 or exit_date <= entry_date").isEmpty()


def test_risk_of_a_lone_ticker_and_of_flat_prices(spark):
    rows = [("A", i, r) for i, r in enumerate([0.1, -0.2, 0.05])]
    returns = spark.createDataFrame(rows, "ticker string, day int, r double")
    only = trading.portfolio_risk(returns).first()
    assert (only.days, only.beta, only.risk_share) == (3, pytest.approx(1), pytest.approx(1))
    flat = trading.portfolio_risk(returns.withColumn("r", F.lit(0.0))).first()
    assert (flat.days, flat.beta, flat.risk_share) == (3, None, None)
    assert trading.portfolio_risk(returns.limit(0)).isEmpty()
