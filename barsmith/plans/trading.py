"""Jobs on split-adjusted bars: the bars themselves, a tuned trading rule, simulated trades and portfolio risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import trading
from barsmith.operators.features import feature_frame, feature_view
from barsmith.plans.features import FEATURE_SQL_BODY
from barsmith.sources.tables import read_table, store

#: Latest calendar days on which trading rules are tested.
TEST_DAYS = 60


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's bars on each ticker's newest price scale, stored."""
    return store(trading.adjust_for_splits(read_table(spark, data_dir, "training_panel")), "adjusted_bars")


def adjust_for_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars before an unadjusted split or grouping, rescaled so that returns and averages are not distorted."""
    return trading.adjust_for_splits(read_table(spark, data_dir, "training_panel"))


def optimize_crossover_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's best pair of moving averages, chosen on earlier days and checked on the latest 60.

    The returns of every ticker and rule are written as a table.
    """
    bars = adjusted_bars(spark, data_dir)
    days = bars.select(F.to_date("date").alias("day")).distinct().orderBy(F.desc("day")).limit(TEST_DAYS)
    test_from = days.agg(F.min("day")).first()[0]
    return trading.best_rules(store(trading.rule_returns(bars, test_from), "rule_returns"))


def simulate_rsi_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of buying below an RSI of 30 and selling above 70 or after a loss of a tenth."""
    features = feature_frame(adjusted_bars(spark, data_dir), select_one_per_key=False)
    return trading.simulate_trades(features.select("ticker", "date", "close", "rsi"))


def portfolio_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each ticker moves with an equally weighted portfolio, and its share of the portfolio's risk."""
    bars = adjusted_bars(spark, data_dir)
    daily = bars.groupBy("ticker", F.to_date("date").alias("day")).agg(F.max_by(F.struct(*bars.columns), "date").alias("bar"))
    returns = feature_view(daily.select("bar.*"), ["return_1d"], select_one_per_key=False)
    returns = returns.select("ticker", F.to_date("date").alias("day"), F.col("return_1d").alias("r"))
    return trading.portfolio_risk(store(returns, "daily_returns"))


_ADJUSTED_SQL_BODY = FEATURE_SQL_BODY.split("filled AS (")[0].replace("bar_panel", "training_panel") + """
known AS (
  SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM sel),
jumps AS (
  SELECT *, CASE WHEN close > 0 AND (close >= 2 * previous OR close <= previous / 2) THEN close / previous END AS ratio
  FROM known),
factors AS (
  SELECT *, coalesce(product(ratio) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM jumps),
adjusted AS (
  SELECT date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
         volume / factor AS volume, ticker, factor
  FROM factors)
"""

ADJUST_FOR_SPLITS_SQL = _ADJUSTED_SQL_BODY + "SELECT * FROM adjusted"

OPTIMIZE_CROSSOVER_RULE_SQL = _ADJUSTED_SQL_BODY + """,
days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM adjusted ORDER BY day DESC LIMIT 60),
filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS c,
         CAST(date AS DATE) >= (SELECT min(day) FROM days) AS test
  FROM adjusted),
lengths AS (SELECT unnest([5, 10, 21, 50, 100]) AS n),
grown AS (
  SELECT *, coalesce(c / nullif(lag(c) OVER w, 0), 1) AS g, row_number() OVER w AS i
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)),
averages AS (
  SELECT a.ticker, a.i, n, round(avg(b.close), 6) AS sma
  FROM grown a CROSS JOIN lengths JOIN grown b ON b.ticker = a.ticker AND b.i BETWEEN a.i - n + 1 AND a.i
  GROUP BY a.ticker, a.i, n HAVING count(b.close) = n),
held AS (
  SELECT f.ticker, f.i + 1 AS i, f.n AS fast, s.n AS slow
  FROM averages f JOIN averages s ON f.ticker = s.ticker AND f.i = s.i AND f.n < s.n AND f.sma > s.sma),
rules AS (SELECT f.n AS fast, s.n AS slow FROM lengths f JOIN lengths s ON f.n < s.n),
earned AS (
  SELECT g.ticker, r.fast, r.slow,
         coalesce(product(g) FILTER (WHERE h.i IS NOT NULL AND NOT test), 1) - 1 AS train_return,
         coalesce(product(g) FILTER (WHERE h.i IS NOT NULL AND test), 1) - 1 AS test_return,
         coalesce(product(g) FILTER (WHERE test), 1) - 1 AS hold_return
  FROM grown g CROSS JOIN rules r
  LEFT JOIN held h ON h.ticker = g.ticker AND h.i = g.i AND h.fast = r.fast AND h.slow = r.slow
  GROUP BY g.ticker, r.fast, r.slow)
SELECT ticker, fast, slow, train_return, test_return, hold_return FROM earned
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(train_return, 6) DESC, fast, slow) = 1
"""

PORTFOLIO_RISK_REPORT_SQL = _ADJUSTED_SQL_BODY + """,
daily AS (
  SELECT *, CAST(date AS DATE) AS day FROM adjusted
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(date AS DATE) ORDER BY date DESC) = 1),
filled AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS c FROM daily),
returns AS (
  SELECT ticker, day, c / nullif(lag(c) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r FROM filled),
portfolio AS (SELECT day, avg(r) AS m, count(r) AS n FROM returns WHERE r IS NOT NULL GROUP BY day),
tickers AS (SELECT DISTINCT ticker FROM returns WHERE r IS NOT NULL),
every_day AS (
  SELECT t.ticker, p.m, r.r, coalesce(r.r / p.n, 0) AS x
  FROM tickers t CROSS JOIN portfolio p LEFT JOIN returns r ON r.ticker = t.ticker AND r.day = p.day)
SELECT ticker, count(r) AS days,
       covar_pop(r, m) / nullif(var_pop(m) FILTER (WHERE r IS NOT NULL), 0) AS beta,
       covar_pop(x, m) / nullif(var_pop(m), 0) AS risk_share
FROM every_day GROUP BY ticker
"""
