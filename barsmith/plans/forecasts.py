"""What a trained ensemble is used for: daily signals, a backtest, cross-validation and feature importance.

All jobs use the ensemble trained on ``training_panel``, which holds several years of
bars, and train it first when that has not been done for the panel as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.models import ensemble as ens
from barsmith.operators import clean, merge, splits
from barsmith.operators.features import technical_features
from barsmith.plans.training import N_FOLDS, SKIP_DAYS, VALID_DAYS, trained_on_history
from barsmith.schemas import BAR_COLUMNS
from barsmith.sinks import files
from barsmith.sources import quotes
from barsmith.sources.tables import read_table, store


def _complete_rows(spark: SparkSession, model_dir: str, split: str) -> DataFrame:
    """The rows without NULLs that the ensemble saw on ``split`` dates, with the date's train_idx."""
    rows = clean.drop_incomplete_rows(files.read_feature_store(spark, f"{model_dir}/features"))
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    return rows.join(calendar.filter(F.col("split") == split).select("date", "train_idx"), "date")


def newest_signals(spark: SparkSession, bars: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the next five bars of each ticker from its newest bar.

    ``bars`` has one bar per ticker and date. Returns ticker, date, close and prediction,
    which is NULL where the ticker's history is too short or too patchy for a feature.
    """
    manifest, models = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    features, shown = manifest["features"], ["ticker", "date", "close"]
    rows = technical_features(bars, select_one_per_key=False).select(*shown, *features)
    # one row per ticker is left, so the partial maxima are all that is shuffled
    newest = rows.groupBy("ticker").agg(F.max_by(F.struct(*shown, *features), "date").alias("bar")).select("bar.*")
    newest = store(newest, "newest_bars")
    whole = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    scored = ens.predict_mean(models, features, newest.filter(whole), shown).select(*shown, "prediction")
    unscored = newest.filter(~whole).select(*shown, F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(unscored)


def daily_signal_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quotes of the tracked tickers become bars, features and a forecast per ticker, written as a table.

    Of several bars on one calendar day the one requested last counts.
    """
    tracked = read_table(spark, data_dir, "tickers").select("ticker").distinct()
    responses = read_table(spark, data_dir, "quote_responses").join(tracked, "ticker", "left_semi")
    bars = merge.latest_bar_per_day(quotes.decode_payloads(responses, dedupe=False)).select(*BAR_COLUMNS)
    return store(newest_signals(spark, store(bars, "daily_bars"), trained_on_history(spark, data_dir)), "signals")


def pick_highest(scored: DataFrame, parts: int = 5) -> DataFrame:
    """Mark with ``picked`` each date's highest predictions, one in ``parts`` rounded up; ties go to the smaller ticker."""
    by_date = Window.partitionBy("date")
    place = F.row_number().over(by_date.orderBy(F.desc("prediction"), "ticker"))
    return scored.withColumn("picked", place <= F.ceil(F.count(F.lit(1)).over(by_date) / parts))


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation date, the mean 5-bar return of the best-forecast fifth of tickers and of all tickers.

    Returns are without costs, and those of neighbouring dates overlap. The picked
    positions are written as a table.
    """
    model_dir = trained_on_history(spark, data_dir)
    manifest, models = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    valid = _complete_rows(spark, model_dir, "valid")
    scored = ens.predict_mean(models, manifest["features"], valid, ["date", "ticker", "target"])
    positions = store(pick_highest(scored), "backtest_positions")
    return positions.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if("picked").alias("picks"),
        F.avg(F.when(F.col("picked"), F.col("target"))).alias("picked_return"),
        F.avg("target").alias("market_return"),
    )


def cross_validate_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, how well the members that never saw its dates forecast them, beside repeating the last 5-bar return.

    Every training row's forecast is written as a table.
    """
    model_dir = trained_on_history(spark, data_dir)
    manifest, models = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    fold = F.pmod("train_idx", F.lit(N_FOLDS)).cast("int")
    rows = store(_complete_rows(spark, model_dir, "train").withColumn("fold", fold), "left_out_rows")
    kept = ["fold", "date", "ticker", "target"]
    forecasts = []
    for k in range(N_FOLDS):
        unseen = [model for m, model in zip(manifest["members"], models) if m["fold"] == k]
        naive = rows.filter(F.col("fold") == k).withColumn("naive", F.col("return_5d"))
        forecasts.append(ens.predict_mean(unseen, manifest["features"], naive, [*kept, "naive"]))
    scored = store(reduce(DataFrame.unionByName, forecasts), "left_out_forecasts")
    dates = scored.groupBy("fold").agg(F.count_distinct("date").alias("n_dates"))
    r2 = splits.weighted_r2_by(scored, "fold").withColumnRenamed("n", "n_rows")
    naive = splits.weighted_r2_by(scored, "fold", p="naive").select("fold", F.col("r2").alias("naive_r2"))
    return dates.join(r2, "fold").join(naive, "fold").select("fold", "n_dates", "n_rows", "r2", "naive_r2")


def member_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the squared error that a member's splits remove, and the mean over all members."""
    manifest, models = ens.load_ensemble(spark, f"{trained_on_history(spark, data_dir)}/ensemble")
    shares = {m["name"]: model.featureImportances.toArray().tolist() for m, model in zip(manifest["members"], models)}
    shares["ensemble"] = [sum(s) / len(models) for s in zip(*shares.values())]
    rows = [(m, i + 1, f, s[i]) for m, s in shares.items() for i, f in enumerate(manifest["features"])]
    return spark.createDataFrame(rows, "member string, position int, feature string, importance double")
