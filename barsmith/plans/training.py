"""Training and scoring jobs: date split, folds, the boosted-tree ensemble and its scores.

The training job stores, under one model folder: the feature table (warm-up
NULLs kept), the members and manifest, the per-member report and the early
stopping curves. All jobs on the same bars share that folder: what one of them has
trained, even if it was stopped, the next one does not train again.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models import ensemble as ens
from barsmith.operators import clean, narrow, splits
from barsmith.operators.features import technical_features
from barsmith.operators.profile import feature_columns_of
from barsmith.schemas import NON_FEATURE_COLUMNS
from barsmith.sinks import files
from barsmith.sources.tables import job_dir, read_table, store

SKIP_DAYS = 100
VALID_DAYS = 60
N_FOLDS = 5

_lock = threading.Lock()


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_panel")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete feature rows, stored, since the date split and its readers take them several times."""
    return store(clean.drop_incomplete_rows(technical_features(_bars(spark, data_dir))), "training_rows")


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip, train and valid roles for the training table's dates."""
    rows = clean.drop_incomplete_rows(technical_features(_bars(spark, data_dir)))
    return splits.chronological_split(store(rows.select("date").distinct(), "training_dates"), SKIP_DAYS, VALID_DAYS)


def interleaved_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five interleaved training folds sharing one validation set."""
    return splits.interleaved_folds(chronological_split_job(spark, data_dir), N_FOLDS)


def split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and rows of each fold's training and validation parts."""
    rows = _rows(spark, data_dir)
    folds = splits.interleaved_folds(splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS), N_FOLDS)
    return splits.split_summary(folds, rows)


def filter_by_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-table rows on train or valid dates, with their split."""
    rows = _rows(spark, data_dir)
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    return splits.filter_by_dates(rows, calendar).select("ticker", "date", "target", "split")


def weighted_r2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared of the naive forecast 'the next 5-bar return repeats the last one', per split."""
    rows = _rows(spark, data_dir)
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    scored = splits.filter_by_dates(rows, calendar).select(
        "split", "target", F.col("return_5d").alias("prediction"), F.lit(1.0).alias("weight")
    )
    return splits.weighted_r2_by(scored, "split")


# ---------------------------------------------------------------- training


def _training_matrix(spark: SparkSession, model_dir: str):
    """Feature names and the persisted training matrix, from the tables stored in ``model_dir``."""
    table = files.read_feature_store(spark, f"{model_dir}/features")
    rows = spark.read.parquet(f"{model_dir}/training_table")
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    features = feature_columns_of(table.columns, NON_FEATURE_COLUMNS)
    labelled = rows.join(calendar.filter(F.col("split") != "skip"), "date")
    return features, ens.assemble(labelled, features, ["ticker", "date", "target", "split", "train_idx"]).persist()


def prepare_training(spark: SparkSession, bars: DataFrame, model_dir: str):
    """Store the feature table and its complete rows in narrow types; feature names and the persisted training matrix."""
    files.write_feature_store(technical_features(bars), f"{model_dir}/features")
    rows = clean.drop_incomplete_rows(files.read_feature_store(spark, f"{model_dir}/features"))
    plan_rows = narrow.narrowing_plan(rows).collect()
    narrow.apply_narrowing(rows, plan_rows).write.mode("overwrite").parquet(f"{model_dir}/training_table")
    return _training_matrix(spark, model_dir)


def train_ensemble(spark: SparkSession, bars: DataFrame, model_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """The training job: features, split, folds x profiles, saved ensemble; per-member report.

    ``model_dir`` belongs to these bars (see ``bars_dir``). A run that was stopped goes on
    from the tables and trees it left there, and one that was finished is not repeated.
    """
    done = _state(spark, model_dir)
    if done == "trained":
        return spark.read.parquet(f"{model_dir}/report")
    if done == "prepared":
        features, assembled = _training_matrix(spark, model_dir)
    else:
        features, assembled = prepare_training(spark, bars, model_dir)
        _mark(spark, model_dir, "prepared")
    try:
        members = ens.train_members(spark, assembled, n_folds=n_folds, progress_dir=f"{model_dir}/progress")
        ens.save_ensemble(spark, ens.Ensemble(features, members), f"{model_dir}/ensemble")
        ens.members_report(spark, members).write.mode("overwrite").parquet(f"{model_dir}/report")
        valid = assembled.filter(F.col("split") == "valid")
        ens.member_predictions([(m.name, m.model) for m in members], valid).write.mode("overwrite").parquet(
            f"{model_dir}/valid_predictions"
        )
        ens.curves_report(spark, members).write.mode("overwrite").parquet(f"{model_dir}/curves")
    finally:
        assembled.unpersist()
    _mark(spark, model_dir, "trained")
    return spark.read.parquet(f"{model_dir}/report")


def _mark(spark: SparkSession, model_dir: str, state: str) -> None:
    """Record that a step of the training is finished."""
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/{state}")


def _state(spark: SparkSession, model_dir: str) -> str | None:
    """The last finished step of the training in ``model_dir``."""
    for state in ("trained", "prepared"):
        try:
            if not spark.read.parquet(f"{model_dir}/{state}").isEmpty():
                return state
        except AnalysisException:
            pass
    return None


def ensure_trained(spark: SparkSession, bars: DataFrame, model_dir: str) -> str:
    """The model folder, training the ensemble first, or what is missing of it, when it is not complete."""
    with _lock:
        train_ensemble(spark, bars, model_dir)
    return model_dir


def score_saved(spark: SparkSession, model_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the stored feature table with the saved ensemble, taking features by the manifest."""
    manifest, models = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    table = files.read_feature_store(spark, f"{model_dir}/features")
    rows = table.na.drop(how="any", subset=manifest["features"])
    scored = ens.predict_mean(models, manifest["features"], rows, ["ticker", "date", "target"])
    if out_path is None:
        return scored
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def bars_dir(spark: SparkSession, bars: DataFrame, name: str) -> str:
    """One model folder per content of the bars, so that changed bars are trained on afresh."""
    state = bars.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*bars.columns).cast("decimal(38,0)"))).first()
    return job_dir(spark, "ensemble", f"{name}#{state[0]}#{state[1]}")


def _model_dir(spark: SparkSession, data_dir: str, table: str = "bar_panel") -> str:
    return bars_dir(spark, read_table(spark, data_dir, table), f"{data_dir}/{table}")


def train_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 15-member ensemble; one report row per member."""
    return train_ensemble(spark, _bars(spark, data_dir), _model_dir(spark, data_dir))


def _trained(spark: SparkSession, data_dir: str) -> str:
    return ensure_trained(spark, _bars(spark, data_dir), _model_dir(spark, data_dir))


def trained_on_history(spark: SparkSession, data_dir: str) -> str:
    """The folder of the ensemble trained on ``training_panel``."""
    bars = read_table(spark, data_dir, "training_panel")
    return ensure_trained(spark, bars, _model_dir(spark, data_dir, "training_panel"))


def train_fold_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fold x profile member over several years of bars, scored on the validation dates."""
    return spark.read.parquet(f"{trained_on_history(spark, data_dir)}/report")


def early_stopping_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's validation loss tree by tree, up to 50 trees past its best."""
    return spark.read.parquet(f"{_trained(spark, data_dir)}/curves")


def fit_boosted_regressor(spark: SparkSession, bars: DataFrame, work_dir: str, fold: int = 0, profile: str = "lgb") -> DataFrame:
    """One member of one profile on one fold, scored on the validation dates."""
    _, assembled = prepare_training(spark, bars, work_dir)
    valid = assembled.filter(F.col("split") == "valid")
    train = assembled.filter((F.col("split") == "train") & (F.pmod(F.col("train_idx"), F.lit(N_FOLDS)) != fold))
    member = ens.fit_member(train, valid, profile, fold)
    member.n_train, member.n_valid = train.count(), valid.count()
    member.r2 = splits.weighted_r2(member.model.transform(valid)).collect()[0]["r2"]
    assembled.unpersist()
    return ens.members_report(spark, [member])


def fit_boosted_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lgb member of fold 0."""
    return fit_boosted_regressor(spark, _bars(spark, data_dir), job_dir(spark, "single_member", data_dir))


def ensemble_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete-feature row scored with the plain mean of the 15 members."""
    model_dir = _trained(spark, data_dir)
    return score_saved(spark, model_dir)


def ensemble_validation_r2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The averaged ensemble's uncentred R-squared on the validation rows."""
    model_dir = _trained(spark, data_dir)
    manifest, models = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    table = files.read_feature_store(spark, f"{model_dir}/features")
    rows = clean.drop_incomplete_rows(table)
    calendar = splits.chronological_split(rows, SKIP_DAYS, VALID_DAYS)
    valid = rows.join(calendar.filter(F.col("split") == "valid").select("date"), "date", "left_semi")
    scored = ens.predict_mean(models, manifest["features"], valid, ["target"])
    r2 = splits.weighted_r2(scored)
    return r2.select(F.col("n").alias("n_valid"), "r2")


def ensemble_save_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each saved member and compare its validation predictions with those made before saving."""
    model_dir = _trained(spark, data_dir)
    _, assembled = _training_matrix(spark, model_dir)
    manifest, reloaded = ens.load_ensemble(spark, f"{model_dir}/ensemble")
    valid = assembled.filter(F.col("split") == "valid")
    before = spark.read.parquet(f"{model_dir}/valid_predictions")
    after = ens.member_predictions(
        [(m["name"], model) for m, model in zip(manifest["members"], reloaded)], valid
    )
    diffs = (
        after.join(before.withColumnRenamed("prediction", "before"), ["member", "ticker", "date"], "full")
        .groupBy("member")
        .agg(
            F.max(F.abs(F.col("prediction") - F.col("before"))).alias("max_abs_diff"),
            F.count_if(F.col("prediction").isNull() | F.col("before").isNull()).alias("unmatched"),
        )
    )
    info = spark.createDataFrame(
        [(m["name"], m["fold"], m["profile"], model.numFeatures) for m, model in zip(manifest["members"], reloaded)],
        "member string, fold int, profile string, n_features int",
    )
    out = info.join(diffs, "member", "left").select(
        "member", "fold", "profile", "n_features", "max_abs_diff", "unmatched"
    )
    rows = out.collect()
    assembled.unpersist()
    if wrong := [r.member for r in rows if r.unmatched != 0 or r.max_abs_diff is None]:
        raise RuntimeError(f"predictions of reloaded members cannot be compared with those made before saving: {wrong}")
    out, rows = out.drop("unmatched"), [r[:-1] for r in rows]
    return spark.createDataFrame(rows, out.schema)


def score_saved_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved ensemble and score the stored feature table; writes the scored rows."""
    model_dir = _trained(spark, data_dir)
    return score_saved(spark, model_dir, f"{model_dir}/scored")


def train_and_score(spark: SparkSession, bars: DataFrame, model_dir: str) -> DataFrame:
    """End to end: train and save the ensemble, then score every complete-feature row.

    ``split`` is the row date's role, NULL for dates outside the training calendar.
    """
    train_ensemble(spark, bars, model_dir)
    scored = score_saved(spark, model_dir)
    table = files.read_feature_store(spark, f"{model_dir}/features")
    calendar = splits.chronological_split(clean.drop_incomplete_rows(table), SKIP_DAYS, VALID_DAYS)
    out = scored.join(calendar.select("date", "split"), "date", "left").select(
        "ticker", "date", "split", "target", "prediction", "weight"
    )
    out.write.mode("overwrite").parquet(f"{model_dir}/scored_split")
    return spark.read.parquet(f"{model_dir}/scored_split")


def train_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars to features, split, saved ensemble and scores for every complete row."""
    return train_and_score(spark, _bars(spark, data_dir), _model_dir(spark, data_dir))


# The training table and its date split in SQL, for checking the jobs above.
def _training_sql_body() -> str:
    from barsmith.plans.features import FEATURE_SQL_BODY
    from barsmith.schemas import FEATURE_TABLE_COLUMNS

    complete = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_TABLE_COLUMNS)
    return FEATURE_SQL_BODY + f""",
complete AS (SELECT * FROM feat WHERE {complete}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS date_idx FROM (SELECT DISTINCT date FROM complete)),
split AS (
  SELECT date, date_idx,
    CASE WHEN date_idx >= n - {VALID_DAYS} THEN 'valid' WHEN date_idx >= {SKIP_DAYS} THEN 'train' ELSE 'skip' END AS split,
    CASE WHEN date_idx < n - {VALID_DAYS} AND date_idx >= {SKIP_DAYS} THEN date_idx - {SKIP_DAYS} END AS train_idx
  FROM cal, (SELECT count(*) AS n FROM cal) k),
folds AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, s.date, s.split AS role
  FROM split s, range({N_FOLDS}) f(fold)
  WHERE s.split = 'valid' OR (s.split = 'train' AND s.train_idx % {N_FOLDS} <> f.fold))
"""


TRAINING_SQL_BODY = _training_sql_body()

CHRONOLOGICAL_SPLIT_SQL = TRAINING_SQL_BODY + "SELECT date, date_idx, split, train_idx FROM split"

INTERLEAVED_FOLDS_SQL = TRAINING_SQL_BODY + "SELECT fold, date, role FROM folds"

SPLIT_SUMMARY_SQL = TRAINING_SQL_BODY + """,
per_date AS (SELECT date, count(*) AS n FROM complete GROUP BY date)
SELECT fold, role, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM folds LEFT JOIN per_date USING (date) GROUP BY fold, role
"""

FILTER_BY_DATES_SQL = TRAINING_SQL_BODY + """
SELECT c.ticker, c.date, c.target, s.split FROM complete c JOIN split s USING (date)
WHERE s.split IN ('train', 'valid')
"""

WEIGHTED_R2_SQL = TRAINING_SQL_BODY + """
SELECT s.split, count(*) AS n,
       1 - (sum((c.return_5d - c.target) * (c.return_5d - c.target)) / count(*))
         / (sum(c.target * c.target) / count(*) + 1e-38) AS r2
FROM complete c JOIN split s USING (date) WHERE s.split IN ('train', 'valid') GROUP BY s.split
"""
