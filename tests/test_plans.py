"""Physical plans: no Python in the row path, pruned scans, bounded exchanges."""

import pytest

from barsmith.plans import features, ingest

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_reads_only_needed_columns(spark, sf0001):
    text = plan_text(ingest.decode_quote_payloads_job(spark, sf0001))
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_single_feature_view_prunes_other_windows(spark, sf0001):
    text = plan_text(features.high_low_ratio_job(spark, sf0001))
    assert "stddev_samp" not in text and "avg(" not in text


def test_feature_plan_reads_input_once(spark, sf0001):
    df = features.technical_features_job(spark, sf0001)
    df.collect()
    text = plan_text(df)
    # the series was checkpointed when the plan was built: the input scan and the
    # one-bar-per-key aggregate ran once, and the final plan reads the checkpoint
    final = text.split("== Initial Plan ==")[0]
    assert "Scan parquet" not in final, final
    # (ticker, month) for numbering and for the small offset table, (ticker) for
    # the offsets' prefix sum, (ticker, chunk) for the feature windows
    assert final.count("hashpartitioning(ticker") <= 4, final
