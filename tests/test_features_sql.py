"""Feature jobs against the same formulas in SQL, over the landed panel."""

import pytest

from barsmith.plans import features as jobs
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("technical_features_job", "TECHNICAL_FEATURES_SQL"),
    ("forward_fill_close_job", "FORWARD_FILL_CLOSE_SQL"),
    ("gain_loss_job", "GAIN_LOSS_SQL"),
    ("rsi_job", "RSI_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_feature_job_matches_sql(spark, sf001, job, sql):
    df = getattr(jobs, job)(spark, sf001)
    assert_same_rows(df, duckdb_frame(sf001, getattr(jobs, sql)), rel=1e-7)
