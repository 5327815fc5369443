"""Panel jobs on the small landed panel with NULLs, repeated rows and repeated keys."""

import os

import pytest

from barsmith.plans import features, panel
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (features.technical_features_job, features.TECHNICAL_FEATURES_SQL),
    (features.forward_fill_close_job, features.FORWARD_FILL_CLOSE_SQL),
    (features.gain_loss_job, features.GAIN_LOSS_SQL),
    (panel.drop_duplicate_rows_job, panel.DROP_DUPLICATE_ROWS_SQL),
    (panel.drop_empty_rows_job, panel.DROP_EMPTY_ROWS_SQL),
    (panel.drop_incomplete_rows_job, panel.DROP_INCOMPLETE_ROWS_SQL),
    (panel.conflicting_bar_keys_job, panel.CONFLICTING_BAR_KEYS_SQL),
    (panel.ticker_date_coverage_job, panel.TICKER_DATE_COVERAGE_SQL),
    (panel.column_ranges_job, panel.COLUMN_RANGES_SQL),
    (panel.panel_summary_job, panel.PANEL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_panel_matches_sql(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd panel next to the scale folders")
    assert_same_rows(job(spark, data_dir), duckdb_frame(data_dir, sql), rel=1e-7)
