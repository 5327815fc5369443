"""Jobs against their SQL statements, run by DuckDB over the same landed tables."""

import os

import pytest

from barsmith.plans import features, panel
from tests.compare import assert_same_rows, duckdb_frame


def test_sort_panel_order(spark, sf001):
    assert_same_rows(panel.sort_panel_job(spark, sf001), duckdb_frame(sf001, panel.SORT_PANEL_SQL), ordered=True)
