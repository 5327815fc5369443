"""Column names, types and orders shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The five bar values, in the order they are stored.
OHLCV = ["open", "high", "low", "close", "volume"]

# The bar panel: the bar time, the five values, then the ticker last.
BAR_COLUMNS = ["date", *OHLCV, "ticker"]

BAR_SCHEMA = StructType(
    [StructField("date", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in OHLCV]
    + [StructField("ticker", StringType())]
)

# The fourteen model features, in table order, then the label.
FEATURE_COLUMNS = [
    "return_1d",
    "return_5d",
    "return_21d",
    "volatility_5d",
    "volatility_21d",
    "sma_5",
    "sma_21",
    "sma_50",
    "distance_sma5",
    "distance_sma21",
    "rsi",
    "volume_sma_21",
    "volume_ratio",
    "hl_ratio",
]
TARGET = "target"

# The feature table: the bar panel, the features, then the label.
FEATURE_TABLE_COLUMNS = [*BAR_COLUMNS, *FEATURE_COLUMNS, TARGET]

FEATURE_TABLE_SCHEMA = StructType(
    list(BAR_SCHEMA.fields) + [StructField(c, DoubleType()) for c in [*FEATURE_COLUMNS, TARGET]]
)

# Columns that are never model inputs.
NON_FEATURE_COLUMNS = {"date", "ticker", TARGET, *OHLCV}

# The exchange's wall clock, which bar times are shown in.
EXCHANGE_TZ = "America/Sao_Paulo"
