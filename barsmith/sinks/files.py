"""CSV and Parquet sinks for bars and features.

Writes are whole-folder or per-partition overwrites, so rerunning a job after a
failure yields the same files; no file is appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import BAR_COLUMNS, BAR_SCHEMA, OHLCV

# How bar times are written in CSV: wall clock, no zone.
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": BAR_TIME_FORMAT, "nullValue": ""}
# Without these a ticker's own spaces are trimmed.
_CSV_OPTIONS |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_combined_csv(df: DataFrame, path: str) -> bool:
    """Write bars as one CSV data set with a header and ``ticker`` last.

    Replaces any earlier output. Returns False, writing nothing, when ``df`` is
    empty; the check reads at most one row.
    """
    if df.isEmpty():
        return False
    (
        df.select(*BAR_COLUMNS)
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )
    return True


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a data set written by ``write_combined_csv`` with the declared bar schema."""
    return spark.read.schema(BAR_SCHEMA).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path)


def write_bars_by_ticker(df: DataFrame, path: str) -> None:
    """Write one folder of CSV files per ticker, replacing only the tickers present.

    Dynamic partition overwrite leaves every other ticker's folder untouched,
    byte for byte. Rows are clustered by ticker first so each folder gets one file.
    """
    (
        df.select(*BAR_COLUMNS)
        .repartition("ticker")
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy("ticker")
        .csv(path)
    )


def read_bars_by_ticker(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-ticker folders back; the ticker comes from the folder name."""
    schema = BAR_SCHEMA
    file_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "ticker")
    df = (
        spark.read.schema(file_schema + ", ticker string")
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .option("basePath", path)
        .csv(path)
    )
    return df.select("date", *OHLCV, F.col("ticker").cast("string").alias("ticker"))


def write_feature_store(df: DataFrame, path: str) -> None:
    """Store a feature table as Parquet, warm-up NULLs included, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
