"""Choose compact numeric types for a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from barsmith.operators.profile import column_ranges, numeric_columns

# Integer types and their bounds; a column fits when min > low and max < high (strictly).
_INT_TYPES = [
    ("TINYINT", -128, 127),
    ("SMALLINT", -32768, 32767),
    ("INT", -2147483648, 2147483647),
]
# Largest finite single-precision float.
_FLOAT_MAX = 3.4028235e38

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType, DecimalType)


def narrow_type(is_integral: bool, lo: float, hi: float) -> str:
    if is_integral:
        for name, low, high in _INT_TYPES:
            if lo > low and hi < high:
                return name
        return "BIGINT"
    return "FLOAT" if lo > -_FLOAT_MAX and hi < _FLOAT_MAX else "DOUBLE"


def narrowing_plan(df: DataFrame) -> DataFrame:
    """One row per numeric column with values: its range and the narrow type chosen.

    The ranges come from one aggregate pass; deciding the types needs only that
    single small row on the driver.
    """
    cols = numeric_columns(df)
    integral = {f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL)}
    ranges = column_ranges(df, cols).collect()
    spark = df.sparkSession
    rows = [
        (r["column_name"], r["min_value"], r["max_value"], narrow_type(r["column_name"] in integral, r["min_value"], r["max_value"]))
        for r in ranges
        if r["min_value"] is not None
    ]
    return spark.createDataFrame(
        rows, "column_name string, min_value double, max_value double, narrow_type string"
    )


def apply_narrowing(df: DataFrame, plan_rows: list) -> DataFrame:
    """Cast the planned columns to their narrow types, keeping column order."""
    types = {r["column_name"]: r["narrow_type"] for r in plan_rows}
    return df.select(*(df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns))
