"""Column helpers that several text operators share."""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


@F.arrow_udf(BinaryType())
def folded_sha256(text: pa.Array) -> pa.Array:
    """SHA-256 of the UTF-8 text after lower-casing A-Z; null stays null."""
    texts = text.cast(pa.large_binary()).to_pylist()
    return pa.array([None if t is None else hashlib.sha256(t.lower()).digest() for t in texts], pa.binary())
