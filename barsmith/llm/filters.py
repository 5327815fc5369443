"""Filters of fixed size that tell rows which may have a key from those that cannot."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of a filter; 2**25 bits take 4 MB.
FILTER_SLOTS = 1 << 25


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)) + 1


def key_filter(keys: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """A bitmap with a bit set for every value of the column ``key``."""
    slot = _slot(F.col("key"), slots)
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )


def flag_keys(df: DataFrame, key: Column, filter_: DataFrame, name: str, slots: int = FILTER_SLOTS) -> DataFrame:
    """Add ``name``: true for every row whose ``key`` is in the filter, and for a few others by chance."""
    slot = _slot(key, slots)
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # the filter has slots / 8 bytes at most, whatever the number of rows
    joined = df.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(filter_), "_bucket", "left")
    return joined.withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def bit_filter(keys: DataFrame, slots: int) -> np.ndarray:
    """A bitmap for Python workers, with those of ``slots`` bits set that the longs in ``key`` fall on; its size is fixed."""
    slot = F.col("key").bitwiseAND(F.lit(slots - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros((slots // 32768 + 1, 4096), np.uint8)
    for row in rows.toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def has_bit(bits: np.ndarray, keys: np.ndarray, slots: int) -> np.ndarray:
    """Whether each key's bit is set: true for every key of the filter, and for a few others by chance."""
    slot = (keys & np.uint64(slots - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
