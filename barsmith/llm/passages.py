"""Removing word passages that an earlier document holds too, found by windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.anchors import BYTE_HASHES, join_hashes
from barsmith.llm.filters import bit_filter, flag_keys, has_bit, key_filter
from barsmith.llm.workers import share_package
from barsmith.sources.tables import store

#: Slots of each level's filter; 2**27 bits take 16 MB, whatever the size of the corpus.
FILTER_SLOTS = 1 << 27

#: The shortest windows that the search begins with.
SHORTEST = 12

#: Bytes hashed at once, for the sake of memory.
BLOCK = 1 << 20

#: Texts whose words are hashed together.
TEXTS_AT_ONCE = 200

_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

PLACE = ["doc", "text_key"]


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ones((2, size), np.uint64)
    steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 2**64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2**64, and their inverses."""
    power, inverse = _power_table(base, BLOCK + 1) if n <= BLOCK + 1 else _power_table.__wrapped__(base, n)
    return power[:n], inverse[:n]


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of all prefixes, each value weighed by a power of ``base``, and the inverse powers."""
    power, inverse = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return sums, inverse


def _mixed(hashes: np.ndarray, salt: int) -> np.ndarray:
    return join_hashes(hashes, hashes >> np.uint64(32), salt)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word, the bytes between white space, begins, and its hash."""
    values = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_SPACE[values], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    out, at = np.empty(len(begins), np.uint64), 0
    while at < len(begins):
        till = max(at + 1, int(np.searchsorted(ends, begins[at] + BLOCK, "right")))
        low = begins[at]
        sums, inverse = _sums(BYTE_HASHES[values[low : ends[till - 1]]], _ODD[0])
        b, e = begins[at:till] - low, ends[at:till] - low
        out[at:till] = _mixed((sums[e] - sums[b]) * inverse[b], 11)
        at = till
    return begins, out


def window_hashes(words: np.ndarray, length: int, which: int = 1) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive words; ``which`` (1 or 2) picks one of two independent ones."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums, inverse = _sums(words, _ODD[which])
    return _mixed((sums[length:] - sums[:-length]) * inverse[: len(words) - length + 1], 12 + which)


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` consecutive values."""
    low, have = values, 1
    while have * 2 <= reach:
        low, have = np.minimum(low[:-have], low[have:]), have * 2
    rest = reach - have
    return np.minimum(low[: len(low) - rest], low[rest:])


def window_lengths(length: int) -> list[int]:
    """``length``, half of it, and so on, the shortest first; none is below ``SHORTEST``."""
    lengths = [length]
    while -(-lengths[0] // 2) >= SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def shared_windows(docs: DataFrame, length: int = 50, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Where windows of ``length`` words stand that a document of smaller ``doc`` holds too: (doc, text_key, begin).

    ``docs`` has doc, text_key and text. The search starts from short windows and doubles
    their length: a longer window can be shared only if all shorter ones within it are,
    so each level looks at places that survived the one before. Below the full length,
    one window stands for each place: that with the smallest hash among those inside.
    It depends on the words alone, so all copies of a passage choose the same. What a
    level finds is passed on as a bitmap of fixed size, so most of the corpus is never
    shuffled; a bit set by chance only costs a needless comparison. The search ends at
    the full length, or sooner where no candidate is left.
    """
    spark = docs.sparkSession
    share_package(spark)
    lengths, filters = window_lengths(length), []

    def read(level: int, schema: str) -> DataFrame:
        known = list(filters)

        def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    doc, key, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                    texts = texts.to_pylist()
                    begins, words = word_hashes(b" ".join(texts))
                    if len(words) < length:
                        continue
                    first_word = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
                    text = np.repeat(np.arange(len(texts)), np.diff(first_word, append=len(words)))
                    alive = text[length - 1 :] == text[: len(text) - length + 1]
                    for bits, short in zip(known, lengths):
                        chosen = _smallest(window_hashes(words, short), length - short + 1)
                        alive[alive] = has_bit(bits.value, chosen[alive], filter_slots)
                    hashes = _smallest(window_hashes(words, lengths[level]), length - lengths[level] + 1)
                    place = np.flatnonzero(alive)
                    row = text[place]
                    if level + 1 < len(lengths):
                        # neighbouring places mostly choose the same window
                        new = np.ones(len(place), bool)
                        new[1:] = (hashes[place[1:]] != hashes[place[:-1]]) | (row[1:] != row[:-1])
                        place, row = place[new], row[new]
                    out = {"key": hashes[place].view(np.int64), "doc": doc.to_numpy()[row]}
                    if level + 1 == len(lengths):
                        out["check"] = window_hashes(words, length, 2)[place].view(np.int64)
                        out["text_key"] = key.to_numpy()[row]
                        out["begin"] = (place - first_word[row]).astype(np.int32)
                    yield pa.record_batch(out)

        return docs.select(*PLACE, F.col("text").cast("binary")).mapInArrow(candidates, schema)

    for level in range(len(lengths) - 1):
        found = read(level, "key long, doc long").groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
        bits = bit_filter(found.filter("low < high"), filter_slots)
        filters.append(spark.sparkContext.broadcast(bits))
        if not bits.any():
            return docs.select(*PLACE, F.lit(0).alias("begin")).limit(0)
    windows = store(read(len(lengths) - 1, "key long, doc long, check long, text_key long, begin int"), "word_windows")
    firsts = windows.groupBy("key", "check").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    # stored, so that the join below can split a window that very many documents share
    firsts = store(firsts.filter("low < high").drop("high"), "first_documents")
    return windows.join(firsts, ["key", "check"]).filter("doc > low").select(*PLACE, "begin")


def remove_shared_passages(docs: DataFrame, length: int = 50, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Remove from the texts of ``docs`` (doc_id, text) the passages that an earlier document holds too.

    A word goes if any window of ``length`` consecutive words that covers it also stands
    in a document of smaller doc_id. What a document repeats within itself stays.

    Returns one row per row: doc_id, n_words, n_removed, spans (the runs of removed words,
    from ``begin`` up to ``end``, counted from 0) and kept, the remaining words joined by
    single spaces. A null text has no words. Rows without a doc_id count as later than all
    others; rows equal in doc_id lose nothing to each other. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    texts = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(2**63 - 1)), "text_key": F.xxhash64("text")})
    begins = shared_windows(texts, length, filter_slots).groupBy(*PLACE).agg(F.collect_set("begin").alias("begins"))
    begins = store(begins, "shared_windows")
    # texts that keep every word need not be shuffled to meet their windows
    place = F.struct(*PLACE)
    texts = flag_keys(texts, place, key_filter(begins.select(place.alias("key"))), "_cut")
    untouched = texts.filter("not _cut").select("doc_id", "text", F.lit(None).cast("array<int>").alias("begins"))
    together = texts.filter("_cut").join(begins, PLACE, "left").select("doc_id", "text", "begins").unionByName(untouched)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                doc_id, texts, begins = whole.slice(at, TEXTS_AT_ONCE).columns
                rows = []
                for text, starts in zip(texts.to_pylist(), begins):
                    words, kept, spans, here = text.split(), [], [], 0
                    if starts.is_valid:
                        starts = np.sort(starts.values.to_numpy())
                        gaps = np.flatnonzero(np.diff(starts) > length)
                        firsts = starts[np.concatenate([[0], gaps + 1])].tolist()
                        lasts = starts[np.append(gaps, len(starts) - 1)].tolist()
                        spans = [{"begin": b, "end": e + length} for b, e in zip(firsts, lasts)]
                    for span in spans:
                        kept += words[here : span["begin"]]
                        here = span["end"]
                    kept += words[here:]
                    rows.append((len(words), len(words) - len(kept), spans, b" ".join(kept).decode()))
                n_words, n_removed, spans, kept = zip(*rows)
                yield pa.record_batch(
                    {
                        "doc_id": doc_id, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                        "spans": pa.array(spans, pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))), "kept": pa.array(kept, pa.string()),
                    }
                )

    return together.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<struct<begin:int,end:int>>, kept string"
    )
