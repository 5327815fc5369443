"""Removing repeated passages: strings of a fixed length that also start earlier in the corpus."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.anchors import anchored_runs, join_hashes
from barsmith.llm.filters import bit_filter, flag_keys, has_bit, key_filter
from barsmith.llm.workers import share_package
from barsmith.sources.tables import store

#: Slots of the fixed-size filters that spare unrepeated text the shuffle; 2**27 bits take 16 MB.
FILTER_SLOTS = 1 << 27

#: Suffixes that one bucket sorts.
BUCKET_SUFFIXES = 100_000

#: Segments up to this size are sorted directly.
_SMALL = 256

PLACE = ["doc", "text_key"]


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """The order of strings given as rows of big-endian words.

    Splits by the first word into smaller, equal and larger strings and goes on with
    the next word among the equal ones, so shared beginnings are looked at once.
    """
    order = np.arange(len(words))
    segments = [(0, len(words), 0)]
    while segments:
        begin, end, at = segments.pop()
        if end - begin < 2 or at == words.shape[1]:
            continue
        part = order[begin:end]
        if end - begin <= _SMALL:
            order[begin:end] = part[np.lexsort(words[part, at:].T[::-1])]
            continue
        values = words[part, at]
        pivot = np.partition(values, len(values) // 2)[len(values) // 2]
        less, more = values < pivot, values > pivot
        low, high = begin + int(less.sum()), end - int(more.sum())
        order[begin:end] = np.concatenate([part[less], part[~less & ~more], part[more]])
        segments += [(begin, low, at), (low, high, at + 1), (high, end, at)]
    return order


def _padded(texts: list[bytes], width: int, right: bool = False) -> np.ndarray:
    pad = bytes.rjust if right else bytes.ljust
    return np.frombuffer(b"".join([pad(t, width, b"\0") for t in texts]), np.uint8).reshape(-1, width)


def compare_bucket(
    suffixes: list[bytes], before: list[bytes], rank: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeated strings among texts that are cut at their anchors.

    Each text is what stands ``before`` its anchor and the suffix from there on; rank
    gives their order in the corpus. The suffixes are sorted, and neighbours that share
    enough bytes, with the same bytes before the anchor, hold the same string.

    Returns, by text and distance of the string's start from the anchor: whether the
    string exists there, whether it also stands in a text of lower rank, and its hash.
    """
    left = np.array([len(b) for b in before])
    right = np.array([len(s) for s in suffixes])
    width, reach = -(-length // 8) * 8, int(left.max()) + 1
    text = _padded(suffixes, width)
    order = multikey_quicksort(text.view(">u8").astype(np.uint64))
    same = text[order[1:]] == text[order[:-1]]
    shared = np.where(same.all(1), width, same.argmin(1))  # with the suffix before

    by_rank = np.argsort(rank, kind="stable")
    group, ahead = np.empty(len(text), np.uint64), _padded(before, max(reach - 1, 1), right=True)
    exists, repeated = np.zeros((len(text), reach), bool), np.zeros((len(text), reach), bool)
    hashes = np.zeros((len(text), reach), np.uint64)
    # hashes of the suffixes' beginnings, and of the bytes before the anchor as they grow
    begins = np.zeros((length + 1, len(text)), np.uint64)
    for i in range(length):
        begins[i + 1] = join_hashes(begins[i], text[:, i].astype(np.uint64) + np.uint64(1), 1)
    behind = np.zeros(len(text), np.uint64)
    for back in range(reach):
        if back:
            behind = join_hashes(behind, ahead[:, -back].astype(np.uint64) + np.uint64(1), 2)
        here = (back <= left) & (length - back <= right)
        group[order] = np.concatenate([[0], np.cumsum(shared < length - back)])
        some = by_rank[here[by_rank]]
        key = join_hashes(group[some], behind[some], 3)
        first = np.zeros(len(some), bool)
        first[np.unique(key, return_index=True)[1]] = True
        exists[:, back], repeated[some, back] = here, ~first
        hashes[:, back] = join_hashes(behind, begins[length - back], 4)
    return exists, repeated, hashes


def _start_hash(doc: np.ndarray, text_key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per place in the corpus."""
    return join_hashes(join_hashes(doc.view(np.uint64), text_key.view(np.uint64), 5), first.view(np.uint64), 6)


def repeated_spans(docs: DataFrame, length: int = 100, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Where strings of ``length`` bytes stand that also start earlier: rows of (doc, text_key, begin, end).

    ``docs`` has doc, text_key and text. Strings are grouped into runs by anchor (see
    ``anchored_runs``). Runs that repeat as a whole are settled by their hashes. Only
    where the text around an anchor differs between copies, at the edges of repeated
    passages, the texts themselves are compared: suffixes from the anchors on are dealt
    to buckets by sampled splitters, sorted there and compared with their neighbours,
    and what reaches over a bucket's boundary is compared once more across buckets.
    """
    spark = docs.sparkSession
    share_package(spark)

    def runs(pick, schema: str, ends: bool = False) -> DataFrame:
        """What ``pick`` makes of the runs of many texts at once; ``row`` tells which text a run is from."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    doc, key, texts = batch.slice(at, 200).columns
                    texts = [t.encode() for t in texts.to_pylist()]
                    found = [anchored_runs(t, length, ends) for t in texts]
                    r = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
                    row = np.repeat(np.arange(len(texts)), [len(f["gram"]) for f in found])
                    yield pick(r | {"row": row, "doc": doc.to_numpy()[row], "text_key": key.to_numpy()[row]}, texts)

        return docs.select(*PLACE, "text").mapInArrow(read, schema)

    def signed(hashes: np.ndarray) -> pa.Array:
        return pa.array(hashes.view(np.int64))

    def only(r: dict[str, np.ndarray], keep: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[keep] for name, values in r.items()}

    grams = runs(lambda r, texts: pa.record_batch([signed(r["gram"])], ["key"]), "key long")
    repeated = spark.sparkContext.broadcast(bit_filter(grams.groupBy("key").count().filter("count > 1"), filter_slots))

    def surviving(r: dict[str, np.ndarray], texts: list[bytes]) -> pa.RecordBatch:
        r = only(r, has_bit(repeated.value, r["gram"], filter_slots))
        width = (r["last"] - r["first"]).astype(np.uint64)
        return pa.record_batch(
            [
                pa.array(r["doc"]), pa.array(r["text_key"]), pa.array(r["first"].astype(np.int32)), pa.array(r["last"].astype(np.int32)),
                signed(r["gram"]), signed(r["head"]), signed(join_hashes(r["tail"], width, 7)),
            ],
            ["doc", "text_key", "first", "last", "gram", "head", "tail"],
        )

    found = runs(surviving, "doc long, text_key long, first int, last int, gram long, head long, tail long", ends=True)
    found = store(found, "repeated_runs")
    start = F.struct(*PLACE, "first")
    kinds = found.groupBy("head", "tail").agg(F.min(start).alias("earliest"), F.first("gram").alias("gram"), F.count(F.lit(1)).alias("n"))
    kinds = store(kinds, "run_kinds")
    copies = found.select(*PLACE, "first", "last", "head", "tail").join(
        kinds.filter("n > 1").select("head", "tail", "earliest"), ["head", "tail"]
    )
    settled = copies.filter(start != F.col("earliest")).select(
        *PLACE, F.col("first").alias("begin"), (F.col("last") + length).alias("end")
    )

    # anchors with several kinds of runs around them, and the first run of each kind there
    several = kinds.groupBy(F.col("gram").alias("key")).count().filter("count > 1")
    open_grams = spark.sparkContext.broadcast(bit_filter(several, filter_slots))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([signed(_start_hash(*(c.to_numpy().astype(np.int64) for c in batch.columns)))], ["key"])

    earliest = kinds.select("earliest.doc", "earliest.text_key", "earliest.first").mapInArrow(starts, "key long")
    firsts = spark.sparkContext.broadcast(bit_filter(earliest, filter_slots))

    def unsettled(r: dict[str, np.ndarray], texts: list[bytes]) -> pa.RecordBatch:
        r = only(r, has_bit(open_grams.value, r["gram"], filter_slots))
        r = only(r, has_bit(firsts.value, _start_hash(r["doc"], r["text_key"], r["first"]), filter_slots))
        places = list(zip(*(r[name].tolist() for name in ("row", "first", "anchor", "last"))))
        return pa.record_batch(
            [
                pa.array([texts[row][anchor : last + length] for row, _, anchor, last in places], pa.binary()),
                pa.array([texts[row][first:anchor] for row, first, anchor, _ in places], pa.binary()),
                pa.array(r["doc"]), pa.array(r["text_key"]), pa.array(r["anchor"]),
            ],
            ["suffix", "before", "doc", "text_key", "anchor"],
        )

    edges = store(runs(unsettled, "suffix binary, before binary, doc long, text_key long, anchor long"), "suffixes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        suffixes, before = table.column("suffix").to_pylist(), table.column("before").to_pylist()
        doc, key, anchor = (table.column(c).to_numpy() for c in ("doc", "text_key", "anchor"))
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((anchor, key, doc))] = np.arange(len(doc))
        exists, repeated, hashes = compare_bucket(suffixes, before, rank, length)
        # the first and last anchor string of a bucket may go on in the neighbouring ones
        heads = [s[:32] for s in suffixes]
        ends = (min(heads), max(heads))
        outer = np.array([h in ends for h in heads])
        row, back = np.nonzero(repeated)
        open_row, open_back = np.nonzero(exists & ~repeated & outer[:, None])
        row, back = np.concatenate([row, open_row]), np.concatenate([back, open_back])
        is_open = np.arange(len(row)) >= len(row) - len(open_row)
        begin = anchor[row] - back
        yield pa.record_batch(
            [
                pa.array(doc[row]), pa.array(key[row]), pa.array(begin.astype(np.int32)), pa.array((begin + length).astype(np.int32)),
                pa.array(hashes[row, back].view(np.int64), mask=~is_open),
            ],
            ["doc", "text_key", "begin", "end", "string"],
        )

    buckets = max(1, math.ceil(edges.count() / BUCKET_SUFFIXES))
    sorted_out = edges.repartitionByRange(buckets, "suffix", *PLACE, "anchor").mapInArrow(
        compare, "doc long, text_key long, begin int, end int, string long"
    )
    sorted_out = store(sorted_out, "compared_strings")
    # each bucket names a string at most once, so a group has no more rows than there are buckets
    earlier = F.row_number().over(Window.partitionBy("string").orderBy(*PLACE, "begin"))
    across = sorted_out.filter("string is not null").withColumn("n", earlier).filter("n > 1")
    out = [*PLACE, "begin", "end"]
    return settled.unionByName(sorted_out.filter("string is null").select(*out)).unionByName(across.select(*out))


def remove_repeats(docs: DataFrame, length: int = 100, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """Remove from the texts of ``docs`` (doc_id, text) what repeats an earlier passage.

    A byte goes if any string of ``length`` UTF-8 bytes that covers it also starts
    earlier: in a document of smaller doc_id, or further ahead in the same one.
    Overlapping strings count, and strings do not cross documents.

    Returns one row per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes)
    and kept, the remaining bytes. A null text counts as empty. Rows without a doc_id
    come last; rows equal in doc_id and text are one document, and of different texts
    under one doc_id either may be the earlier. Other columns are not read.
    """
    share_package(docs.sparkSession)
    text: Column = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    texts = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(2**63 - 1)), "text_key": F.xxhash64("text")})
    spans = repeated_spans(texts, length, filter_slots).groupBy(*PLACE).agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )
    spans = store(spans, "repeated_spans")
    # texts that keep every byte need not be shuffled to meet their spans
    place = F.struct(*PLACE)
    texts = flag_keys(texts, place, key_filter(spans.select(place.alias("key"))), "_cut")
    columns = ["doc_id", "text", "begins", "ends"]
    none = F.lit(None).cast("array<int>")
    untouched = texts.filter("not _cut").select("doc_id", "text", none.alias("begins"), none.alias("ends"))
    together = texts.filter("_cut").join(spans, PLACE, "left").select(*columns).unionByName(untouched)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows, out = whole.slice(at, 500), []
                for doc_id, text, begins, ends in zip(*(c.to_pylist() for c in rows.columns)):
                    data, kept, spans, here = text.encode(), [], 0, 0
                    reach = -1
                    for begin, end in sorted(zip(begins or (), ends or ())):
                        if begin > reach:
                            kept.append(data[here:begin])
                            spans += 1
                        here = reach = max(reach, end)
                    kept = b"".join([*kept, data[here:]])
                    out.append((doc_id, len(data), len(data) - len(kept), spans, kept))
                names, kinds = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), (*[pa.int64()] * 4, pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], list(names))

    return together.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
