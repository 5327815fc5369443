"""Near duplicates by SimHash fingerprints that meet at the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.workers import share_package
from barsmith.sources.tables import store

#: The covering code is a Hamming code over this many bits, of which a fingerprint has two groups.
CODE_BITS = 31
MAX_DISTANCE = 2


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased, words are separated by ASCII white space, and a bit is set
    where it is set in more than half of the shingles' XXH64 hashes (seed 42). Fewer
    words make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle_words]), 42) for i in range(n)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        block = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""
    share_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(compute, "doc_id long, fingerprint long")


def anchors(words: np.ndarray) -> np.ndarray:
    """The codewords of the Hamming code within two bits of each 31-bit word, nearest first.

    Every word is within one bit of exactly one codeword, its home. A word that is no
    codeword has 15 more at two bits: flipping bits i and j reaches one when the numbers
    i and j (from 1) combine to the word's syndrome. A codeword has none, and repeats itself.
    """
    numbers = np.arange(1, CODE_BITS + 1)
    syndrome = np.zeros(len(words), np.int64)
    for i in numbers:
        syndrome ^= np.where(words >> (i - 1) & 1, i, 0)
    flip = np.concatenate([[0], 1 << (numbers - 1)])
    pairs = np.zeros((CODE_BITS + 1, (CODE_BITS + 1) // 2), np.int64)
    for s in numbers:
        pairs[s] = [flip[s], *[flip[i] | flip[i ^ s] for i in numbers if i < i ^ s]]
    return words[:, None] ^ pairs[syndrome]


def _at_anchors(distinct: DataFrame) -> DataFrame:
    """Each fingerprint at every anchor near either of its two bit groups; ``home`` marks the nearest."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            for group in (0, 1):
                near = anchors(found >> (32 * group) & ((1 << CODE_BITS) - 1))
                home = np.zeros(near.shape, bool)
                home[:, 0] = True
                # a codeword's repeated places
                fresh = home | (near != near[:, :1])
                yield pa.record_batch(
                    [
                        pa.array((near * 2 + group)[fresh]),
                        pa.array(np.repeat(found, fresh.sum(1))),
                        pa.array(home[fresh]),
                    ],
                    ["anchor", "fingerprint", "home"],
                )

    return distinct.select("fingerprint").mapInArrow(place, "anchor long, fingerprint long, home boolean")


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of different fingerprints that differ in at most two bits, each once.

    Of two differing bits at most one falls into one of the two bit groups. There the
    second fingerprint is within two bits of the first one's home anchor, so they meet.
    """
    placed = _at_anchors(distinct)
    home = placed.filter("home").select("anchor", F.col("fingerprint").alias("a"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    # the planner takes the placed fingerprints, up to 16 per group, for as small as the table they come from and would
    # send them all through the driver to every executor
    others = placed.select("anchor", F.col("fingerprint").alias("b")).hint("merge")
    return home.join(others, "anchor").filter(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints are linked by steps of at most two bits.

    Equal fingerprints are compared once, so the work does not grow with the square of
    a group of copies. Returns one row per row of ``docs``: doc_id, fingerprint (a signed
    long) and component_id, the smallest doc_id of its group. Null and empty texts have
    fingerprint 0 and are linked like any other. A row without a doc_id gets the
    component_id of its group, null if no row there has one. Other columns are not read.
    """
    found = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct_fingerprints")
    groups = connected_components(near_fingerprints(distinct))
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    linked = store(linked, "linked_fingerprints")
    # both stored, so that the joins can split a component or fingerprint that very many rows share
    smallest = store(linked.groupBy("component").agg(F.min("first_doc").alias("component_id")), "smallest_documents")
    by_fingerprint = store(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint_groups")
    return found.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
