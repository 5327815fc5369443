"""Packing documents into fixed-length training sequences without reordering them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tokens import encoder
from barsmith.llm.workers import share_package

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)

#: Tokens gathered before cuts are chosen; the last, unfinished sequence moves on to the next block.
BLOCK_TOKENS = 1 << 18


def choose_cuts(stops: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cut a token stream that starts at 0 into windows of at most ``length`` tokens.

    ``stops`` are the increasing positions where a cut is allowed, the last being
    the end of the stream, at most ``length`` apart. The chosen cuts (a subset that
    includes the last stop) minimise the padding of all windows plus the penalties
    of their cuts. Since padding is ``length - (end - begin)``, the best begin for
    each end is the minimum of ``cost + position`` over a sliding range of stops,
    which a monotone queue keeps at its head.
    """
    at, fee = [0, *stops.tolist()], [0, *penalties.tolist()]
    keys, back = [0] * len(at), [0] * len(at)
    queue, head = [0], 0
    for i in range(1, len(at)):
        end = at[i]
        while at[queue[head]] < end - length:
            head += 1
        begin = queue[head]
        back[i] = begin
        # cost of the best cutting that ends here, plus the position
        key = keys[i] = keys[begin] + length - end + fee[i] + end
        while len(queue) > head and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


class _Stream:
    """Tokens of consecutive documents that wait for their sequences."""

    def __init__(self, length: int, sentence_end: np.ndarray, sentence_fee: int, word_fee: int, step: int):
        self.length, self.sentence_end = length, sentence_end
        self.sentence_fee, self.word_fee, self.step = sentence_fee, word_fee, step
        self.docs: list = []  # (doc_id, position of its first token here, its tokens)
        self.parts: list[bytes] = []
        self.size = 0
        self.sequence = TaskContext.get().partitionId() << 40 if TaskContext.get() else 0

    def add(self, doc_id, ids: bytes) -> None:
        n = len(ids) // 4
        self.docs.append((doc_id, self.size, n))
        self.parts.append(ids)
        self.size += n

    def _stops(self, ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fees = np.full(len(ids) + 1, -1, np.int64)
        fees[:: self.step] = self.word_fee
        fees[1:][self.sentence_end[np.minimum(ids, len(self.sentence_end) - 1)]] = self.sentence_fee
        fees[doc_ends] = 0
        fees[0] = -1
        stops = np.flatnonzero(fees >= 0)
        return stops, fees[stops]

    def take(self, last: bool) -> pa.RecordBatch | None:
        """The finished sequences; with ``last`` also the one that is not full."""
        if not self.size:
            return None
        data = b"".join(self.parts)
        ids = np.frombuffer(data, "<u4")
        first = np.array([d[1] for d in self.docs], np.int64)
        total = np.array([d[2] for d in self.docs], np.int64)
        cuts = np.array(choose_cuts(*self._stops(ids, first + total), self.length), np.int64)
        if not last:
            if len(cuts) < 2:
                return None
            cuts = cuts[:-1]
        end = int(cuts[-1])
        begins = np.union1d(np.maximum(first[first < end], 0), np.concatenate([[0], cuts[:-1]]))
        ends = np.append(begins[1:], end)
        doc = np.searchsorted(first, begins, "right") - 1
        window = np.searchsorted(cuts, begins, "right")
        window_begin = np.concatenate([[0], cuts[:-1]])[window]
        names = [d[0] for d in self.docs]
        out = pa.record_batch(
            {
                "doc_id": pa.array([names[i] for i in doc.tolist()], pa.int64()),
                "start": begins - first[doc],
                "length": ends - begins,
                "doc_tokens": total[doc],
                "sequence_id": window + self.sequence,
                "offset": begins - window_begin,
                "token_ids": pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
            }
        )
        self.sequence += len(cuts)
        self.docs = [(d, at - end, n) for d, at, n in self.docs if at + n > end]
        self.parts, self.size = [data[4 * end :]], self.size - end
        return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    sentence_fee: int = 4,
    word_fee: int = 12,
    word_step: int = 8,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Every document becomes its token ids followed by ``end_id``. Documents keep
    the order in which Spark reads them; dynamic programming chooses where the
    stream is cut. A cut between documents is free, one after a sentence costs as
    much as ``sentence_fee`` tokens of padding, and one within a sentence, allowed
    at every ``word_step``-th token, as much as ``word_fee``. Each input partition
    is packed by itself, so no text is shuffled and at most one sequence per
    partition is left partly filled.

    Returns one row per piece: the document, the piece's ``start`` and ``length`` in
    the document's ``doc_tokens`` ids, its ``sequence_id`` and ``offset`` there, and the
    ids as little-endian unsigned 32-bit numbers. A null or empty text is packed as
    ``end_id`` alone; a null doc_id stays null; repeated rows are packed as often as
    they occur; other columns are not read.
    """
    share_package(docs.sparkSession)
    closing = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        closes = [b.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n") for b in encode.token_bytes()]
        stream = _Stream(length, np.array(closes, bool), sentence_fee, word_fee, word_step)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, encode.encode(text.as_py()) + closing)
                if stream.size >= BLOCK_TOKENS and (out := stream.take(last=False)):
                    yield out
        if out := stream.take(last=True):
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
