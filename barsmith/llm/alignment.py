"""Aligning the tokens of two tokenizers on the same texts, very long ones in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tokens import TextEncoder
from barsmith.llm.workers import share_package
from barsmith.sources.tables import store

#: Characters of one range; longer texts are cut into several.
RANGE_CHARS = 1 << 16

#: How far from a range's end both tokenizers must start afresh; else the range ends elsewhere.
CONTEXT_CHARS = 1 << 12

#: Neighbouring fragments that one step of the reduction puts together.
FAN_IN = 8

#: Texts aligned at once.
TEXTS_AT_ONCE = 200

LINKS = "array<struct<a:int,b:int,n:int>>"
ALIGNED = f"row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links {LINKS}"
FRAGMENT = (
    "row long, doc_id long, part int, sound boolean, closed boolean, n_a long, n_b long, n_groups long, groups string, "
    f"links {LINKS}, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>"
)


class Fragment(NamedTuple):
    """What is known of the groups within one range of a text, whatever stands around it.

    Where both token streams end at one place somewhere in the range, the fragment is
    closed: its head are the tokens up to the first such place, which may go on a group
    of the range before; its tail are those behind the last, whose group ends later.
    The groups between are final. Without such a place all tokens are the head.
    """

    closed: bool
    head: tuple[list[int], list[int]]
    n_groups: int = 0
    groups: str = ""
    links: list[dict[str, int]] = []
    tail: tuple[list[int], list[int]] = ([], [])


def _joined(left: tuple[list[int], list[int]], right: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    return left[0] + right[0], left[1] + right[1]


def _group(tokens: tuple[list[int], list[int]]) -> str:
    return "|".join(",".join(map(str, ids)) for ids in tokens) + ";"


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, so they can be put together in any order of steps."""
    if not right.closed:
        if left.closed:
            return left._replace(tail=_joined(left.tail, right.head))
        return left._replace(head=_joined(left.head, right.head))
    if not left.closed:
        return right._replace(head=_joined(left.head, right.head))
    between = _joined(left.tail, right.head)
    return Fragment(
        True,
        left.head,
        left.n_groups + 1 + right.n_groups,
        left.groups + _group(between) + right.groups,
        [*left.links, {"a": between[0][-1], "b": between[1][-1], "n": 1}, *right.links],
        right.tail,
    )


#: The fragment of a range without tokens.
NOTHING = Fragment(False, ([], []))


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a range from the ids of its tokens and the places where they end."""
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(ends):
        return Fragment(False, (a.tolist(), b.tolist()))
    cuts_a, cuts_b = np.searchsorted(a_ends, ends) + 1, np.searchsorted(b_ends, ends) + 1
    parts = list(zip(np.split(a, cuts_a), np.split(b, cuts_b)))
    inner = [(x.tolist(), y.tolist()) for x, y in parts[1:-1]]
    links = [{"a": x[-1], "b": y[-1], "n": 1} for x, y in inner]
    head, tail = ((x.tolist(), y.tolist()) for x, y in (parts[0], parts[-1]))
    return Fragment(True, head, len(inner), "".join(map(_group, inner)), links, tail)


class _Pair:
    """Two tokenizers: a byte-level vocabulary (a) and a sentencepiece model (b)."""

    def __init__(self, byte_path: str, piece_path: str):
        self.bytes_a = TextEncoder(byte_path)
        if self.bytes_a.ranked is None:
            self.bytes_a.tokenizer.encode_special_tokens = True
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a = self.bytes_a.token_bytes()
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.b = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.a, self.b))
        # how ids are written, with what follows them: within and at the end of each side of a group
        written = [f"{i}{end}" for ends, table in ((",|", self.a), (",;", self.b)) for i in range(len(table)) for end in ends]
        self.written = np.array(written, object)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by both tokenizers of texts that begin with a space; texts that either changes have none."""
        if self.bytes_a.ranked:
            a = list(map(self.bytes_a.ranked.encode_ordinary, texts))
        else:
            a = [self.bytes_a.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        # the model puts the first space itself
        b = self.model.encode([t[1:] for t in texts], num_threads=1)

        def spells(some: slice) -> bool:
            data = "".join(texts[some]).encode()
            ids = (map(table.__getitem__, chain.from_iterable(x[some])) for table, x in ((self.a, a), (self.b, b)))
            return all(b"".join(found) == data for found in ids)

        if not spells(slice(None)):
            sound = [spells(slice(i, i + 1)) for i in range(len(texts))]
            a, b = ([ids if s else [] for ids, s in zip(x, sound)] for x in (a, b))
        return [np.array(ids, np.int64) for ids in a], [np.array(ids, np.int64) for ids in b]

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """All columns of whole texts but those that name them."""
        a, b = self.encode(texts)
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = np.concatenate(a), np.concatenate(b)
        # both streams end together at the end of each text, so many texts are aligned as one
        a_ends, b_ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        last_a, last_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a], closes_b[last_b] = 1, 1
        # each group's tokens by a stand before those by b
        out = np.empty(len(a) + len(b), np.int64)
        before = np.concatenate([[0], last_b + 1])
        out[np.arange(len(a)) + before[np.cumsum(closes_a) - closes_a]] = 2 * a + closes_a
        out[np.arange(len(b)) + last_a[np.cumsum(closes_b) - closes_b] + 1] = 2 * (len(self.a) + b) + closes_b
        written, bounds = self.written[out].tolist(), np.cumsum([0, *(n_a + n_b)]).tolist()
        groups = ["".join(written[x:y])[:-1] for x, y in zip(bounds, bounds[1:])]

        row = np.searchsorted(np.cumsum(n_a), last_a, "right")
        links, n = np.unique((row * len(self.a) + a[last_a]) * len(self.b) + b[last_b], return_counts=True)
        row_a, link_b = np.divmod(links, len(self.b))
        link_row, link_a = np.divmod(row_a, len(self.a))
        columns = [pa.array(c.astype(np.int32)) for c in (link_a, link_b, n)]
        offsets = np.searchsorted(link_row, np.arange(len(texts) + 1)).astype(np.int32)
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.bincount(row, minlength=len(texts))),
            "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["a", "b", "n"])),
        }

    def align_range(self, piece: str, skip: int, size: int) -> tuple[bool, int, int, Fragment]:
        """Whether the tokens spell ``piece``, and those that end within ``size`` bytes after the first ``skip`` ones."""
        (a,), (b,) = self.encode([piece])
        if not len(a):
            return False, 0, 0, NOTHING
        kept = []
        for ids, sizes in ((a, self.sizes_a), (b, self.sizes_b)):
            ends = np.cumsum(sizes[ids]) - skip
            here = (ends > 0) & (ends <= size)
            kept += [ids[here], ends[here]]
        return True, len(kept[0]), len(kept[2]), fragment(*kept)


@lru_cache(maxsize=2)
def _pair(byte_path: str, piece_path: str) -> _Pair:
    """Loaded once per worker process."""
    return _Pair(byte_path, piece_path)


def _fresh_start(text: str, begin: int, end: int, last: bool = False) -> int:
    """The first (or last) single space between visible characters in a part of the text, or -1.

    No token by either tokenizer reaches over such a place, and what stands before it has
    no influence on the tokens behind it.
    """
    at = text.rfind(" ", begin, end) if last else text.find(" ", begin, end)
    while at > 0:
        if at + 1 < len(text) and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
        at = text.rfind(" ", begin, at) if last else text.find(" ", at + 1, end)
    return -1


def text_ranges(text: str, range_chars: int = RANGE_CHARS, context_chars: int = CONTEXT_CHARS) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges: for each, the range with its context, the bytes before it there and its own bytes.

    The context reaches to places where both tokenizers start afresh, so the tokens
    that end in a range can be told without the rest of the text. Where none is near,
    as in one very long word, the range itself goes on to the next such place.
    """
    begin, context = 0, 0
    while begin < len(text):
        end = begin + range_chars
        if end >= len(text):
            end = after = len(text)
            following = end
        else:
            after = _fresh_start(text, end, end + context_chars)
            following = _fresh_start(text, max(begin, end - context_chars), end + 1, last=True)
            if after < 0 or following < 0:
                after = _fresh_start(text, end, len(text))
                end = after = following = after if after > 0 else len(text)
        yield text[context:after], len(text[context:begin].encode()), len(text[begin:end].encode())
        begin, context = end, following


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, range_chars: int = RANGE_CHARS, context_chars: int = CONTEXT_CHARS
) -> DataFrame:
    """Align the tokens that two tokenizers make of each text of ``docs`` (doc_id, text), with a space put before it.

    Tokenizer a is a byte-level vocabulary for the tokenizers library, b a sentencepiece
    model whose pieces hold spaces only at their beginning. Where a token of each ends at
    the same byte, a group ends. Texts of up to ``range_chars`` characters are aligned
    whole. Longer ones are cut into ranges that different tasks align; each gives a
    ``Fragment``, and neighbouring fragments are put together step by step, as in a tree.

    Returns one row per row: row (unique), doc_id, n_a, n_b, n_groups, groups, written as
    ``a1,a2|b1;a3|b2,b3``, and links, how often the last tokens of a group were which pair.
    Texts that are null or empty, or that a tokenizer does not spell exactly, have no
    tokens. Repeated rows are aligned each; other columns are not read.
    """
    share_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    is_long = F.length("text") >= range_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                row, doc_id, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                texts = [" " + t if t else "" for t in texts.to_pylist()]
                yield pa.record_batch({"row": row, "doc_id": doc_id} | _pair(byte_path, piece_path).align(texts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part, (piece, skip, size) in enumerate(text_ranges(" " + text, range_chars, context_chars)):
                    found = [row], [doc_id], [part], [piece], [skip], [size]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(found, kinds)], names)

    names = ["row", "doc_id", "part", "piece", "skip", "size"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    ranges = store(
        texts.filter(is_long).mapInArrow(cut, "row long, doc_id long, part int, piece string, skip long, size long"), "text_ranges"
    )

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*((*head, f.closed, n_a, n_b, f.n_groups, f.groups, f.links, *f.head, *f.tail) for *head, n_a, n_b, f in found))
        return pa.record_batch([pa.array(c, k.type) for c, k in zip(columns, fragment_schema)], schema=fragment_schema)

    link = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
    counts, ids = ["n_a", "n_b", "n_groups"], ["head_a", "head_b", "tail_a", "tail_b"]
    fragment_schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("sound", pa.bool_()), ("closed", pa.bool_())]
        + [(c, pa.int64()) for c in counts] + [("groups", pa.string()), ("links", link)] + [(c, pa.list_(pa.int32())) for c in ids]
    )

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, part, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                sound, n_a, n_b, found = _pair(byte_path, piece_path).align_range(*piece)
                yield rows_of([(row, doc_id, part, sound, n_a, n_b, found)])

    def put_together(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        parts = [
            Fragment(r["closed"], (r["head_a"], r["head_b"]), r["n_groups"], r["groups"], r["links"], (r["tail_a"], r["tail_b"]))
            for r in rows
        ]
        first, sound = rows[0], all(r["sound"] for r in rows)
        n_a, n_b = (sum(r[c] for r in rows) for c in ("n_a", "n_b"))
        found = reduce(compose, parts)
        return pa.Table.from_batches([rows_of([(first["row"], first["doc_id"], first["part"] // FAN_IN, sound, n_a, n_b, found)])])

    parts = store(ranges.repartition("row", "part").mapInArrow(align_ranges, FRAGMENT), "fragments")
    most = parts.agg(F.max("part")).first()[0] or 0
    while most > 0:
        step = parts.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("above")).applyInArrow(put_together, FRAGMENT)
        parts, most = store(step, "fragments"), most // FAN_IN

    # the head of a whole text is its first group
    sides = [F.array_join(F.col(c).cast("array<string>"), ",") for c in ("head_a", "head_b")]
    first_link = F.struct(
        F.element_at("head_a", -1).alias("a"), F.element_at("head_b", -1).alias("b"), F.lit(1).alias("n")
    )
    groups = F.rtrim(F.concat(F.concat_ws("|", *sides), F.lit(";"), "groups"), F.lit(";"))
    sound = lambda value, other: F.when(F.col("sound"), value).otherwise(other)
    long_texts = parts.select(
        "row", "doc_id", *(sound(F.col(c), F.lit(0)).alias(c) for c in ("n_a", "n_b")),
        sound(F.col("n_groups") + 1, F.lit(0)).alias("n_groups"), sound(groups, F.lit("")).alias("groups"),
        sound(F.concat(F.array(first_link), "links"), F.array().cast(LINKS)).alias("links"),
    )
    return texts.filter(~is_long).mapInArrow(whole, ALIGNED).unionByName(long_texts)


def score_links(aligned: DataFrame) -> DataFrame:
    """How common each row's links are in the whole corpus: rows of (row, n_links, n_best, count_sum).

    ``aligned`` is a stored result of ``align_tokens``; only row and links are read. The count of a
    pair of ids is how many links of all texts hold it. ``n_best`` counts links whose
    pair is the most frequent one for its id by b, ties included; ``count_sum`` adds up the
    counts of all links. Rows without links are left out.
    """
    links = aligned.select("row", F.inline("links"))
    counts = store(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "link_counts")
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    # stored, so that its size decides how the join below is done
    counts = store(counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("is_best")), "link_counts")
    return links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
