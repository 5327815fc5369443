"""Chat conversations as token ids with a loss mask, assembled from separately encoded segments."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tokens import encoder
from barsmith.llm.workers import share_package

#: Strings that stand for the reserved ids when a conversation is shown as text.
TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings of this and other common templates; none may stand in a content as it is.
CONTROL_STRINGS = (TURN, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL_STRINGS))

FORMATTED = "conv_id long, position long, token_start long, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string.

    Control strings that already hold backslashes there get one more, so
    ``unescape`` gives back every text exactly.
    """
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Assemble conversations (conv_id, turn, role, text) into token ids and a loss mask.

    Role and text of each turn are escaped and encoded by themselves; three reserved
    ids, the first beyond the vocabulary, open the turn, separate role from text and
    close it. The loss mask, true on the tokens of assistant texts alone, is the
    prefix sum of marks at the edges of those texts.

    Returns one row per turn, in order within each conversation: its ``position`` from
    0, ``token_start`` (the conversation's tokens before it), ids and mask. Turns are
    encoded before they are brought together, and pass through one at a time, so a
    conversation may be of any length. Null roles and texts count as empty; equal turn
    numbers are ordered by role and text; repeated rows are repeated turns; other
    columns are not read.
    """

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            role, text = ([encode.encode(escape(x or "")) for x in c.to_pylist()] for c in batch.columns[2:])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(role, pa.binary()), pa.array(text, pa.binary()), batch.column(2)], ["conv_id", "turn", "role_ids", "text_ids", "role"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = len(encoder(tokenizer_path).token_bytes())
        current, position, start = object(), 0, 0
        for batch in batches:
            conv_ids, _, roles, texts, names = (c.to_pylist() for c in batch.columns)
            positions, starts, ids, marks = [], [], [], [np.zeros(0, np.int8)]
            for conv_id, role, text, name in zip(conv_ids, roles, texts, names):
                if conv_id != current:
                    current, position, start = conv_id, 0, 0
                piece = np.concatenate(
                    [[turn], np.frombuffer(role, "<u4"), [turn + 1], np.frombuffer(text, "<u4"), [turn + 2]]
                ).astype(np.int32)
                edges = np.zeros(len(piece), np.int8)
                if name == "assistant":
                    edges[len(role) // 4 + 2] += 1
                    edges[-1] -= 1
                positions.append(position)
                starts.append(start)
                ids.append(piece)
                marks.append(edges)
                position, start = position + 1, start + len(piece)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            mask = np.cumsum(np.concatenate(marks)).astype(bool)
            yield pa.record_batch(
                [
                    pa.array(conv_ids, pa.int64()),
                    pa.array(positions, pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])),
                    pa.ListArray.from_arrays(ends, mask),
                ],
                ["conv_id", "position", "token_start", "token_ids", "loss_mask"],
            )

    share_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    encoded = rows.mapInArrow(encode_turns, "conv_id long, turn long, role_ids binary, text_ids binary, role string")
    together = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_ids", "text_ids")
    return together.mapInArrow(assemble, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read the turns back from formatted conversations.

    Returns, for each row of ``format_conversations`` and in its order: conv_id,
    position, role, text, loss_text (the text under the loss mask, unescaped) and
    shown_chars, the characters of the turn as a string with its control strings.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path).token_bytes()
        shown = [*known, TURN.encode(), BODY.encode(), END.encode()]
        decode = lambda ids: b"".join([shown[i] for i in ids.tolist()]).decode()
        for batch in batches:
            out = {k: [] for k in ("role", "text", "loss_text", "shown_chars")}
            for row, mask in zip(batch.column("token_ids"), batch.column("loss_mask")):
                ids, on = row.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                body = int(np.flatnonzero(ids == len(known) + 1)[0])
                out["role"].append(unescape(decode(ids[1:body])))
                out["text"].append(unescape(decode(ids[body + 1 : -1])))
                out["loss_text"].append(unescape(decode(ids[on])))
                out["shown_chars"].append(len(decode(ids)))
            yield pa.record_batch(
                [batch.column("conv_id"), batch.column("position"), *[pa.array(out[k], pa.string()) for k in ("role", "text", "loss_text")], pa.array(out["shown_chars"], pa.int64())],
                ["conv_id", "position", "role", "text", "loss_text", "shown_chars"],
            )

    share_package(formatted.sparkSession)
    return formatted.mapInArrow(read, "conv_id long, position long, role string, text string, loss_text string, shown_chars long")


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation with digests of what ``read_conversations`` gives back.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256 and
    loss_chars the text under the loss mask; formatted_chars the conversation as a
    string with its control strings. Turns are hashed as they pass by, in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for conv_id, turns in groupby(rows, key=lambda r: r[0]):
            said, learnt, n, learnt_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, role, text, loss_text, shown in turns:
                said.update(f"{role}\n{text}\n".encode())
                learnt.update(loss_text.encode())
                n, learnt_chars, chars = n + 1, learnt_chars + len(loss_text), chars + shown
            out.append((conv_id, n, said.hexdigest(), learnt_chars, learnt.hexdigest(), chars))
            if len(out) == 10_000:
                yield as_batch(out)
                out = []
        yield as_batch(out)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return read_conversations(formatted, tokenizer_path).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
