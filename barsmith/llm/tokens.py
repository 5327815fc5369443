"""Token ids of texts, by a byte-level BPE tokenizer file, inside Spark's Python workers."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into pieces before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one ``bytes`` object per text.

    A byte-level vocabulary whose ids follow the order of its merges is encoded by
    tiktoken, which gives the same ids several times faster; any other tokenizer
    file, and a text that holds one of the special tokens, by the tokenizers library.
    """

    def __init__(self, path: str):
        # Spark already runs one worker per core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.special, self.vocab = list(added), spec["model"]["vocab"] | added
        self.ranked = self._ranked(spec)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizers library's own, loaded only when a text needs it."""
        return Tokenizer.from_file(self.path)

    def _ranked(self, spec: dict) -> tiktoken.Encoding | None:
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (
            before.get("type") != "ByteLevel"
            or before.get("add_prefix_space")
            or not before.get("use_regex", True)
            or spec.get("normalizer") is not None
            or model["type"] != "BPE"
        ):
            return None
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        ranks = {b: i for i, b in enumerate(self.token_bytes()) if b and b.decode("utf-8", "replace") not in self.special}
        return tiktoken.Encoding("texts", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        if self.ranked and not any(s in text for s in self.special):
            ids = self.ranked.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for, by id."""
        shown = _bytes_by_shown_character()
        out = [b""] * (max(self.vocab.values()) + 1)
        for token, i in self.vocab.items():
            out[i] = token.encode() if token in self.special else bytes(shown[c] for c in token)
        return out


def _bytes_by_shown_character() -> dict[str, int]:
    """Byte-level vocabularies show printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)
