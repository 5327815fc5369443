"""Content-defined anchors: places in a text that every copy of the text around them shares."""

from __future__ import annotations

import numpy as np

#: Length of the strings whose hashes choose the anchors.
GRAM = 32

#: Windows hashed at once; longer texts are taken in overlapping blocks.
BLOCK = 1 << 19

_PLACE_BITS = 20

#: A number for each byte value, the same in every process.
BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def join_hashes(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """Hash of two neighbouring strings, from theirs."""
    h = left * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + (right ^ (right >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _append(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A quicker ``join_hashes`` for hashes that are already spread over all 64 bits."""
    out = left * _MULTIPLIER
    out += right
    out ^= out >> np.uint64(32)
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``GRAM`` bytes that start at each byte, put together from halves."""
    hashes, size = BYTE_HASHES[data], 1
    while size < GRAM:
        hashes, size = _append(hashes[:-size], hashes[size:]), size * 2
    return hashes


def string_hashes(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at some places, from the grams that cover them."""
    out = grams[at]
    for begin in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        out = _append(out, grams[at + begin])
    return out


def anchored_runs(text: bytes, length: int = 100, ends: bool = True) -> dict[str, np.ndarray]:
    """Group the strings of ``length`` bytes in a text by anchor.

    A string's anchor is the place of the smallest hash among its GRAM-byte strings,
    the last of them if equal. It depends on the string alone, so equal strings have
    their anchors at the same distance. Strings that follow each other and share an
    ``anchor`` form a run from ``first`` to ``last``; ``gram`` is the hash at the anchor, and
    ``head`` and ``tail`` the hashes of the run's first and last string, which together
    cover it; they are left out without ``ends``.
    """
    names = ["gram", "first", "last", "anchor", *(["head", "tail"] if ends else [])]
    parts = []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        block = data[at : at + BLOCK + length - 1]
        gram = gram_hashes(block)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        key = (gram & ~place) | (place - np.arange(len(gram), dtype=np.uint64))
        # the smallest of the length - GRAM + 1 keys within each string
        reach, low = 1, key
        while reach * 2 <= length - GRAM + 1:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        rest = length - GRAM + 1 - reach
        low = np.minimum(low[: len(low) - rest], low[rest:])
        anchor = (place - (low & place)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        part = [gram[anchor[first]], first + at, last + at, anchor[first] + at]
        if ends:
            part += np.split(string_hashes(gram, np.concatenate([first, last]), length), 2)
        parts.append(part)
    if not parts:
        parts = [[np.zeros(0, np.int64 if n in ("first", "last", "anchor") else np.uint64) for n in names]]
    return dict(zip(names, map(np.concatenate, zip(*parts))))
