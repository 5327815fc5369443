"""Alignment of two tokenizers against plain Python on whole texts."""

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barsmith.llm.alignment import _pair, align_tokens, compose, fragment, score_links, text_ranges
from barsmith.sources.tables import store


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: other scripts, white space of all kinds, special tokens' strings, very long words."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(80)] + ["don't", "x2y", "été,", "Привет", "数据", "😀", "<|endoftext|>", "</s>", "<0x41>"]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", "\t", "\xa0 "]) for _ in range(n))
    out = [say(rng.randint(1, 60)) for _ in range(20)]
    return [*out, None, "", " ", "   a", "a  ", "x▁y", "long " * 60 + "x▁y " * 3 + "end " * 60, "b" * 500, say(800), "12345 " * 200, "a\x00b", out[0]]


def plain(files, text):
    """(A ids, B ids) of every group; nothing where a tokenizer changes the text."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    shown = _pair(*files)
    if not text or "▁" in text:
        return []
    groups, here, ends = [], ([], []), [0, 0]
    streams = [[(i, len(shown.a[i])) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, len(shown.b[i])) for i in b.encode(text)]]
    while any(streams):
        side = 0 if ends[0] <= ends[1] else 1
        token, size = streams[side].pop(0)
        here[side].append(token)
        ends[side] += size
        if ends[0] == ends[1]:
            groups.append(here)
            here = ([], [])
    return groups


def test_alignment_equals_plain_python(spark, texts, files):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1), (3, texts[3], 1)], "doc_id long, text string, row int")
    expected = [plain(files, t) for t in texts]
    pairs = Counter((a[-1], b[-1]) for groups in [*expected, plain(files, "a b"), expected[3]] for a, b in groups)
    most = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    for ranges in ({}, {"range_chars": 40, "context_chars": 15}):
        aligned = store(align_tokens(docs, *files, **ranges), "aligned")
        rows = aligned.join(score_links(aligned), "row", "left").collect()
        assert len(rows) == len(texts) + 2
        for r in rows:
            groups = expected[r.doc_id] if r.doc_id is not None else plain(files, "a b")
            assert r.groups == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), texts[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
            links = [(a[-1], b[-1]) for a, b in groups]
            found = Counter()
            for x in r.links:
                found[x.a, x.b] += x.n
            assert found == Counter(links)
            counts = [pairs[link] for link in links]
            assert (r.n_links or 0, r.count_sum or 0) == (len(links), sum(counts))
            assert (r.n_best or 0) == sum(pairs[link] == most[link[1]] for link in links)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_fragments_compose_in_any_order():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(2, 40))
        a_ends, b_ends = (np.union1d(rng.choice(n, rng.integers(1, n)), [n]) for _ in range(2))
        a_ends, b_ends = a_ends[a_ends > 0], b_ends[b_ends > 0]
        a, b = np.arange(len(a_ends)), np.arange(len(b_ends))
        whole = fragment(a, a_ends, b, b_ends)
        x, y = sorted(rng.integers(0, n + 1, 2))
        parts = []
        for low, high in ((0, x), (x, y), (y, n)):
            in_a, in_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
            parts.append(fragment(a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]))
        assert reduce(compose, parts) == compose(parts[0], compose(parts[1], parts[2])) == whole


def test_ranges_cover_each_byte_once():
    # made-up text: a word longer than a range, and none of the places where tokenizers start afresh
    for text in (" a b " * 30 + "x" * 90 + " é b" * 40, " " + "x" * 200, " x" * 99):
        data, at = text.encode(), 0
        for piece, skip, size in text_ranges(text, 32, 10):
            assert piece.encode()[skip : skip + size] == data[at : at + size] and piece[0] == " "
            at += size
        assert at == len(data)
