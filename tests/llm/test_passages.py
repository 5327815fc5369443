"""Removal of shared word passages against plain Python."""

import random

from barsmith.llm.passages import remove_shared_passages, window_lengths


def expected(rows, length):
    first = {}
    cut = [(2**63 - 1 if i is None else i, i, (t or "").encode().split()) for i, t in rows]
    for place, _, words in cut:
        for p in range(len(words) - length + 1):
            w = tuple(words[p : p + length])
            first[w] = min(first.get(w, place), place)
    out = []
    for place, i, words in cut:
        gone = [False] * len(words)
        for p in range(len(words) - length + 1):
            if first[tuple(words[p : p + length])] < place:
                gone[p : p + length] = [True] * length
        out.append((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return out


def test_shared_passages_equal_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß😀", k=rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = say(60), say(200)
    # made-up texts: copies, passages at the length's edge, repeats within one text, other white space
    texts = [say(rng.randint(1, 200)) for _ in range(20)]
    texts += [base, base, base.replace(" ", "\n\t"), base.upper(), say(20) + " " + base, base + " " + base + " end"]
    texts += [passage + " " + say(5), say(9) + "\x0b" + passage, " ".join(passage.split()[:50]), " ".join(passage.split()[:49])]
    texts += [None, "", " ", "x\xa0y\x1cz", "ha " * 300, "ha " * 51, "ha " * 49, say(20_000), " ".join(passage.split()[5:]) + " " + passage]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows += [(None, base), (None, passage), (25, passage), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, begin int, key string").repartition(4)
    for length in (50, 7):
        found = remove_shared_passages(docs, length).collect()
        got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
        assert got == sorted(expected(rows, length), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
        assert all(r.n_removed == sum(s.end - s.begin for s in r.spans) for r in found)
    assert remove_shared_passages(docs.limit(0)).count() == 0
    assert remove_shared_passages(docs.filter("doc_id < 3")).count() == 3


def test_window_lengths_double():
    assert window_lengths(50) == [13, 25, 50] and window_lengths(7) == [7] and window_lengths(100) == [13, 25, 50, 100]
