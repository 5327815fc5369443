"""Fill-in-the-middle examples against the same rule in plain Python."""

import hashlib
import re

from barsmith.llm.infill import infill_examples, restored_text


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", p, m, s, f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", p, m, s, f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_plain_python(spark):
    # made-up texts: markers and their halves, white space at both ends, other planes, very long ones
    texts = [
        None, "", " ", "\n\t x", "a b  c\n", "<P> a", "a <S", "M> <M", "😀 é x   y", "$1 \\2 {3}", "one\x00two\r\n",
        "word " * 200_000, " " * 100_000, "x" * 300_000, "a b c d e f g",
    ]
    rows = [(i, texts[i % len(texts)], 0, "k") for i in range(8 * len(texts))]
    rows += [(None, "a b c", 0, None), (None, None, 0, None), rows[14]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h1 int, cut string").repartition(4)
    made = infill_examples(docs)
    found = made.withColumn("restored", restored_text(made.output, made.form)).collect()
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted((tuple(r[:-1]) for r in found), key=key) == sorted(((i, *expected(i, t)) for i, t, *_ in rows), key=key)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infill_examples(docs.limit(0)).count() == 0
