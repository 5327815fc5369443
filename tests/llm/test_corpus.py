"""The text corpus operators on small rows that the tests make up, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from barsmith.llm import quality, suffixes, toxicity
from barsmith.llm.chat import conversation_digests, escape, format_conversations, read_conversations, unescape
from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.licenses import license_templates, scan_licenses
from barsmith.llm.mixing import mix_sources, text_tokens
from barsmith.llm.neighbours import nearest_neighbours
from barsmith.llm.packing import choose_cuts, pack_documents
from barsmith.llm.quality import fit_quality_scorer, score_quality
from barsmith.llm.simhash import fingerprint, near_duplicates, near_fingerprints
from barsmith.llm.toxicity import SpanTagger, fit_span_tagger, score_toxicity
from barsmith.sources.tables import store
from corpus_pipeline import STAGES, balance_sources, run

# "length", "key" and "_bits" clash with names that operators use themselves
DOCS = "doc_id long, text string, source string, length int, key string, _bits string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = say(40), say(120)
    out = [say(rng.randint(1, 90)) for _ in range(20)]
    out += [base, base, base.upper(), base + " end", passage, say(9) + " " + passage + " " + say(9), passage[3:] + say(4)]
    out += [None, "", " ", "x", say(5000), "ab " * 400, "ab " * 300, "All rights reserved. CC-BY", "Released under the MIT License."]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], 1, "k", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "x", None, None, None, None)], DOCS).repartition(3).cache()


def test_repeats_equal_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", 20)  # so that buckets have neighbours to compare with
    seen, expected = set(), {}
    for i, text in enumerate([*texts, "x"]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i if i < len(texts) else None] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = suffixes.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in enumerate([*texts, "x"]):
        groups.setdefault((t or "").encode().lower(), []).append(i if i < len(texts) else None)
    found = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    for ids in groups.values():
        for i in ids:
            keep = max(x for x in ids if x is not None)
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(ids), i == keep)


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_python(texts):
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_placed_fingerprints_are_not_broadcast(spark):
    few = store(spark.createDataFrame([(0,), (3,), (7,), (1 << 40,)], "fingerprint long"), "few_fingerprints")
    pairs = near_fingerprints(few)
    assert {tuple(r) for r in pairs.collect()} == {(0, 3), (0, 1 << 40), (3, 7)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert {i: found[i] for i in prints} == group and len(found) == len(prints) + 1


def test_packing_holds_every_token_once(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer)
    pieces = pack_documents(docs, tokenizer, length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = known.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(p.token_ids) for p in own) == np.array(ids, "<u4").tobytes()
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 64


def test_cuts_have_the_least_cost():
    stops, fees = np.array([3, 5, 8, 9, 12, 16]), np.array([0, 4, 1, 3, 0, 0])

    def cost(cuts):
        begins = [0, *cuts[:-1]]
        if any(e - b > 8 for b, e in zip(begins, cuts)):
            return np.inf
        return sum(8 - (e - b) for b, e in zip(begins, cuts)) + sum(fees[list(stops).index(c)] for c in cuts)

    every = [[s for i, s in enumerate(stops[:-1]) if m >> i & 1] + [16] for m in range(32)]
    assert cost(choose_cuts(stops, fees, 8)) == min(map(cost, every))


def test_chat_round_trip(spark, tokenizer):
    # made-up turns: control strings, escaped ones, nulls, repeated turn numbers
    said = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s>", None, "<|im_start|>user<|im_sep|>", "é\n"]
    rows = [(1, i // 2, ["user", "assistant"][i % 2], t) for i, t in enumerate(said)] + [(2, 0, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(turns, tokenizer)
    expected = sorted((c, t, r or "", x or "") for c, t, r, x in rows)
    back = read_conversations(formatted, tokenizer).orderBy("conv_id", "position").collect()
    assert sorted((r.conv_id, r.role, r.text) for r in back) == sorted((c, r, x) for c, _, r, x in expected)
    assert all(r.loss_text == (r.text if r.role == "assistant" else "") for r in back)
    digest = {r.conv_id: r for r in conversation_digests(formatted, tokenizer).collect()}
    assert digest[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and digest[1].n_turns == 5
    assert all(unescape(escape(x or "")) == (x or "") for x in said)


def test_licenses(spark, docs, texts):
    found = {r.doc_id: r for r in scan_licenses(docs, license_templates(spark)).collect()}
    assert len(found) == len(texts) + 1
    reserved, mit = found[len(texts) - 2], found[len(texts) - 1]
    assert (reserved.n_phrases, reserved.first_word, reserved.last_word, reserved.labels) == (2, 0, 3, ["cc-by", "reserved"])
    assert mit.labels == ["mit"] and mit.phrase_labels == [] and found[0].labels == []


def test_license_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["CC", "by", "GENERAL", "public", "license", "all", "Rights", "reserved", "été", "x1"]
    # made-up texts, so short of words that phrases arise by chance; and a very long one
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "..."]) for _ in range(n)) for n in [30] * 40 + [150_000]]
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs, license_templates(spark)).collect()}
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text))
        at = [(p, label) for phrase, label in phrases.items() for p in range(len(split)) if tuple(split[p : p + len(phrase)]) == phrase]
        places, r = [p for p, _ in at], found[i]
        assert (r.n_words, r.n_phrases, r.first_word, r.last_word) == (len(split), len(at), min(places, default=None), max(places, default=None))
        assert r.phrase_labels == sorted({label for _, label in at}) and set(r.phrase_labels) <= set(r.labels)


def test_licenses_in_other_words(spark):
    # license lines made up for the test
    lines = {
        "Licensed under the MIT License": ["mit"],
        "The MIT License (MIT)": ["mit"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "Licensed under the Apache License 2.0": ["apache-2.0"],
        "Apache License, Version 2.0, January 2004": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Available under the 3-clause BSD license": ["bsd"],
        "This file is under the GPLv3.": ["gpl"],
        "Creative Commons Attribution 4.0": ["cc-by"],
        "Kommen Sie mit, die Apache fliegen": [],
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, license_templates(spark)).collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())


def test_mixing_limits_repeats_and_keeps_the_budget(spark):
    rows = [(i, "word " * (1 + i % 40), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = docs.select(text_tokens(docs.text).alias("n")).groupBy().sum("n").first()[0]
    mixed = mix_sources(docs, max_repeats=3.0, block_tokens=2000).withColumn("n", text_tokens(docs.text))
    assert 0.98 * total <= mixed.groupBy().sum("n").first()[0] <= total
    repeats = {r.source: r.n for r in mixed.groupBy("source", "doc_id").count().groupBy("source").agg({"count": "max"}).toDF("source", "n").collect()}
    assert repeats == {"small": 3, "big": 1}


def test_mixing_keeps_every_source(spark):
    schema = "doc_id long, text string, source string"
    lone = spark.createDataFrame([(i, "word " * 20, f"site {i}") for i in range(30)], schema)
    assert mix_sources(lone, budget_share=0.9, max_repeats=1.0).count() == 30


def test_mixing_passes_over_a_document_beyond_the_budget(spark):
    # each source has one long document, somewhere in its permutation
    rows = [(i, "word" * (1000 if i % 20 == i // 20 else 1), f"site {i // 20}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, budget_share=10.5 / 1019, max_repeats=1.0).collect()
    assert Counter(r.source for r in mixed) == {f"site {i}": 10 for i in range(20)}
    assert {r.text for r in mixed} == {"word"}


def test_balancing_sources_keeps_every_document(spark):
    sources = ["big"] * 60 + ["half"] * 30 + ["small"] * 5
    rows = [(i, f"{i:04} " * 20, s) for i, s in enumerate(sources)]
    for some in (rows, rows[:60]):  # with one source alone there is nothing to balance
        balanced = balance_sources(spark, spark.createDataFrame(some, "doc_id long, text string, source string"), "")
        readings = Counter(r.doc_id for r in balanced.collect())
        assert set(readings) == {i for i, _, _ in some}
        assert all(readings[i] in {"big": (1,), "half": (1, 2), "small": (4,)}[s] for i, _, s in some)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 16)).astype(np.float32)
    x[250:] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=5).collect()
    scores = x.astype(float) @ x.T.astype(float)
    hits = 0
    for q in range(0, 300, 20):
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[q, i], 12), i))[:5]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 75 and hits >= 0.9 * 75


def test_quality_and_toxicity_learn(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(300)]
    bad = [" ".join(w + "###" for w in rng.choices(words, k=60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None])], "doc_id long, text string")
    kept = {r.doc_id: r.quality >= 0.5 for r in score_quality(docs, fit_quality_scorer(docs)).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 360)) and len(kept) == 361
    # a made-up insult in every fifth text, in changing forms
    rows = [(i, f"{t} zorkel{'abcde'[i % 7 % 5]} {t}" if i % 5 == 0 else t, int(i % 5 == 0)) for i, t in enumerate(good)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_span_tagger(labelled.filter("doc_id < 200"))
    scored = {r.doc_id: r for r in score_toxicity(labelled, model).collect()}
    assert all((scored[i].score >= 0.3) == (i % 5 == 0) for i in range(200, 300))
    text = rows[205][1]
    assert [text[s.start : s.end][:6] for s in scored[205].spans] == ["zorkel"]
    # a letter that becomes two in lower case must not shift the spans behind it
    turkish = spark.createDataFrame([(1, "İİİ İstanbul " + text), (2, None)], "doc_id long, text string")
    one, none = score_toxicity(turkish, model).orderBy("doc_id").collect()
    assert [("İİİ İstanbul " + text)[s.start : s.end][:6] for s in one.spans] == ["zorkel"] and none.spans == []


def test_quality_sample_takes_null_texts_in_proportion(spark, monkeypatch):
    sampled = []
    monkeypatch.setattr(quality, "store", lambda rows, job: sampled.append(rows.count()) or store(rows, job))
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('word ', id), null) AS text")
    fit_quality_scorer(docs, most_rows=300)
    assert 200 <= sampled[0] <= 2 * 400  # one or two rows for each document


def test_toxic_documents_are_bounded_apart_from_harmless_ones(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(SpanTagger, "fit_documents", lambda self, x, y, weight: fitted.append((y, weight)))
    # a made-up insult in every second text
    rows = [(f"text {i} " + "zorkel" * (i % 2), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    fit_span_tagger(labelled, most_harmless=20, most_toxic=50)
    y, weight = fitted[0]
    assert (len(y), y.sum()) == (70, 50) and weight[y == 1].sum() == weight[y == 0].sum() == 100


def test_copies_enter_the_toxicity_fit_in_proportion(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(SpanTagger, "fit_documents", lambda self, x, y, weight: fitted.append(y))
    monkeypatch.setattr(toxicity, "_feature_ids", lambda words: fitted.append(words) or np.zeros((len(words), 4), np.int64))
    # made-up texts: half of the harmless ones are copies, every third one has an insult
    rows = [(i, "zorkel " + "abcdefghij"[i % 10] * 9 if i % 3 == 0 else "copy" if i % 3 == 1 else f"word{'x' * (i % 50)}", int(i % 3 == 0)) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fit_span_tagger(labelled, most_harmless=60)
    # with one text filling the sample there would be no other harmless word
    assert sum(w.startswith("word") for w in fitted[0]) > 5 and "copy" in fitted[0]


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(150)]
    # made-up texts: copies, near copies, junk and nulls, under names that the stages use themselves
    texts = [*good, *good[:20], *(t + " end" for t in good[:5]), *["### !!! " * 40] * 3, None, ""]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0.5, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _quality double, mix_order int, _epoch int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in STAGES[:-1]:
        left = store(stage(spark, kept, str(tmp_path)), "stage")
        assert left.schema == docs.schema, name
        kept = left
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(20, 150)) <= ids and not ids & set(range(20)) and ids >= set(range(155, 170))
    assert not ids & set(range(175, 178))
    assert kept.filter("_quality = 0.5 and mix_order = 1 and _epoch = 2").count() == kept.count()
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    for result in (
        suffixes.remove_repeats(none), exact_duplicates(none), near_duplicates(none), pack_documents(none, tokenizer),
        scan_licenses(none, license_templates(spark)), mix_sources(none), score_quality(none, fit_quality_scorer(none)),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("stage", ["exact dedup", "SimHash near-dedup"])
def test_few_dropped_documents_do_not_shuffle_the_texts(spark, stage):
    rows = [(i, f"text number {i // 2} of some made-up texts", "a", 1, "k", "b") for i in range(40)]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        kept = dict(STAGES)[stage](spark, store(spark.createDataFrame(rows, DOCS), "made_up_documents"), "")
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        assert [line for line in plan.splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line]
        assert kept.count() == 20
    finally:
        spark.conf.set(setting, before)


def test_measures_of_texts_need_no_word_shapes(monkeypatch):
    texts = ["Plain words, and 12 more.", "", "LOUD LOUD !!! a1b2"]
    known, views = quality.TextViews().measures(texts), quality.TextViews()
    monkeypatch.setattr(quality, "word_shape", None)
    assert (views.measures(texts) == known).all() and known.shape == (3, len(quality.LABELLERS))
