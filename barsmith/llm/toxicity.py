"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.workers import share_package

_WORD = re.compile(r"[^\W\d_]+")

#: The model sees a word by itself and by its first letters, so that inflected forms share weights.
PREFIX_LETTERS = (4, 5, 6)
FEATURES = 1 << 18

#: Words tagged as one chain; longer texts continue in the next chain.
CHAIN_WORDS = 64

SCORED = (
    "doc_id long, score double, toxic_words double, "
    "spans array<struct<start: int, end: int, probability: double>>"
)


def word_features(word: str) -> list[str]:
    return [f"{word} ", *[word[:n] for n in PREFIX_LETTERS]]


def lowered(text: str) -> str:
    """The text in lower case, with every character at its place: Python makes two of ``İ``."""
    return text.replace("İ", "i").lower()


def _feature_ids(words: list[str]) -> np.ndarray:
    """Hashed feature ids of each word, one row per word."""
    names = pd.Series([f for w in words for f in word_features(w)], dtype=object)
    return (pd.util.hash_array(names.to_numpy()) % FEATURES).astype(np.int64).reshape(len(words), -1)


@dataclass
class SpanTagger:
    """Weights of a two-state chain (0 harmless, 1 toxic) and of the document score on top of it."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = -3.0
    #: log potentials of the transitions 0-1, 1-0 and 1-1; 0-0 is zero
    moves: np.ndarray = field(default_factory=lambda: np.zeros(3))
    #: document score: intercept, largest probability, log of the expected toxic words, their share
    document: np.ndarray = field(default_factory=lambda: np.array([-3.0, 6.0, 0.0, 0.0]))

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over chains (rows) of emission scores.

        Returns each word's probability of being toxic, and the forward and backward odds.
        """
        emit = np.exp(np.clip(scores, -30, 30))
        t01, t10, t11 = np.exp(self.moves)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, emit.shape[1]):
            before = ahead[:, t - 1]
            ahead[:, t] = emit[:, t] * (t01 + t11 * before) / (1 + t10 * before)
        for t in range(emit.shape[1] - 2, -1, -1):
            after = emit[:, t + 1] * behind[:, t + 1]
            behind[:, t] = (t10 + t11 * after) / (1 + t01 * after)
        odds = ahead * behind
        return odds / (1 + odds), ahead, behind

    def fit_chains(self, ids: np.ndarray, tags: np.ndarray, real: np.ndarray, rounds: int = 30, rate: float = 0.5) -> None:
        """Adagrad on the log-likelihood; ``ids`` is (chains, words, features), ``real`` marks words, not padding."""
        seen, seen_moves, seen_bias = np.full(FEATURES, 1e-6), np.full(3, 1e-6), 1e-6
        n = max(1.0, float(tags.sum()))
        for _ in range(rounds):
            scores = np.where(real, self.weights[ids].sum(2) + self.bias, -30.0)
            p, ahead, behind = self.marginals(scores)
            off = np.where(real, tags - p, 0.0)
            step = np.bincount(ids.ravel(), np.repeat(off.ravel(), ids.shape[2]), FEATURES) / n - 1e-4 * self.weights
            seen += step * step
            self.weights = (self.weights + rate * step / np.sqrt(seen)).astype(np.float32)
            total = off.sum() / n
            seen_bias += total * total
            self.bias += rate * total / np.sqrt(seen_bias)
            # expected and observed transitions
            after = np.exp(np.clip(scores[:, 1:], -30, 30)) * behind[:, 1:]
            before, (t01, t10, t11) = ahead[:, :-1], np.exp(self.moves)
            joint = [t01 * after, t10 * before, t11 * before * after]
            z = 1 + joint[0] + joint[1] + joint[2]
            pair = real[:, 1:]
            y0, y1 = tags[:, :-1] * pair, tags[:, 1:] * pair
            observed = [((1 - y0) * y1 * pair).sum(), (y0 * (1 - y1) * pair).sum(), (y0 * y1).sum()]
            step = np.array([o - (j / z * pair).sum() for o, j in zip(observed, joint)]) / n - 1e-3 * self.moves
            seen_moves += step * step
            self.moves = np.clip(self.moves + rate * step / np.sqrt(seen_moves), -8, 8)

    def tag(self, texts: list[str], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """Word counts of the texts and the toxic probabilities of all their words, in order."""
        words = [_WORD.findall(lowered(t)) for t in texts]
        missing = list({w for ws in words for w in ws} - known.keys())
        if missing:
            if len(known) > 500_000:
                known.clear()
                missing = list({w for ws in words for w in ws})
            known.update(zip(missing, (self.weights[_feature_ids(missing)].sum(1) + self.bias).tolist()))
        counts = np.array([len(ws) for ws in words], np.int64)
        scores = np.array([known[w] for ws in words for w in ws], np.float64)
        places, chains = chain_places(counts)
        padded = np.full(chains * CHAIN_WORDS, -30.0)
        padded[places] = scores
        return counts, self.marginals(padded.reshape(-1, CHAIN_WORDS))[0].ravel()[places]

    @staticmethod
    def summary(counts: np.ndarray, p: np.ndarray) -> np.ndarray:
        """What the document score sees: a constant, the largest probability, expected toxic words, their share."""
        ends = np.cumsum(counts)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(np.where(p >= 0.5, p, 0.0))])[np.concatenate([[0], ends])])
        top = np.zeros(len(counts))
        some = counts > 0
        if some.any():
            top[some] = np.maximum.reduceat(p, (ends - counts)[some])
        return np.column_stack([np.ones(len(counts)), top, np.log1p(np.maximum(sums, 0)), np.maximum(sums, 0) / np.maximum(counts, 1)])

    def fit_documents(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Logistic regression by Newton's method, with a slight pull to zero."""
        b = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            pull = np.eye(len(b)) * 0.1
            b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (y - p)) - pull @ b)
        self.document = b


def chain_places(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each word goes when every text starts a new chain; and the number of chains."""
    chains = -(-counts // CHAIN_WORDS)
    first = (np.cumsum(chains) - chains) * CHAIN_WORDS
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(first, counts) + within, int(chains.sum())


def telling_features(labelled: DataFrame, min_share: float = 0.9, most: int = 50_000) -> set[str]:
    """Words and word beginnings that occur in toxic documents and hardly in others.

    A feature counts when at least ``min_share`` of its documents are toxic and so many
    of them are that chance would bring forth less than one such feature.
    """
    words = F.array_distinct(F.expr(r"regexp_extract_all(lower(translate(text, 'İ', 'i')), '\\p{L}+', 0)"))
    forms = F.array_distinct(
        F.flatten(F.transform(words, lambda w: F.array(F.concat(w, F.lit(" ")), *[F.left(w, F.lit(n)) for n in PREFIX_LETTERS])))
    )
    counts = labelled.select(F.explode(forms).alias("feature"), "toxic").groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")
    )
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < rate < 1:
        return set()
    # rate ** hits < 1e-5: the number of features that share a count is of that order
    least = max(3, int(np.ceil(np.log(1e-5) / np.log(rate))))
    found = counts.filter((F.col("hits") >= least) & (F.col("hits") >= min_share * F.col("n")))
    return {r.feature for r in found.orderBy(F.desc("hits"), "feature").limit(most).collect()}


def fit_span_tagger(
    labelled: DataFrame,
    most_documents: int = 20_000,
    most_chains: int = 30_000,
    most_harmless: int = 3_000,
    most_toxic: int = 6_000,
    most_features: int = 50_000,
    most_bytes: int = 64_000_000,
) -> SpanTagger:
    """Learn from documents (doc_id, text, toxic 0 or 1) which words make them toxic.

    Labels mark whole documents. Words are labelled by ``telling_features`` in toxic
    documents and as harmless in all others, and the chain is fitted to them. At most
    about ``most_documents`` labelled documents show which words are telling; of these words
    and word beginnings the ``most_features`` most frequent count. The chain and the document
    score are fitted to at most ``most_harmless`` harmless and ``most_toxic`` toxic documents,
    weighted by how many each stands for. Their texts come to the driver, ``most_bytes`` of
    each kind at most; a text longer than a hundredth of that is left out of the fit. Of a
    document's chains, those with a telling word and one other, chosen at random, take part, and
    ``most_chains`` in all. Documents are chosen by a hash of doc_id and text, so that copies
    of a text enter in proportion. Without a label of both kinds the result calls nothing toxic.
    """
    place = F.xxhash64(*[F.col(c) for c in ("doc_id", "text") if c in labelled.columns])
    usable = labelled.filter("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"), place.alias("place")
    )
    n = usable.count()
    if n > most_documents:
        usable = usable.filter(F.pmod("place", F.lit(1_000_000)) < int(1e6 * most_documents / n))
    telling = telling_features(usable, most=most_features)
    model = SpanTagger()
    if not telling:
        return model
    sizes = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    size, order = F.octet_length("text"), F.xxhash64("place")
    harmless, toxic = (
        usable.filter((F.col("toxic") == label) & (size * 100 <= most_bytes))
        .orderBy(order)
        .limit(most)
        .withColumn("bytes", F.sum(size).over(Window.orderBy(order)))  # over the few rows that are left
        .filter(F.col("bytes") <= most_bytes)
        .select("text", "toxic")
        for label, most in ((0, most_harmless), (1, most_toxic))
    )
    docs = harmless.unionAll(toxic).toPandas()

    rng = np.random.default_rng(0)
    chains, tags = [], []
    for text, toxic in zip(docs.text, docs.toxic):
        words = _WORD.findall(lowered(text))
        marks = [bool(toxic) and any(f in telling for f in word_features(w)) for w in words]
        starts = range(0, len(words), CHAIN_WORDS)
        spare = int(rng.integers(len(starts))) * CHAIN_WORDS if words else 0
        for s in starts:
            if s == spare or any(marks[s : s + CHAIN_WORDS]):
                chains.append(words[s : s + CHAIN_WORDS])
                tags.append(marks[s : s + CHAIN_WORDS])
    if len(chains) > most_chains:
        keep = rng.permutation(len(chains))[:most_chains]
        chains, tags = [chains[i] for i in keep], [tags[i] for i in keep]
    counts = np.array([len(c) for c in chains], np.int64)
    places, _ = chain_places(counts)
    words, at = np.unique(np.array([w for c in chains for w in c], dtype=object), return_inverse=True)
    shape = (len(chains), CHAIN_WORDS)
    ids = np.zeros((shape[0] * shape[1], 1 + len(PREFIX_LETTERS)), np.int64)
    ids[places] = _feature_ids(words.tolist())[at]
    y, real = np.zeros(shape[0] * shape[1]), np.zeros(shape[0] * shape[1], bool)
    y[places], real[places] = [m for t in tags for m in t], True
    model.fit_chains(ids.reshape(*shape, -1), y.reshape(shape), real.reshape(shape))

    weight = docs.toxic.map(sizes).to_numpy(float) / docs.groupby("toxic").toxic.transform("size").to_numpy()
    model.fit_documents(model.summary(*model.tag(docs.text.tolist(), {})), docs.toxic.to_numpy(float), weight)
    return model


def score_toxicity(docs: DataFrame, model: SpanTagger) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text).

    Returns one row per row: doc_id, score (0 to 1), toxic_words (their expected
    number) and spans, the character offsets of runs of words that are more likely
    toxic than not, with their largest probability. A null text counts as empty; an
    empty one has the score of a text without toxic words. Other columns are not read.
    """
    spark = docs.sparkSession
    share_package(spark)
    shared = spark.sparkContext.broadcast(model)  # 1 MB whatever the corpus

    def spans(text: str, p: np.ndarray) -> list[dict]:
        out: list[dict] = []
        last = -2
        for i, word in enumerate(_WORD.finditer(lowered(text))):
            if p[i] >= 0.5:
                if i == last + 1:
                    out[-1] = {"start": out[-1]["start"], "end": word.end(), "probability": max(out[-1]["probability"], p[i])}
                else:
                    out.append({"start": word.start(), "end": word.end(), "probability": float(p[i])})
                last = i
        return out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                counts, p = model.tag(texts, known)
                x = model.summary(counts, p)
                ends = np.cumsum(counts)
                yield pa.record_batch(
                    [
                        batch.column(0),
                        pa.array(1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))),
                        pa.array(np.expm1(x[:, 2])),
                        pa.array(
                            [spans(t, p[e - n : e]) if top >= 0.5 else [] for t, n, e, top in zip(texts, counts, ends, x[:, 1])],
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])),
                        ),
                    ],
                    ["doc_id", "score", "toxic_words", "spans"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORED)
