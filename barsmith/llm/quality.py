"""A quality classifier without labels: heuristic votes, weighed by expectation-maximisation, train a linear scorer."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.workers import share_package
from barsmith.sources.tables import store

#: Each labeller judges a share of the text: beyond its second bound it votes against the text, up to its first
#: bound for it, and in between not at all.
LABELLERS = {
    "symbols": (0.06, 0.12),  # characters beyond the fifth that are neither letters nor digits, white space aside
    "capitals": (0.15, 0.4),  # letters in upper case
    "repeated_words": (0.15, 0.4),  # words equal to the one before
    "commonest_word": (0.1, 0.2),  # places of the most frequent word beyond the third
    "repeated_lines": (0.1, 0.3),  # lines that stood before
    "lone_symbols": (0.05, 0.15),  # words without any letter or digit
    "decorated_words": (0.15, 0.4),  # words with two or more symbols
    "long_words": (0.02, 0.1),  # words of more than 30 characters
}

#: Buckets of the linear scorer's hashed features.
FEATURES = 1024

_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def word_shape(word: str) -> str:
    """What a word looks like: runs of letters and digits shrink to one character each, and 12 characters are enough."""
    if word.isalpha():
        return "A" if word.isupper() and len(word) > 1 else "a"
    shape = _LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word)
    return _DIGITS.sub("0", shape)[:12]


def _traits(word: str) -> tuple[int, ...]:
    """Characters, symbols, letters and capitals, and whether the word has only symbols or several."""
    if word.isalpha():
        symbols, letters = 0, len(word)
    else:
        symbols, letters = len(word) - sum(map(str.isalnum, word)), sum(map(str.isalpha, word))
    capitals = 0 if word.islower() else sum(map(str.isupper, word))
    return len(word), symbols, letters, capitals, symbols == len(word), symbols > 1


def _shape_number(word: str) -> tuple[int]:
    return (zlib.crc32(word_shape(word).encode()),)


class _Lexicon:
    """What ``examine`` finds in words; each distinct word is examined once and remembered."""

    def __init__(self, examine: Callable[[str], tuple[int, ...]], most_words: int):
        self.examine, self.most_words = examine, most_words
        self.numbers: dict[str, int] = {}
        self.found = np.zeros((0, len(examine("a"))), np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The number of each word, which is its row in ``found``."""
        fresh = list(set(words) - self.numbers.keys())
        if fresh:
            if len(self.numbers) > self.most_words:
                self.numbers, self.found, fresh = {}, self.found[:0], list(set(words))
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
            self.found = np.concatenate([self.found, np.array([self.examine(w) for w in fresh], np.int64)])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


class TextViews:
    """Measures and hashed features of texts."""

    def __init__(self, most_words: int = 100_000):
        self.traits, self.shapes = _Lexicon(_traits, most_words), _Lexicon(_shape_number, most_words)

    def _words(self, texts: list[str], lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number and text of every word, which of them repeat the word before, and the words per text."""
        split = [t.split() for t in texts]
        n = np.array([len(w) for w in split], np.int64)
        words = lexicon.look_up(list(chain.from_iterable(split)))
        text = np.repeat(np.arange(len(texts)), n)
        return words, text, (text[1:] == text[:-1]) & (words[1:] == words[:-1]), n

    def measures(self, texts: list[str]) -> np.ndarray:
        """The shares that ``LABELLERS`` judge, one row per text; an empty text has zeros."""
        words, text, repeats, n = self._words(texts, self.traits)
        traits, n_known = self.traits.found[words], len(self.traits.numbers)
        sums = np.stack([np.bincount(text, traits[:, i], len(texts)) for i in range(6)], 1)
        places, counts = np.unique(text * (n_known + 1) + words, return_counts=True)
        commonest = np.zeros(len(texts))
        np.maximum.at(commonest, places // (n_known + 1), counts)
        lines = [[x for x in map(str.strip, t.split("\n")) if x] for t in texts]
        some = np.maximum(n, 1)
        return np.column_stack(
            [
                np.maximum(sums[:, 1] - 5, 0) / np.maximum(sums[:, 0], 1),
                sums[:, 3] / np.maximum(sums[:, 2], 1),
                np.bincount(text[1:][repeats], minlength=len(texts)) / some,
                np.maximum(commonest - 3, 0) / some,
                [1 - len(set(x)) / len(x) if x else 0.0 for x in lines],
                sums[:, 4] / some,
                sums[:, 5] / some,
                np.bincount(text, traits[:, 0] > 30, len(texts)) / some,
            ]
        )

    def features(self, texts: list[str]) -> np.ndarray:
        """Hashed word shapes and pairs of neighbouring shapes, one row per text; a repeated word is a pair of its own.

        Each has the square root of its share, which gives rare and frequent shapes comparable weight.
        """
        words, text, repeats, n = self._words(texts, self.shapes)
        shape = self.shapes.found[words, 0]
        follows = text[1:] == text[:-1]
        pairs = np.where(repeats, 7, shape[:-1] * 31 + shape[1:] + 11)[follows]
        at = np.concatenate([text, text[1:][follows]]) * FEATURES + np.concatenate([shape, pairs]) % FEATURES
        return np.sqrt(np.bincount(at, minlength=len(texts) * FEATURES).reshape(-1, FEATURES) / np.maximum(n, 1)[:, None])


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))


def vote_patterns(docs: DataFrame) -> DataFrame:
    """One vote string per row of ``docs``: for each labeller + (good), - (bad) or 0 (no vote)."""
    share_package(docs.sparkSession)
    good, bad = np.array(list(LABELLERS.values())).T

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = TextViews()
        for batch in _small(batches):
            measures = views.measures([t or "" for t in batch.column(0).to_pylist()])
            votes = np.where(measures <= good, "+", np.where(measures > bad, "-", "0"))
            yield pa.record_batch([batch.column(0), pa.array(["".join(v) for v in votes], pa.string())], ["text", "votes"])

    return docs.select(F.col("text").cast("string")).mapInArrow(vote, "text string, votes string")


def weigh_votes(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a text with each vote pattern is good.

    Expectation-maximisation over how often each pattern occurs: a labeller's chance of
    each vote is estimated for good and bad texts, given the current probabilities, and
    these follow from the chances in turn. It starts by distrusting every text with a vote against it.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], float)
    cast = np.array([[[v == s for s in "+-0"] for v in p] for p in names], float)
    good = np.array([0.05 if "-" in p else 0.95 for p in names])
    for _ in range(rounds):
        share = np.clip((n @ good) / n.sum(), 0.01, 0.99)
        odds = np.log(share / (1 - share))
        chances = []
        for weight, usual in ((n * good, (0.96, 0.01, 0.03)), (n * (1 - good), (0.5, 0.3, 0.2))):
            # votes taken for granted: labellers seldom vote against good texts, and each knows some kinds of bad ones
            seen = np.einsum("p,plv->lv", weight, cast) + 0.05 * n.sum() * np.array(usual)
            chances.append(np.log(seen / seen.sum(1, keepdims=True)))
        good = 1 / (1 + np.exp(-np.clip(odds + np.einsum("plv,lv->p", cast, chances[0] - chances[1]), -30, 30)))
    return dict(zip(names, good.tolist()))


def fit_quality_scorer(docs: DataFrame, most_rows: int = 10_000) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear scorer.

    The votes of all documents are counted by pattern (at most 3 to the number of
    labellers) and weighed. Each of about ``most_rows`` documents, chosen by a hash of
    doc_id and text so that copies and null texts have their share, then counts as good and as bad to the degree of its probability in a
    logistic regression on hashed features.
    """
    voted = vote_patterns(docs)
    counted = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}
    if not counted:
        return np.zeros(FEATURES), 30.0
    weighed = weigh_votes(counted)
    part = min(1.0, most_rows / sum(counted.values()))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = TextViews()
        for batch in _small(batches):
            p = np.array([weighed[v] for v in batch.column(1).to_pylist()])
            x = list(views.features([t or "" for t in batch.column(0).to_pylist()]))
            for label, weight in ((1.0, p), (0.0, 1 - p)):
                yield pa.record_batch(
                    [pa.array(x, pa.list_(pa.float64())), pa.array(np.full(len(p), label)), pa.array(weight)], ["x", "label", "weight"]
                )

    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(1e6 * part)) if part < 1 else docs
    rows = vote_patterns(chosen).mapInArrow(featurise, "x array<double>, label double, weight double").filter("weight > 0.001")
    # the regression reads its rows many times
    rows = store(rows, "quality_sample").select(array_to_vector("x").alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=50, standardization=False).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def score_quality(docs: DataFrame, scorer: tuple[np.ndarray, float], column: str = "quality") -> DataFrame:
    """Add ``column``, the probability (0 to 1) that a document's text is good; a column of that name is replaced.

    All rows and columns are kept. A null text counts as empty, and an empty text has
    the score of a text without features.
    """
    share_package(docs.sparkSession)
    weights, intercept = scorer

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        views = TextViews()
        for texts in batches:
            # a few texts at a time, since those of a whole batch and their features take much memory
            parts = (texts.slice(i, 250).to_pylist() for i in range(0, len(texts), 250))
            z = [views.features([t or "" for t in part]) @ weights + intercept for part in parts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(z), -30, 30))))

    return docs.withColumn(column, score(F.col("text").cast("string")))
