"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drainwatch.llm.text_arrays import ALNUM_OR_SIGNS, find_words, hash_words, mix, row_blocks, text_buffer

BITS = 18
_LONG = np.uint64(0x9E3779B97F4A7C15)


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word n-grams of each text, row by row, and where each text's begin (plus the end).

    Every word gives three: itself in lower case, the pair with the word before it, and the written forms of three words
    in a row (capitals, length, signs, and whether the word was in the text before). Runs of signs are words.
    """
    data, offsets = text_buffer(column)
    starts, ends, bounds = find_words(data, offsets, ALNUM_OR_SIGNS)
    word = hash_words(data, starts, ends)
    n = len(word)
    if not n:
        return np.zeros(0, np.int64), 3 * bounds
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    own = mix(word ^ (doc.astype(np.uint64) * _LONG))
    order = np.argsort(own, kind="stable")
    seen = np.zeros(n, np.uint64)
    seen[order[1:]] = own[order[1:]] == own[order[:-1]]
    first, second = data[starts], data[np.minimum(starts + 1, ends - 1)]
    capitals = ((first >= 65) & (first <= 90)).astype(np.uint64) * 2 + ((second >= 65) & (second <= 90))
    form = (((np.minimum(ends - starts, 15).astype(np.uint64) * 4 + capitals) * 2) + seen) * 2 + (ALNUM_OR_SIGNS[first] == 2)
    before = np.zeros((2, n), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = np.where(doc[back:] == doc[:-back], form[:-back] + np.uint64(1), 0)
    previous = np.zeros(n, np.uint64)
    previous[1:] = np.where(doc[1:] == doc[:-1], word[:-1], 0)
    grams = np.stack([word, word * _LONG ^ previous, (before[1] << np.uint64(24)) + (before[0] << np.uint64(12)) + form + (np.uint64(1) << np.uint64(40))], 1)
    return (mix(grams.ravel()) >> np.uint64(64 - BITS)).astype(np.int64), 3 * bounds


class QualityModel:
    """Weights of the n-grams of a text; a text is the mean of its n-grams, so its length alone says nothing."""

    def __init__(self, texts: pa.Array, good: np.ndarray, epochs: int = 4, rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3, scale: float = 30.0):
        self.scale, self.examples = scale, len(texts)
        size = (1 << BITS) + 1  # the last weight is the offset
        lead, squares = np.zeros(size), np.zeros(size)
        rows = []
        for a, b in row_blocks(texts):
            grams, bounds = word_grams(texts.slice(a, b - a))
            for s, e in zip(bounds[:-1], bounds[1:], strict=True):
                bucket, count = np.unique(grams[s:e], return_counts=True)
                rows.append((np.append(bucket, size - 1), np.append(count * (scale / max(1, e - s)), 1.0)))
        share = np.array([max(1, (good == 0).sum()), max(1, (good == 1).sum())]) * 2 / max(1, len(good))

        def weights(at: np.ndarray) -> np.ndarray:
            z = lead[at]
            return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(squares[at])) / rate + l2))

        random = np.random.default_rng(7)
        for _ in range(epochs):
            for i in random.permutation(len(rows)):
                at, value = rows[i]
                w = weights(at)
                p = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
                slope = (p - good[i]) / share[good[i]] * value
                sigma = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
                lead[at] += slope - sigma * w
                squares[at] += slope**2
        everything = weights(np.arange(size))
        self.weights, self.offset = everything[:-1].astype(np.float32), float(everything[-1])

    @classmethod
    def average(cls, models: list[QualityModel]) -> QualityModel:
        """The mean of models of different texts, weighted by how many each has learned from."""
        mean, share = copy(models[0]), [m.examples for m in models]
        mean.examples = sum(share)
        mean.weights = np.average([m.weights for m in models], axis=0, weights=share).astype(np.float32)
        mean.offset = float(np.average([m.offset for m in models], weights=share))
        return mean

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability, from 0 to 1, that a text is good."""
        out = [np.zeros(0)]
        for a, b in row_blocks(column, 4 << 20):
            grams, bounds = word_grams(column.slice(a, b - a))
            total = np.concatenate([[0], np.cumsum(self.weights[grams], dtype=np.float64)])
            mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
            out.append(1 / (1 + np.exp(-np.clip(self.scale * mean + self.offset, -30, 30))))
        return np.concatenate(out)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of a text column; null and empty texts get the score of the offset alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
