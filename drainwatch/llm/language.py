"""Language identification in two steps: the family first, then the closely related languages within it."""

from __future__ import annotations

from copy import copy
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drainwatch.llm.text_arrays import SMALL_BLOCK_BYTES, row_blocks, text_buffer

BUCKETS = 1 << 12
UNDETERMINED = "und"
#: Families of common languages by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "finnic": "et fi",
}

_FOLD = np.full(256, 32, np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for every three bytes in a row of each text, letters in lower case and all else blank.

    The last two bytes of a text begin no such group and get the bucket ``BUCKETS``, which has no weight.
    """
    folded = _FOLD[data]
    capital = np.zeros(len(data), bool)  # À to Þ are the byte C3 and one of 80 to 9E
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    folded[capital] += 32
    wide = folded.astype(np.uint32)
    code = np.full(len(data), BUCKETS, np.int32)
    mixed = (wide[:-2] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (wide[2:] * np.uint32(0xC2B2AE3D))
    code[:-2] = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    for back in (1, 2):
        last = offsets[1:] - back
        code[last[last >= offsets[:-1]]] = BUCKETS
    return code


def _frequencies(column: pa.Array) -> np.ndarray:
    out = np.zeros((len(column), BUCKETS), np.float32)
    for first, last in row_blocks(column, SMALL_BLOCK_BYTES):
        data, offsets = text_buffer(column.slice(first, last - first))
        code = letter_grams(data, offsets)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
            out[i] = np.bincount(code[a:b], minlength=BUCKETS + 1)[:BUCKETS] / max(1, b - a - 2)
    return out


def linear_svms(x: np.ndarray, y: np.ndarray, rounds: int = 120, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of linear support vector machines (squared hinge loss, classes balanced), one for each column of ``y``.

    ``y`` is -1 or 1, or 0 for rows that a machine doesn't learn from. Weights are sums of rows all along, so each round needs
    only the rows' products with each other; these take memory by the square of the number of rows.
    """
    weight = (np.where(y > 0, 0.5 / np.maximum(1, (y > 0).sum(0)), 0.5 / np.maximum(1, (y < 0).sum(0))) * (y != 0)).astype(np.float32)
    products = x @ x.T
    squares = products.diagonal() @ (y != 0) / np.maximum(1, (y != 0).sum(0)) + 1e-12
    squares = squares.astype(np.float32)  # of the column that stands for the offset

    def respond(shares: np.ndarray) -> np.ndarray:
        return products @ shares + squares * shares.sum(0)

    response = x.sum(1)[:, None] + np.sqrt(squares)
    for _ in range(20):  # the largest curvature sets the step
        shares = weight * response
        response = respond(shares)
        top = np.sqrt(np.maximum(0, (shares * response).sum(0)))
        top = np.where(top > 0, top, 1).astype(np.float32)
        response /= top
    final, ahead, momentum = np.zeros_like(weight), np.zeros_like(weight), 1.0
    for _ in range(rounds):
        slack = np.maximum(0, 1 - y * respond(ahead))
        step = ahead + (weight * slack * y - np.float32(decay) * top * ahead) / top
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, final, momentum = step + np.float32((momentum - 1) / grown) * (step - final), step, grown
    return x.T @ final, squares * final.sum(0)


class LanguageModel:
    """One machine for each family against the rest, and one for each pair of languages of a family.

    ``names`` are the languages to tell apart, if the texts are only a part of all and may lack some.
    """

    def __init__(self, texts: pa.Array, languages: list[str], names: list[str] | None = None):
        known = np.array(languages, object)
        names = sorted(set(languages)) if names is None else names
        self.families = {f: [n for n in names if family(n) == f] for f in sorted({family(n) for n in names})}
        x = _frequencies(texts)
        scale = 1 / np.sqrt((x**2).sum(1).mean() + 1e-12) if len(x) else 1.0
        x *= np.float32(scale)
        groups = np.array([family(n) for n in languages], object)
        every = [(f, None, np.ones(len(x), bool), groups == f) for f in self.families if len(self.families) > 1]
        pairs = [(a, b, (known == a) | (known == b), known == a) for ns in self.families.values() for a, b in combinations(ns, 2)]
        self.tasks = [(a, b) for a, b, _, _ in every + pairs]
        sides = np.zeros((len(x), len(self.tasks)), np.float32)
        for k, (_, _, rows, positive) in enumerate(every + pairs):
            sides[:, k] = np.where(positive, 1, -1) * rows
        self.weights, self.offsets = np.zeros((BUCKETS + 1, len(self.tasks)), np.float32), np.zeros(len(self.tasks))
        if self.tasks:
            self.weights[:-1], self.offsets = linear_svms(x, sides)
            self.weights *= scale
        seen = np.sort([(sides > 0).sum(0), (sides < 0).sum(0)], axis=0)
        self.evidence = seen[0] + seen[1] / 1000  # texts of one side alone say little

    @classmethod
    def average(cls, models: list[LanguageModel]) -> LanguageModel:
        """The mean of models of different texts and the same languages; each machine counts by the texts it has learned from."""
        mean = copy(models[0])
        mean.evidence = sum(m.evidence for m in models)
        share = [m.evidence / np.maximum(mean.evidence, 1e-9) for m in models]
        mean.weights = sum(m.weights * s.astype(np.float32) for m, s in zip(models, share, strict=True))
        mean.offsets = sum(m.offsets * s for m, s in zip(models, share, strict=True))
        return mean

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and a confidence from 0 to 1."""
        if not self.families:
            return np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        margins = np.concatenate([np.zeros((0, len(self.tasks)))] + [self._margins(column.slice(a, b - a)) for a, b in row_blocks(column, SMALL_BLOCK_BYTES)])
        by_task = {task: margins[:, k] for k, task in enumerate(self.tasks)}
        names = list(self.families)
        rivals = np.stack([by_task.get((f, None), np.zeros(len(margins))) for f in names], 1)
        best = rivals.argmax(1)
        language, score = np.full(len(margins), "", object), np.zeros(len(margins))
        for k, name in enumerate(names):
            rows = np.flatnonzero(best == k)
            members = self.families[name]
            votes, support = np.zeros((len(rows), len(members))), np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                margin = by_task[members[i], members[j]][rows]
                votes[:, i] += margin >= 0
                votes[:, j] += margin < 0
                support[:, i] += np.clip(margin, -1, 1)
                support[:, j] -= np.clip(margin, -1, 1)
            won = (votes + support / (4 * len(members))).argmax(1)  # equal votes: the larger margins
            language[rows] = np.array(members, object)[won]
            inner = support[np.arange(len(rows)), won] / max(1, len(members) - 1) if len(members) > 1 else np.ones(len(rows))
            score[rows] = 1 / (1 + np.exp(-4 * np.minimum(inner, np.clip(rivals[rows, k], -1, 1) if len(names) > 1 else 1)))
        return language, score

    def _margins(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(column)
        size = np.diff(offsets)
        out = np.zeros((len(size), len(self.tasks)))
        full = np.flatnonzero(size)
        if len(full):
            out[full] = np.add.reduceat(self.weights[letter_grams(data, offsets)], offsets[full], axis=0)
        return out / np.maximum(1, size - 2)[:, None] + self.offsets


def predict_language(model: LanguageModel, text: Column) -> Column:
    """struct(lang_pred, score) of a text column; texts that are null or have no letter are ``und`` with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        language, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"])

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict(text)
    return F.struct(
        F.when(lettered, found["lang_pred"]).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
    )
