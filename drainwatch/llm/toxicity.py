"""Toxicity classifier: a convolutional network over hashed word embeddings, with a threshold for each language."""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drainwatch.llm.language import LanguageModel
from drainwatch.llm.text_arrays import ALNUM, SMALL_BLOCK_BYTES, find_words, hash_words, row_blocks, text_buffer

BUCKETS = 1 << 16
WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 4, 6
PAD = max(WIDTHS) - 1
PRIOR = 20
COUNTED_WORDS = 1 << 18


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets for every word of the texts in a row, and where each text begins.

    A word is told by both buckets together, so that a clean word doesn't pass for another that shares one of them.
    Every text is followed by blank positions (bucket ``BUCKETS``), which keep filters from reaching into the next.
    """
    data, offsets = text_buffer(column)
    starts, ends, bounds = find_words(data, offsets, ALNUM)
    word = hash_words(data, starts, ends)
    doc = np.repeat(np.arange(len(column)), np.diff(bounds))
    pair = np.full((2, len(word) + (PAD + 1) * len(column)), BUCKETS, np.int32)
    place = np.arange(len(word)) + (PAD + 1) * doc
    pair[0, place], pair[1, place] = word >> np.uint64(48), (word >> np.uint64(16)) & np.uint64(BUCKETS - 1)
    begins = bounds[:-1] + (PAD + 1) * np.arange(len(column))
    return pair[0], pair[1], begins


def _log_odds(buckets: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log of how much more often than expected the texts with a bucket are toxic; buckets in few texts stay near 0.

    ``doc`` ascends. Texts are counted some at a time, which bounds working memory.
    """
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    begins = np.unique(np.searchsorted(doc, doc[::COUNTED_WORDS]))
    for i, j in zip(begins, np.append(begins[1:], len(doc)), strict=False):
        of, bucket = np.divmod(np.unique(doc[i:j] * np.int64(BUCKETS + 1) + buckets[i:j]), BUCKETS + 1)
        for k in (0, 1):
            counts[k] += np.bincount(bucket[toxic[of] == k], minlength=BUCKETS + 1)
    without, with_ = counts
    base = max(0.5, (toxic == 1).sum()) / max(1, (toxic >= 0).sum())
    odds = np.log((with_ + PRIOR * base) / ((with_ + without + PRIOR) * base))
    odds[BUCKETS] = 0
    return odds.astype(np.float32)


class ToxicityModel:
    """The network: two bucket embeddings are added up, filters of several widths slide over them, each filter's largest
    response in the text is kept, and a weighted sum of these gives the score.

    The first coordinate of an embedding starts as the word's log-odds, taken from other texts than those it is trained
    on; the rest is learned.
    """

    def __init__(self, texts: pa.Array, toxic: np.ndarray, languages: LanguageModel | None = None, epochs: int = 6, batch: int = 32):
        self.languages, self.examples = languages, len(texts)
        random = np.random.default_rng(11)
        first, second, begins = self._all_words(texts)
        ends = np.append(begins[1:], len(first))
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), ends - begins)
        fold = random.permutation(len(texts)) % 2
        tables = []
        for own in (0, 1, None):  # each half learns with the other half's odds; the finished model has those of all
            rows = np.ones(len(doc), bool) if own is None else fold[doc] != own
            known = toxic if own is None else np.where(fold != own, toxic, -1)
            tables.append([_log_odds(b[rows], doc[rows], known) for b in (first, second)])
        self.embedding = [random.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) for _ in range(2)]
        for table in self.embedding:
            table[BUCKETS] = 0
        self.filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] = np.abs(f[:, 0]) + 1 / len(f)
        self.bias = np.full(len(WIDTHS) * FILTERS, -0.3, np.float32)
        self.output = np.full(len(self.bias) + 1, 0.3, np.float32)
        self.output[-1] = -1
        self.steps = {id(x): np.full_like(x, 1e-3) for x in [*self.embedding, *self.filters, self.bias, self.output]}
        share = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) * 2 / max(1, len(toxic))
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for half in (0, 1):
                for table, odds in zip(self.embedding, tables[half], strict=True):
                    table[:, 0] = odds
                mine = order[fold[order] == half]
                for k in range(0, len(mine), batch):
                    self._learn(mine[k : k + batch], first, second, begins, ends, toxic, share)
        self.steps = {}
        logit = np.zeros(len(texts))
        for half in (0, 1, 2):
            for table, odds in zip(self.embedding, tables[half], strict=True):
                table[:, 0] = odds
            self._project()
            if half < 2:
                logit = np.where(fold == half, self._logits(texts), logit)
        self.thresholds = self._calibrate(texts, toxic, logit)
        del self.embedding, self.filters  # scoring needs the projected tables only

    @classmethod
    def average(cls, models: list[ToxicityModel]) -> ToxicityModel:
        """The mean of networks of different texts, weighted by how many each has learned from.

        All start from the same filters, so a filter means the same in each of them.
        """
        mean, share = copy(models[0]), [m.examples for m in models]
        mean.examples = sum(share)
        mean.projected = [np.average(tables, axis=0, weights=share).astype(np.float32) for tables in zip(*(m.projected for m in models), strict=True)]
        mean.bias, mean.output = (np.average([getattr(m, part) for m in models], axis=0, weights=share).astype(np.float32) for part in ("bias", "output"))
        names = sorted({name for m in models for name in m.thresholds})
        mean.thresholds = {n: float(np.average([m.thresholds.get(n, m.thresholds[""]) for m in models], weights=share)) for n in names}
        return mean

    @staticmethod
    def _all_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [hashed_words(texts.slice(i, j - i)) for i, j in row_blocks(texts, SMALL_BLOCK_BYTES)]
        sizes = np.cumsum([0] + [len(p[0]) for p in parts])
        if not parts:
            return hashed_words(texts)
        return (*(np.concatenate([p[k] for p in parts]) for k in (0, 1)), np.concatenate([p[2] + n for p, n in zip(parts, sizes, strict=False)]))

    def _respond(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        response = []
        for f in self.filters:
            z = words @ f[0]
            for k in range(1, len(f)):
                z[:-k] += words[k:] @ f[k]
            response.append(z)
        z = np.concatenate(response, 1) + self.bias
        return z, np.maximum.reduceat(z, begins, axis=0)

    def _learn(self, docs, first, second, begins, ends, toxic, share) -> None:
        take = np.concatenate([np.arange(begins[d], ends[d]) for d in docs])
        size = ends[docs] - begins[docs]
        starts = np.cumsum(size) - size
        a, b = first[take], second[take]
        words = self.embedding[0][a] + self.embedding[1][b]
        z, top = self._respond(words, starts)
        active = np.maximum(top, 0)
        logit = active @ self.output[:-1] + self.output[-1]
        slope = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[docs]) / share[toxic[docs]] / len(docs)).astype(np.float32)
        self._step(self.output, np.append(slope @ active, slope.sum()))
        back = slope[:, None] * self.output[:-1] * (top > 0)
        doc = np.repeat(np.arange(len(docs)), size)
        grown = np.zeros_like(words)
        changes = []
        for column in range(z.shape[1]):
            at = np.flatnonzero(z[:, column] == top[doc, column])
            at = at[np.searchsorted(at, starts)]  # the first position with the largest response
            f, g = self.filters[column // FILTERS], column % FILTERS
            change = np.zeros((len(f), DIMENSIONS), np.float32)
            for k in range(len(f)):
                where = np.minimum(at + k, len(words) - 1)
                change[k] = back[:, column] @ words[where]
                np.add.at(grown, where, back[:, column, None] * f[k, :, g])
            changes.append(change)
        for w, f in enumerate(self.filters):
            self._step(f, np.stack(changes[w * FILTERS : (w + 1) * FILTERS], 2))
        self._step(self.bias, back.sum(0))
        moved = np.flatnonzero(np.abs(grown).sum(1) * (a < BUCKETS))
        for table, bucket in zip(self.embedding, (a, b), strict=True):
            at, where = np.unique(bucket[moved], return_inverse=True)
            change = np.zeros((len(at), DIMENSIONS), np.float32)
            np.add.at(change, where, grown[moved])
            self.steps[id(table)][at] += change**2
            table[at, 1:] -= 0.02 * (change / np.sqrt(self.steps[id(table)][at]))[:, 1:]

    def _step(self, weights: np.ndarray, change: np.ndarray) -> None:
        self.steps[id(weights)] += change**2
        weights -= 0.03 * change / np.sqrt(self.steps[id(weights)])

    def _project(self) -> None:
        """What each bucket adds to each filter at each place under it: all that scoring needs."""
        joined = np.concatenate([f[k] for f in self.filters for k in range(len(f))], 1)
        self.places = [(w, k) for w, f in enumerate(self.filters) for k in range(len(f))]
        self.projected = [np.ascontiguousarray(t @ joined) for t in self.embedding]

    def _logits(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for i, j in row_blocks(column, SMALL_BLOCK_BYTES):
            first, second, begins = hashed_words(column.slice(i, j - i))
            part = self.projected[0][first]
            part += self.projected[1][second]
            response = np.zeros((len(first), len(self.bias)), np.float32)
            for p, (w, k) in enumerate(self.places):
                response[: len(first) - k, w * FILTERS : (w + 1) * FILTERS] += part[k:, p * FILTERS : (p + 1) * FILTERS]
            top = np.maximum.reduceat(response, begins, axis=0) + self.bias
            out.append(np.maximum(top, 0) @ self.output[:-1] + self.output[-1])
        return np.concatenate(out)

    def _calibrate(self, texts: pa.Array, toxic: np.ndarray, logit: np.ndarray) -> dict[str, float]:
        """The logit from which a text counts as toxic, by language as read from the text.

        It lies where the fewest texts are taken wrongly, in the middle if there is a choice. ``logit`` is what the texts
        get from odds that they had no part in. Languages with few toxic examples lean on the threshold of all.
        """

        def best(rows: np.ndarray) -> float:
            order = rows[np.argsort(logit[rows])]
            missed = np.concatenate([[0], np.cumsum(toxic[order] == 1)])
            wrong = (toxic[order] == 0).sum() - np.concatenate([[0], np.cumsum(toxic[order] == 0)])
            good = np.flatnonzero(missed + wrong <= (missed + wrong).min())
            edge = np.concatenate([[logit[order[0]] - 1], logit[order], [logit[order[-1]] + 1]])
            return float(np.mean([(edge[g] + edge[g + 1]) / 2 for g in good]))

        if not len(logit):
            return {"": 0.0}
        overall = best(np.arange(len(logit)))
        found = {"": overall}
        if self.languages:
            language, _ = self.languages.predict(texts)
            for name in set(language):
                rows = np.flatnonzero(language == name)
                n = int((toxic[rows] == 1).sum())
                if 0 < n < len(rows):
                    found[name] = (n * best(rows) + 20 * overall) / (n + 20)
        return found

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; 0.5 is the threshold of its language."""
        if not len(column):
            return np.zeros(0)
        threshold = np.full(len(column), self.thresholds[""])
        if self.languages:
            language, _ = self.languages.predict(column)
            threshold = np.array([self.thresholds.get(x, self.thresholds[""]) for x in language])
        return 1 / (1 + np.exp(-np.clip(self._logits(column) - threshold, -30, 30)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column; null and empty texts have no words and get the score of an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
