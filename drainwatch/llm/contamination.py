"""Benchmark decontamination: find passages of test items in training documents with an FM-index of each shard.

Each task turns its documents into a sequence of word numbers, builds an FM-index of it, and searches all test phrases
backwards at once. The benchmark is small next to the corpus, so it goes to the text and no text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.llm.text_arrays import ALNUM, find_words, hash_words, row_blocks, text_buffer

#: Words of test items that tasks hold at once (about 100 MB); a larger benchmark is searched in several passes.
BENCHMARK_WORDS = 5_000_000
SAMPLE = 8
FOUND = "struct<n_words:bigint,words:array<struct<first:int,last:int>>,items:array<string>>"


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for bit in range(max(1, int(most).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(position)
        for bit, zeros, total in self.levels:
            one = (symbol >> bit) & 1 == 1
            begin = np.where(one, total + begin - zeros[begin], zeros[begin])
            position = np.where(one, total + position - zeros[position], zeros[position])
        return position - begin


class FMIndex:
    """Counts and locates phrases in runs of symbols (1 and up); 0 separates the runs and is never matched."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        gap = symbols == 0
        # every separator is a symbol of its own, so suffixes of equal runs differ where the runs end
        rank = np.where(gap, np.cumsum(gap) - 1, symbols + int(gap.sum())).astype(np.int64)
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (max(n, int(rank.max())) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == n - 1 or step >= n:
                break
            step *= 2
        self.n = n
        self.sorted = symbols[order]
        self.last = np.where(order > 0, symbols[order - 1], 0)
        self.ranks = WaveletMatrix(self.last, int(symbols.max()))
        # positions are kept for every eighth symbol and the first of each run: a walk to the left stays in its run
        begins = np.ones(n, bool)
        begins[1:] = gap[:-1]
        self.kept = (order % SAMPLE == 0) | begins[order]
        self.positions = order[self.kept]
        self.kept_before = np.cumsum(self.kept) - 1

    def _step(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.sorted, symbol) + self.ranks.rank(symbol, position)

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the phrases ``words[start : start + length]``."""
        phrase = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.n, np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for back in range(int(lengths.max(initial=0)) + 1):
            over = lengths[phrase] == back
            done.append((phrase[over], low[over], high[over]))
            phrase, low, high = phrase[~over], low[~over], high[~over]
            if not len(phrase):
                break
            symbol = words[starts[phrase] + lengths[phrase] - 1 - back]
            here = symbol <= self.sorted[-1]  # beyond the largest symbol of the shard there is nothing to rank
            phrase, symbol, low, high = phrase[here], symbol[here], low[here], high[here]
            low, high = self._step(symbol, low), self._step(symbol, high)
            alive = low < high
            phrase, low, high = phrase[alive], low[alive], high[alive]
        phrase, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
        row = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(int((high - low).sum()))
        return np.repeat(phrase, high - low), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        found, walked = np.full(len(row), -1), 0
        open_ = np.arange(len(row))
        while len(open_):
            kept = self.kept[row]
            found[open_[kept]] = self.positions[self.kept_before[row[kept]]] + walked
            open_, row = open_[~kept], row[~kept]
            row = self._step(self.last[row], row)
            walked += 1
        return found


class Phrases:
    """The test items' windows as word numbers: ``window`` consecutive words, or a shorter item as a whole."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        data, offsets = text_buffer(texts)
        starts, ends, bounds = find_words(data, offsets, ALNUM)
        hashes = hash_words(data, starts, ends)
        self.vocabulary = np.unique(hashes)
        self.words = np.searchsorted(self.vocabulary, hashes) + 1
        size = np.diff(bounds)
        n = np.where(size > 0, np.maximum(size - window, 0) + 1, 0)
        row = np.repeat(np.arange(len(size)), n)
        self.starts = bounds[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        self.lengths = np.minimum(size[row], window)
        self.names, number = np.unique(np.array(ids, object).astype(str), return_inverse=True)
        self.items = number[row] if len(row) else row


def find_in_texts(column: pa.Array, phrases: Phrases) -> pa.Array:
    """For each text: its number of words, merged spans of words hit by phrases, and the items that hit."""
    out = [pa.array([], _found_type())]
    for first, last in row_blocks(column):
        data, offsets = text_buffer(column.slice(first, last - first))
        starts, ends, bounds = find_words(data, offsets, ALNUM)
        doc, begin, end, items = _hits(hash_words(data, starts, ends), bounds, phrases)
        n = np.diff(bounds)
        words = [[] for _ in range(len(n))]
        for d, b, e in zip(doc.tolist(), begin.tolist(), end.tolist(), strict=True):
            words[d].append({"first": b, "last": e})
        named = [[] for _ in range(len(n))]
        for d, i in items.tolist():
            named[d].append(str(phrases.names[i]))
        out.append(pa.array([{"n_words": k, "words": w, "items": i} for k, w, i in zip(n.tolist(), words, named, strict=True)], _found_type()))
    return pa.concat_arrays(out)


def _found_type() -> pa.DataType:
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    return pa.struct([("n_words", pa.int64()), ("words", pa.list_(span)), ("items", pa.list_(pa.string()))])


def _hits(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases):
    """Merged spans (document, first word, word after the last) and distinct (document, item) of all occurrences.

    Words that no test item holds can't be part of a match. They end a run, and runs shorter than the shortest phrase
    are left out before the index is built.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    if not len(hashes) or not len(phrases.starts):
        return nothing
    number = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[number] == hashes, number + 1, 0)
    known = np.concatenate([[False], number > 0, [False]])
    cut = np.zeros(len(number) + 1, bool)
    cut[bounds] = True  # runs end with their document
    begins = np.flatnonzero(known[1:-1] & (~known[:-2] | cut[:-1]))
    ends = np.flatnonzero(known[1:-1] & (~known[2:] | cut[1:])) + 1
    long = ends - begins >= phrases.lengths.min()
    begins, size = begins[long], (ends - begins)[long]
    if not len(begins):
        return nothing
    place = np.repeat(begins - np.cumsum(size + 1) + size + 1, size + 1) + np.arange(int((size + 1).sum()))
    gap = np.cumsum(size + 1) - 1
    symbols = number[np.minimum(place, len(number) - 1)]
    symbols[gap] = 0
    phrase, position = FMIndex(symbols).search(phrases.words, phrases.starts, phrases.lengths)
    if not len(phrase):
        return nothing
    begin = place[position]
    end = begin + phrases.lengths[phrase]
    items = np.unique(np.stack([np.searchsorted(bounds, begin, side="right") - 1, phrases.items[phrase]], 1), axis=0)
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    doc = np.searchsorted(bounds, begin, side="right") - 1
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] > reach[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    final = np.append(first[1:], len(begin)) - 1
    return doc[first], begin[first] - bounds[doc[first]], reach[final] - bounds[doc[first]], items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, most_words: int = BENCHMARK_WORDS) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: n_words, n_hit, the ids of the test items found, and removal spans.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. An item (item_id, text of
    ``benchmark``) is found where ``window`` consecutive words of it occur, or all of a shorter one. ``spans`` are the
    hit words, merged, as word positions [first, last). ``items`` is sorted and distinct.

    Documents are neither shuffled nor cut. The benchmark is held by each task as word hashes; one of more than
    ``most_words`` words is split by item into passes whose findings are merged. Null or empty texts have no words and
    no hits, items without words are never found, and repeated items count once. A column of the same name is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // (6 * most_words)
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        phrases = Phrases([x or "" for x in part["item_id"].to_pylist()], part["text"], window)
        found.append(_finder(phrases)(F.col("text")))
    if passes == 1:
        hits = F.col("_pass_0")
        words, named = hits["words"], hits["items"]
    else:
        parts = [F.col(f"_pass_{k}") for k in range(passes)]
        words = _merged(F.array_sort(F.concat(*[p["words"] for p in parts])))
        named = F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in parts])))
    n_hit = F.aggregate(words, F.lit(0).cast("bigint"), lambda a, s: a + s["last"] - s["first"])
    made = docs.withColumns({f"_pass_{k}": f for k, f in enumerate(found)})
    result = F.struct(F.col("_pass_0")["n_words"].alias("n_words"), n_hit.alias("n_hit"), named.alias("items"), words.alias("spans"))
    return made.withColumn("benchmark_hits", result).drop(*[f"_pass_{k}" for k in range(passes)])


def _finder(phrases: Phrases):
    @F.arrow_udf(FOUND)
    def find(text: pa.Array) -> pa.Array:
        return find_in_texts(text, phrases)

    return find


def _merged(spans):
    """Sorted spans with those that touch or overlap made one."""
    empty = F.array().cast("array<struct<first:int,last:int>>")

    def add(done, span):
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"))
        apart = (F.size(done) == 0) | F.coalesce(F.try_element_at(done, F.lit(-1))["last"] < span["first"], F.lit(True))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(spans, empty, add)


def is_contaminated(hits) -> F.Column:
    """At least a twentieth of the document's words belong to benchmark passages."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])
