"""Importance resampling: draws the documents whose words are most like those of a target collection.

Texts are compared by how often their runs of words fall into hashed buckets. The gain of a bucket is the logarithm of how much
likelier the target has it than the documents; a document weighs the sum of its runs' gains. Random noise on the weights
turns "the highest so many" into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from drainwatch.functions.ranking import running_totals
from drainwatch.session import checkpoint_root

#: A word is a run of small letters, digits and anything beyond ASCII, once capital letters A-Z are small.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile("[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LONG_TEXT = 1 << 20
MOST_REMEMBERED = 1 << 20


@dataclass(frozen=True)
class Runs:
    """What texts are compared by: runs of 1 to ``longest`` words, hashed to ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, text: str | None) -> Iterator[tuple[int, list[str]]]:
        """For each part of the text its number of words and all runs that end there, joined by one blank.

        Parts end between words, so a very long text never lies in memory as words all at once.
        """
        split = Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        text = _GAP.sub(" ", (text or "").encode().lower().decode())  # bytes.lower() changes A-Z alone
        start, end, before = 0, 0, 0
        while end < len(text):
            gap = text.find(" ", end + LONG_TEXT)
            end = len(text) if gap < 0 else gap
            spans = [span for _, span in split(text[start:end])]
            runs = []
            for n in range(1, self.longest + 1):
                new = spans[max(0, before - n + 1) :]
                runs += [text[start + first[0] : start + last[1]] for first, last in zip(new, new[n - 1 :])]
            yield len(spans) - before, runs
            kept = spans[len(spans) - self.longest + 1 :] if self.longest > 1 else []
            start, before = (start + kept[0][0], len(kept)) if kept and end < len(text) else (end, 0)

    @property
    def kind(self) -> np.dtype:
        """The smallest numbers that can name all buckets."""
        return np.min_scalar_type(self.buckets - 1)


class Buckets(dict):
    """Buckets of the runs met so far, forgotten when they become too many."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[run] = bucket = crc32(run.encode()) % self.buckets
        return bucket


def hashed_runs(texts: DataFrame, runs: Runs) -> DataFrame:
    """doc_id, n_words and the buckets of all runs of every row (doc_id, text), kept so that texts are split only once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(runs.buckets)
        for batch in batches:
            words, hashed = [], []
            for text in batch.column(1):
                parts = [(n, np.fromiter(map(known.__getitem__, found), runs.kind, len(found)).tobytes()) for n, found in runs.of(text.as_py())]
                words.append(sum(n for n, _ in parts))
                hashed.append(b"".join(part for _, part in parts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(hashed, pa.binary())], ["doc_id", "n_words", "runs"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, n_words bigint, runs binary").checkpoint()


def bucket_counts(hashed: DataFrame, runs: Runs) -> np.ndarray:
    """How many runs of all rows fall into each bucket; only these sums come to the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(runs.buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                np.add.at(total, np.frombuffer(row.as_py(), runs.kind), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(runs.buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of target share over corpus share of each bucket, both with one run added to each."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]


def weigh(hashed: DataFrame, gains: list[int], runs: Runs) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight (sum of their gains) of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in batches:
            found = [np.frombuffer(row.as_py(), runs.kind) for row in batch.column(2)]
            sums = [pa.array([len(f) for f in found], pa.int64()), pa.array([int(gain[f].sum()) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *sums], ["doc_id", "n_words", "n_features", "weight"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(add, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, runs: Runs = Runs(), seed: int = 2024
) -> DataFrame:
    """Weights of all ``docs`` (doc_id, text) and the order in which ``percent`` of them are drawn to be like ``target`` (text).

    Returned for every row are doc_id, n_words, n_features, weight, score (the weight with noise that depends on seed and
    doc_id alone, so a rerun draws the same) and rank: 1, 2, 3... from the highest score on, ties by doc_id, for those drawn
    and null for the others. Documents of fewer than ``least_words`` words are never drawn and don't count for ``percent``.

    Null and empty texts have no runs and weigh 0; repeated rows count and rank each; an empty target makes all weights follow
    from the documents alone; an empty table gives no rows. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    hashed, wanted = hashed_runs(docs, runs), hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), runs)
    gains = bucket_gains(bucket_counts(hashed, runs), bucket_counts(wanted, runs))
    drawn = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(drawn, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = weigh(hashed, gains, runs).withColumn("score", F.col("weight") + noise).checkpoint()
    enough = F.col("n_words") >= least_words
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    most = scored.where(enough).count() * percent // 100
    ranked = running_totals(scored, order, {}, position="place")
    return ranked.select(*scored.columns, F.when(F.col("place") <= most, F.col("place")).alias("rank"))
