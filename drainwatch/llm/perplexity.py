"""Language-model scores: a hierarchical Pitman-Yor model of words, seated by Gibbs sampling over the whole corpus.

Every word's customers sit in the restaurant of its context, the word before. Tables there are customers in the restaurant
of the context's class (told by its ending), whose tables are customers of one shared restaurant, and its own tables draw
from a uniform choice of words. Counts are merged by word in buckets spread over the cluster, and so are the totals of the
contexts: no task, and not the Spark driver, sees them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.llm.text_arrays import LOWER, SPACES, find_words, hash_words, row_blocks, text_buffer

CLASSES = 64
MOST_BUCKETS = 1 << 16
BLOCK_TEXT = 16 << 20
END = np.uint64(0x2545F4914F6CDD1D)
_LOW = np.uint64(CLASSES - 1)


@dataclass(frozen=True)
class Seating:
    """Discount and strength of the context and class restaurants and of the shared one; sweeps left out, and averaged."""

    discount: float = 0.8
    strength: float = 5.0
    shared_discount: float = 0.75
    shared_strength: float = 50.0
    burn_in: int = 1
    samples: int = 3


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, a table's shuffle files go as soon as the table is written, so that sweeps don't pile them up on disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token a key (hash of the word, class of its context in the last six bits) and its context; tokens by text."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = find_words(data, offsets, SPACES)
    n, docs = len(starts), len(bounds) - 1
    place = np.arange(n) + np.repeat(np.arange(docs), np.diff(bounds))
    keys = np.full(n + docs, END & ~_LOW)
    keys[place] = hash_words(data, starts, ends) & ~_LOW
    before = np.full(n + docs, END & ~_LOW)  # the first word of a text follows an end: class 0
    before[place + 1] = keys[place]
    group = np.zeros(n + docs, np.uint64)
    last, second = LOWER[data[ends - 1]].astype(np.uint64), LOWER[data[np.maximum(ends - 2, starts)]].astype(np.uint64)
    group[place + 1] = 1 + (last * np.uint64(31) + second * np.uint64(17)) % np.uint64(CLASSES - 1)
    return keys | group, before, np.diff(bounds) + 1


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and which of them each given value is; only the distinct ones are sorted."""
    codes, found = pd.factorize(values)
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[codes]


def _distinct(keys: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct pairs of key and context, and which of them each given pair is."""
    words, word = _ranked(keys)
    contexts, context = _ranked(before)
    pairs, place = _ranked(word * len(contexts) + context)
    return words[pairs // len(contexts)], contexts[pairs % len(contexts)], place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a partition in numbered blocks; a second run over the same partition cuts them alike."""
    number = TaskContext.get().partitionId() << 24
    for batch in batches:
        for a, b in row_blocks(batch.column(1), BLOCK_TEXT):
            yield number, batch.slice(a, b - a)
            number += 1


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first bytes of all numbers first: small and sorted numbers take little room."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _parts(sorted_keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets that sorted keys fall in, each with the place of its keys."""
    shift = np.uint64(64 - buckets.bit_length() + 1)
    bucket = (sorted_keys >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(sorted_keys), np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    return [(int(k), slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts))]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Rows that are sorted by their first column, together for each of its values and without it."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, sorted((row[1:] for row in group), key=lambda row: row[0])


def _asked(docs: DataFrame, buckets: int) -> DataFrame:
    """For every block and bucket: the distinct keys and contexts of the block and how often training texts have them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _blocks(batches):
            keys, before, sizes = _tokens(rows.column(1))
            learned = np.repeat(~rows.column(2).to_numpy(zero_copy_only=False).astype(bool), sizes)
            keys, before, place = _distinct(keys, before)
            count = np.bincount(place, learned, len(keys)).astype(np.int64)
            for bucket, own in _parts(keys, buckets):
                packed = [pa.array([_packed(x[own])], pa.binary()) for x in (keys, before, count)]
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), *packed], _names(out))

    out = "bucket int, block bigint, keys binary, before binary, counts binary"
    return docs.mapInArrow(ask, out)


#: A bucket's customers, written once, sorted by word, class and context: for each pair of word and context its class (plus
#: 128 where a word begins), its context's place among the bucket's ``contexts``, and its customers.
_CUSTOMERS = "heads binary, contexts binary, context binary, counts binary"
#: What each sweep writes anew, in the same order: tables of each pair, of each word and class in the class restaurant, and
#: of each word in the shared one; and for each pair the sum of its probabilities.
_SEATS = "tables binary, grouped binary, shared binary, total binary, sums array<double>"


def _merge(asked: DataFrame) -> DataFrame:
    """One row for each bucket: its pairs with their counts in the corpus, and which of them each block asked for."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _grouped(batches):
            asked = [_unpacked(r[1], np.uint64) for r in rows]
            keys, before, place = _distinct(np.concatenate(asked), np.concatenate([_unpacked(r[2], np.uint64) for r in rows]))
            count = np.bincount(place, np.concatenate([_unpacked(r[3], np.int64) for r in rows]), len(keys)).astype(np.int64)
            word = keys & ~_LOW
            heads = (keys & _LOW).astype(np.uint8)
            heads[np.concatenate([[True], word[1:] != word[:-1]])] += 128
            contexts, context = _ranked(before)
            tables = (count > 0).astype(np.int64)
            grouped = (np.add.reduceat(tables, _groups(heads)) > 0).astype(np.int64)
            shared = (np.add.reduceat(tables, _words(heads)) > 0).astype(np.int64)
            own = [pa.array([bucket], pa.int32()), pa.array([[r[0] for r in rows]], pa.list_(pa.int64())), pa.array([list(map(len, asked))], pa.list_(pa.int32())), pa.array([_packed(place.astype(np.int32))])]
            customers = [pa.array([_packed(x)], pa.binary()) for x in (heads, contexts, context.astype(np.int32), count)]
            seats = _seats(heads, count, tables, grouped, shared, np.zeros(len(keys)))
            yield pa.RecordBatch.from_arrays(own + customers + seats, _names(out))

    out = f"bucket int, blocks array<bigint>, sizes array<int>, places binary, {_CUSTOMERS}, {_SEATS}"
    return asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, out)


def _context_totals(state: DataFrame, column: str, buckets: int) -> DataFrame:
    """For every bucket the sum of ``column`` that each of its contexts has in all buckets, in parts sorted as they are."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts, context = _unpacked(row["contexts"], np.uint64), _unpacked(row["context"], np.int32)
                sums = np.bincount(context, _unpacked(row[column], np.int64), len(contexts)).astype(np.int64)
                for part, own in _parts(contexts, buckets):
                    packed = [pa.array([_packed(x[own])], pa.binary()) for x in (contexts, sums)]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([row["bucket"]], pa.int32()), *packed], _names(asked))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _grouped(batches):
            keys = [_unpacked(r[1], np.uint64) for r in rows]
            place, unique = pd.factorize(np.concatenate(keys))
            sums = np.bincount(place, np.concatenate([_unpacked(r[2], np.int64) for r in rows]), len(unique)).astype(np.int64)[place]
            ends = np.cumsum([len(k) for k in keys])
            for row, own, end in zip(rows, keys, ends, strict=True):
                packed = pa.array([_packed(sums[end - len(own) : end])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int32()), pa.array([part], pa.int32()), packed], _names(added))

    asked, added = "part int, bucket int, contexts binary, sums binary", "bucket int, part int, sums binary"
    dealt = state.select("bucket", "contexts", "context", column).mapInArrow(ask, asked)
    sums = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(add, added)
    return sums.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("part", "sums"))).alias(f"{column}_in_all"))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _words(heads: np.ndarray) -> np.ndarray:
    """Where each word's pairs begin: those of all its contexts lie side by side."""
    return np.flatnonzero(heads >= 128)


def _groups(heads: np.ndarray) -> np.ndarray:
    """Where the pairs of each word and class begin."""
    group = heads & 127
    return np.flatnonzero((heads >= 128) | np.concatenate([[True], group[1:] != group[:-1]]))


def _spread(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Each value repeated from its start to the next one, n in all."""
    return np.repeat(values, np.diff(np.append(starts, n)))


def _seats(heads, count, tables, grouped, shared, total) -> list[pa.Array]:
    groups = _groups(heads)
    group = heads[groups] & 127
    by_word = np.add.reduceat(count, _words(heads))
    sums = np.concatenate([
        np.bincount(group, np.add.reduceat(tables, groups), CLASSES), np.bincount(group, grouped, CLASSES),
        [(by_word > 0).sum(), grouped.sum(), shared.sum(), count.sum()],
    ])
    packed = [*(_packed(x.astype(np.int64)) for x in (tables, grouped, shared)), _packed(total.astype(np.float32))]
    return [*(pa.array([x], pa.binary()) for x in packed), pa.array([sums], pa.list_(pa.float64()))]


class Restaurants:
    """What all buckets together hold: customers and tables by class, distinct words, shared customers and tables, tokens."""

    def __init__(self, sums: np.ndarray, seating: Seating):
        self.customers, self.tables = sums[:CLASSES], sums[CLASSES : 2 * CLASSES]
        self.words, self.shared_customers, self.shared_tables, self.tokens = sums[2 * CLASSES :]
        self.seating = seating

    def of_word(self, tables: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Probability of words in the shared restaurant, by their customers (class tables) and tables there."""
        s = self.seating
        new = (s.shared_strength + s.shared_discount * self.shared_tables) / (self.words + 1)
        return (tables - s.shared_discount * shared + new) / (s.shared_strength + self.shared_customers)

    def below(self, count, tables, parent, all_customers, all_tables) -> np.ndarray:
        """Probability of dishes in context or class restaurants that hold so many customers and tables in all."""
        s = self.seating
        return (count - s.discount * tables + self.new_table(all_tables, parent)) / (s.strength + all_customers)

    def new_table(self, all_tables, parent) -> np.ndarray:
        return (self.seating.strength + self.seating.discount * all_tables) * parent


def seat(count: np.ndarray, new: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers anew, one after the other, and return the tables they take.

    ``new`` is the weight of a new table; a customer joins the others with their number less the discount for each table.
    Beyond 64 customers they come in groups of a sixteenth, whose new tables are drawn together.
    """
    tables, seated = (count > 0).astype(np.int64), np.minimum(count, 1)
    left = np.flatnonzero(count > 1)
    while len(left):
        n, t = seated[left], tables[left]
        group = np.minimum(np.where(n < 64, 1, n // 16), count[left] - n)
        opens = new[left] / (new[left] + n - discount * t)
        tables[left] += random.binomial(group, np.clip(opens, 0, 1))
        seated[left] += group
        left = left[seated[left] < count[left]]
    return tables


def _sweep(state: DataFrame, totals: DataFrame, known: Restaurants, step: int) -> DataFrame:
    """Add the present seating's probabilities to the totals (after the burn-in), then seat all customers anew."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = known.seating
        for batch in batches:
            for row in batch.to_pylist():
                heads, total = _unpacked(row["heads"], np.uint8), _unpacked(row["total"], np.float32)
                context = _unpacked(row["context"], np.int32)
                count, tables, grouped, shared = (_unpacked(row[c], np.int64) for c in ("counts", "tables", "grouped", "shared"))
                customers, context_tables = (np.concatenate([_unpacked(t["sums"], np.int64) for t in row[c]])[context] for c in ("counts_in_all", "tables_in_all"))
                groups = _groups(heads)
                group, words = heads[groups] & 127, np.searchsorted(groups, _words(heads))
                by_word = _spread(known.of_word(np.add.reduceat(grouped, words), shared), words, len(groups))
                by_group = known.below(np.add.reduceat(tables, groups), grouped, by_word, known.customers[group], known.tables[group])
                parent = _spread(by_group, groups, len(heads))
                if step > s.burn_in:
                    total = total + known.below(count, tables, parent, customers, context_tables) / s.samples
                if step < s.burn_in + s.samples:
                    random = np.random.default_rng([step, row["bucket"]])
                    tables = seat(count, known.new_table(context_tables, parent), s.discount, random)
                    grouped = seat(np.add.reduceat(tables, groups), known.new_table(known.tables[group], by_word), s.discount, random)
                    new = (s.shared_strength + s.shared_discount * known.shared_tables) / (known.words + 1)
                    shared = seat(np.add.reduceat(grouped, words), np.full(len(words), new), s.shared_discount, random)
                seats = _seats(heads, count, tables, grouped, shared, total)
                yield pa.RecordBatch.from_arrays([pa.array([row["bucket"]], pa.int32()), *seats], _names(out))

    out = f"bucket int, {_SEATS}"
    return state.drop("contexts", "sums").join(totals, "bucket").mapInArrow(sweep, out)


def _answers(state: DataFrame) -> DataFrame:
    """For every block and bucket: log10 of the averaged probability of each key, and the training count of its word."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                heads, count = _unpacked(row["heads"], np.uint8), _unpacked(row["counts"], np.int64)
                starts = _words(heads)
                of_word = np.repeat(np.add.reduceat(count, starts), np.diff(np.append(starts, len(heads))))
                score = np.log10(np.maximum(_unpacked(row["total"], np.float32), 1e-37)).astype(np.float32)
                places, at = _unpacked(row["places"], np.int32), 0
                for block, size in zip(row["blocks"], row["sizes"], strict=True):
                    own = places[at : at + size]
                    at += size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block], pa.int64()), pa.array([row["bucket"]], pa.int32()), pa.array([_packed(score[own])]), pa.array([_packed(of_word[own])])],
                        ["block", "bucket", "first", "second"],
                    )

    return state.mapInArrow(answer, "block bigint, bucket int, first binary, second binary")


def score_texts(docs: DataFrame, seating: Seating = Seating()) -> DataFrame:
    """doc_id, held_out and scores of every row of ``docs`` (doc_id, text, held_out), learning where held_out is false.

    Tokens are the words of the whole text (anything but ASCII white space, A-Z lower-cased) and one end. Returned are
    n_tokens, n_known (tokens that training texts have), train_tokens (of all training texts), base_score (log10
    probability under word counts plus 0.1) and score (log10 probability under the model, averaged over samples of the
    seating). The perplexity of a text is 10 ** (-score / n_tokens).

    Texts are scored in blocks: a block asks each bucket of words for its distinct words, so a word that is everywhere
    is asked for once a block and context, and texts themselves never move. Null and empty texts have an end alone;
    repeated rows count and score each; a null held_out is taken as false; without training texts all words are equally
    likely; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = 1 << min(MOST_BUCKETS.bit_length() - 1, (2 * docs.rdd.getNumPartitions()).bit_length())
    with shuffles_removed(docs.sparkSession):
        merged = _merge(_asked(docs, buckets)).checkpoint()
        customers, state = merged.select("bucket", *_names(_CUSTOMERS)), merged.select("bucket", *_names(_SEATS))
        in_contexts = _context_totals(customers, "counts", buckets).checkpoint()
        for step in range(seating.burn_in + seating.samples + 1):
            sums = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
            total = np.zeros(2 * CLASSES + 4)
            for pos, n in sums:
                total[pos] = n
            known = Restaurants(total, seating)
            seated = customers.join(state, "bucket")
            totals = in_contexts.join(_context_totals(seated, "tables", buckets), "bucket")
            state = _sweep(seated, totals, known, step).checkpoint()
    tokens, words = int(known.tokens), int(known.words)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _blocks(batches):
            keys, before, sizes = _tokens(rows.column(1))
            places = _distinct(keys, before)[2].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0))
            held = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(2))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([-1], pa.int32()), pa.array([_packed(places)]), pa.array([_packed(sizes)]), ids, held],
                ["block", "bucket", "first", "second", "ids", "held"],
            )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, answers = None, []
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                if row.column(1)[0].as_py() < 0:
                    if head:
                        yield scored(head, answers)
                    head, answers = row, []
                else:
                    answers.append((row.column(2)[0].as_py(), row.column(3)[0].as_py()))
        if head:
            yield scored(head, answers)

    def scored(head: pa.RecordBatch, answers: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        places, sizes = _unpacked(head.column(2)[0].as_py(), np.int32), _unpacked(head.column(3)[0].as_py(), np.int64)
        model = np.concatenate([_unpacked(a[0], np.float32) for a in answers]).astype(np.float64)
        count = np.concatenate([_unpacked(a[1], np.int64) for a in answers])
        base = np.log10((count + 0.1) / (tokens + 0.1 * (words + 1)))
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(v[places], starts) for v in ((count > 0).astype(np.int64), base, model)]
        columns = [head.column(4).flatten(), head.column(5).flatten(), pa.array(sizes), pa.array(sums[0]), pa.array(np.full(len(sizes), tokens)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = docs.mapInArrow(place, f"block bigint, bucket int, first binary, second binary, ids array<{kind}>, held array<boolean>")
    seated = merged.select("bucket", "blocks", "sizes", "places", "heads", "counts").join(state.select("bucket", "total"), "bucket")
    answers = _answers(seated).select("*", F.lit(None).cast(f"array<{kind}>").alias("ids"), F.lit(None).cast("array<boolean>").alias("held"))
    dealt = texts.union(answers).repartition("block").sortWithinPartitions("block", "bucket")
    out = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.mapInArrow(score, out)
