"""Compresses vectors to a few bytes: each part of a vector becomes the index of the nearest entry of a learned codebook.

The parts of a batch of vectors are kept in a tree of balls. Anchors, far apart from each other, first gather the parts around
them; the balls of the anchors are joined upwards, pair by pair, and split downwards by anchors of their own. Each ball knows
the sum and number of its parts. To assign parts to entries, a ball drops the entries that can't be nearest to any of its parts
and hands the others down; once a single entry is left it owns the whole ball, whose sum and number count at once.
All components are integers, so results are exact and don't depend on the partitioning.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.session import checkpoint_root

SCALE = 1024
PARTS = 4
LEAF = 64
#: Squared distances of integers up to this size are exact in doubles (for parts of up to 128 components).
LARGEST = 1 << 22
#: Sums of up to so many labels are small enough to be sent to all tasks.
MOST_SENT = 100_000


@dataclass
class Ball:
    """Points around their mean; either ``children`` or, at the bottom, the points' own ``rows``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    total: np.ndarray
    children: tuple[Ball, Ball] | None = None

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, children: tuple[Ball, Ball] | None = None) -> Ball:
        mine = points[rows]
        total = mine.sum(axis=0)
        centre = total / len(rows)
        return cls(rows, centre, float(np.sqrt(((mine - centre) ** 2).sum(axis=1).max())), total, children)


def _gather(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Share the rows out to about their square root of anchors, each row to the nearest.

    The next anchor is the point furthest from its own. It can only win points that are further from their anchor than half
    the way between the two anchors.
    """
    mine = points[rows]
    anchors = [0]
    owner = np.zeros(len(rows), np.int64)
    far = np.sqrt(((mine - mine[0]) ** 2).sum(axis=1))
    for new in range(1, int(np.ceil(np.sqrt(len(rows))))):
        at = int(far.argmax())
        if far[at] == 0:
            break
        between = np.sqrt(((mine[anchors] - mine[at]) ** 2).sum(axis=1))
        maybe = np.flatnonzero(far > between[owner] / 2)
        away = np.sqrt(((mine[maybe] - mine[at]) ** 2).sum(axis=1))
        won = away < far[maybe]
        owner[maybe[won]], far[maybe[won]] = new, away[won]
        anchors.append(at)
    return [found for k in range(len(anchors)) if len(found := rows[owner == k])]


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree of balls over the given rows of ``points``."""
    groups = _gather(points, rows) if len(rows) > LEAF else [rows]
    if len(groups) == 1:
        return Ball.around(points, rows)
    balls = [grow(points, group) for group in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])

    def reach(k: int) -> np.ndarray:
        """Diameters of the balls that would hold ball k and each other one."""
        apart = np.sqrt(((centres - centres[k]) ** 2).sum(axis=1))
        size = np.maximum(apart + radii + radii[k], 2 * np.maximum(radii, radii[k]))
        size[k] = np.inf
        return size

    cost = np.array([reach(k) for k in range(len(balls))])
    for _ in range(len(balls) - 1):
        a, b = divmod(int(cost.argmin()), len(balls))
        pair = (balls[a], balls[b])
        balls[a] = Ball.around(points, np.concatenate([pair[0].rows, pair[1].rows]), pair)
        centres[a], radii[a] = balls[a].centre, balls[a].radius
        gone = np.isinf(cost[:, a]) & np.isinf(cost[a])
        gone[a] = gone[b] = True
        cost[a] = np.where(gone, np.inf, reach(a))
        cost[:, a] = cost[a]
        cost[b] = cost[:, b] = np.inf
    return balls[a]


def owners(points: np.ndarray, tree: Ball, book: np.ndarray) -> Iterator[tuple[Ball, int | np.ndarray]]:
    """Balls that together hold all points once, each with the entry nearest to all its points, or the entry of each point."""
    book = book.astype(np.float64)
    squares = (book**2).sum(axis=1)
    stack = [(tree, np.arange(len(book)))]
    while stack:
        ball, entries = stack.pop()
        far = ((book[entries] - ball.centre) ** 2).sum(axis=1)
        best = int(far.argmin())
        apart = np.sqrt(((book[entries] - book[entries[best]]) ** 2).sum(axis=1))
        # Any point of the ball is nearer to the best entry if this holds with room for rounding; ties are never dropped.
        worse = far - far[best] - 2 * ball.radius * apart > 1e-9 * (1 + far + ball.radius**2)
        entries = entries[~worse]
        if len(entries) == 1:
            yield ball, int(entries[0])
        elif ball.children:
            stack += [(child, entries) for child in ball.children]
        else:
            yield ball, entries[(squares[entries] - 2 * points[ball.rows] @ book[entries].T).argmin(axis=1)]


def _split(vectors: np.ndarray) -> list[np.ndarray]:
    return [part.astype(np.float64) for part in np.split(vectors, PARTS, axis=1)]


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors of an Arrow list column as a table of integers."""
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(column), -1)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return values.astype(np.int32)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch: its ids and labels, its vectors and the trees over their parts."""
    for batch in batches:
        if batch.num_rows:
            vectors = _integers(batch.column(2))
            trees = [_bottom_up(grow(part, np.arange(len(part)))) for part in _split(vectors)]
            held = pickle.dumps((batch.select([0, 1]), vectors, trees))
            yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary())], ["batch"])


def _bottom_up(tree: Ball) -> list[tuple]:
    """The balls as a flat list, children first, with rows at the bottom only."""
    flat, stack = [], [(tree, False)]
    while stack:
        ball, seen = stack.pop()
        if ball.children and not seen:
            stack += [(ball, True), (ball.children[1], False), (ball.children[0], False)]
        else:
            flat.append((None if ball.children else ball.rows.astype(np.int32), ball.centre, ball.radius, ball.total))
    return flat


def _tree(flat: list[tuple]) -> Ball:
    stack: list[Ball] = []
    for rows, centre, radius, total in flat:
        children = None
        if rows is None:
            right, left = stack.pop(), stack.pop()
            children, rows = (left, right), np.concatenate([left.rows, right.rows])
        stack.append(Ball(rows, centre, radius, total, children))
    return stack[0]


def _next_books(planted: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the rounded-down mean of its parts; only one sum for each entry and component is collected."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, len(books[0]), width + 1), np.int64)
        for batch in batches:
            for held in batch.column(0):
                _, vectors, trees = pickle.loads(held.as_py())
                for p, points in enumerate(_split(vectors)):
                    for ball, entry in owners(points, _tree(trees[p]), books[p]):
                        if isinstance(entry, int):
                            sums[p, entry, :width] += ball.total.astype(np.int64)
                            sums[p, entry, width] += len(ball.rows)
                        else:
                            np.add.at(sums[p, :, :width], entry, points[ball.rows].astype(np.int64))
                            np.add.at(sums[p, :, width], entry, 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["at", "n"])

    sums = np.zeros(PARTS * len(books[0]) * (width + 1), np.int64)
    for at, n in planted.mapInArrow(add, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        sums[at] = n
    sums = sums.reshape(PARTS, -1, width + 1)
    return [np.where(s[:, width:] > 0, s[:, :width] // np.maximum(s[:, width:], 1), book) for s, book in zip(sums, books, strict=True)]


def compress_vectors(vectors: DataFrame, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebook of each of the four parts.

    Codebooks start with the vectors of the smallest ids and are improved in so many ``rounds``. Returned for every vector are
    vec_id, label, code (two hex digits a part) and error, the squared distance between the vector (in 1024ths, rounded
    down) and its code. Vectors that are null or hold null or non-finite components are left out; repeated rows count each;
    an empty table gives no rows and no codebooks. Other columns are ignored. All vectors must have the same length, a
    multiple of four, with components between -4096 and 4096; others end in an error.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    books = [part.astype(np.int64) for part in np.split(_integers(pa.array([r[0] for r in first])), PARTS, axis=1)]
    planted = kept.mapInArrow(_plant, "batch binary").checkpoint()
    for _ in range(rounds):
        books = _next_books(planted, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in batch.column(0):
                named, ints, trees = pickle.loads(held.as_py())
                codes, error = np.zeros((len(ints), PARTS), np.uint8), np.zeros(len(ints), np.int64)
                for p, points in enumerate(_split(ints)):
                    for ball, entry in owners(points, _tree(trees[p]), books[p]):
                        codes[ball.rows, p] = entry
                    error += ((points.astype(np.int64) - books[p][codes[:, p]]) ** 2).sum(axis=1)
                code = pa.array([row.tobytes().hex() for row in codes])
                yield pa.RecordBatch.from_arrays([*named.columns, code, pa.array(error)], ["vec_id", "label", "code", "error"])

    return planted.mapInArrow(encode, schema), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors of all vectors with the same label (null is one, too) in sum."""
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if sums.count() <= MOST_SENT:
        sums = F.broadcast(sums)
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, written in decimal with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
