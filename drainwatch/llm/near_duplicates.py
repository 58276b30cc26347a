"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ, and their components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.llm.components import connected_components
from drainwatch.llm.text_arrays import row_blocks

HASH_SEED = 42
#: (blocks per bit that may differ, bits of a segment) of the usual grids; (blocks, bits) of those for crowded cells.
COARSE, FINE = (2, 2), (16, 1)
#: Fingerprints of one cell that a task compares with each other; a fuller cell is split over finer ones.
CELL_LIMIT = 20_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprints(column: pa.Array, shingle: int = 3) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set if it is set in over half of the hashes of the word shingles.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and repeated shingles count each time. A text
    of fewer words is one shingle; null and texts without words get zero.
    """
    out = np.zeros(len(column), np.uint64)
    hashed = xxhash.xxh64_intdigest
    for first, last in row_blocks(column, 2 << 20):
        sizes, hashes = [], []
        for text in column.slice(first, last - first).to_pylist():
            words = text.encode().lower().split() if text else []
            if len(words) > shingle:
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
                ends = ends[shingle - 1 :].tolist()
                hashes += [hashed(joined[s:e], HASH_SEED) for s, e in zip(starts, ends, strict=True)]
                sizes.append(len(ends))
            elif words:
                hashes.append(hashed(b" ".join(words), HASH_SEED))
                sizes.append(1)
            else:
                sizes.append(0)
        out[first:last] = _majority(np.array(hashes, ">u8"), np.array(sizes))
    return out


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    full = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if not len(full):
        return out
    starts = (np.cumsum(sizes) - sizes)[full]
    counts = np.empty((len(full), 64), np.int64)
    data = hashes.view(np.uint8).reshape(-1, 8)
    for byte in range(8):
        counts[:, 8 * byte : 8 * byte + 8] = np.add.reduceat(_BITS[data[:, byte]], starts, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * counts > sizes[full, None], axis=1).view(">u8").ravel()
    return out


def popcount_embedding(prints: np.ndarray, segment: int = 2) -> np.ndarray:
    """Set bits in each segment of so many bits, the highest first: a point with 64 / segment coordinates.

    Two fingerprints that differ in k bits are at a Manhattan distance of k at most.
    """
    shifts = np.arange(64 - segment, -1, -segment).astype(np.uint64)
    return np.bitwise_count((prints[:, None] >> shifts) & np.uint64((1 << segment) - 1))


def grid_cells(prints: np.ndarray, blocks: int, bits: int, segment: int) -> Iterator[np.ndarray]:
    """Cell numbers of the fingerprints' points in each grid.

    The coordinates fall into ``blocks``. If two points are within a distance of ``bits``, all but that many blocks are
    equal, so the points share the cell of one of the grids that leave ``bits`` blocks out.
    """
    point = popcount_embedding(prints, segment).astype(np.uint64)
    edges = np.linspace(0, point.shape[1], blocks + 1).astype(int)
    code = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        value = np.zeros(len(prints), np.uint64)
        for k in range(a, b):
            value = value * np.uint64(segment + 1) + point[:, k]
        code.append(value)
    for number, left in enumerate(combinations(range(blocks), blocks - bits)):
        cell = np.full(len(prints), number, np.uint64)
        for k in left:
            cell = (cell ^ code[k]) * np.uint64(0x9E3779B97F4A7C15)
            cell ^= cell >> np.uint64(29)
        yield cell


def _cells(prints: DataFrame, blocks: int, bits: int, segment: int) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(own), 20_000):
                part = own[at : at + 20_000]
                for cell in grid_cells(part.view(np.uint64), blocks, bits, segment):
                    yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(part)], ["cell", "print"])

    return prints.select("print").mapInArrow(spread, "cell bigint, print bigint")


def _links_in_cells(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """Links that join the fingerprints of each cell as far as their distances do; b is null for those of a fuller cell.

    Only a spanning forest is returned, not all pairs: one link for each fingerprint and cell at most.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints, full = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if full is not None:
                over = cell == full
                yield _overflow(prints[over])
                cell, prints = cell[~over], prints[~over]
            if not len(cell):
                continue
            full, cut = None, int(np.searchsorted(cell, cell[-1]))
            yield from _compare(cell[:cut], prints[:cut], bits, limit)
            cell, prints = cell[cut:], prints[cut:]  # the last cell may go on in the next batch
            if len(cell) > limit:
                full = cell[0]
                yield _overflow(prints)
                cell, prints = cell[:0], prints[:0]
        yield from _compare(cell, prints, bits, limit)

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(join, "a bigint, b bigint")


def _overflow(prints: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.nulls(len(prints), pa.int64())], ["a", "b"])


def _compare(cell: np.ndarray, prints: np.ndarray, bits: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of equal cells, which lie side by side, at growing distance in the row."""
    if len(cell) < 2:
        return
    size = np.diff(np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])))
    large = np.repeat(size > limit, size)
    if large.any():
        yield _overflow(prints[large])
    keep = np.repeat((size > 1) & (size <= limit), size)
    cell, prints = cell[keep], prints[keep]
    point = None
    root = np.arange(len(cell))
    left = np.arange(len(cell))
    step = 1
    while True:
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        apart = left[root[left] != root[left + step]]  # fingerprints that are joined already need no check
        if len(apart):
            if point is None:
                point = popcount_embedding(prints).astype(np.int8)
            near = _within(prints, point, apart, apart + step, bits)
            _unite(root, near, near + step)
        step += 1
    joined = root != np.arange(len(cell))
    yield pa.RecordBatch.from_arrays([pa.array(prints[joined].view(np.int64)), pa.array(prints[root[joined]].view(np.int64))], ["a", "b"])


def _within(prints: np.ndarray, point: np.ndarray, a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Those of ``a`` that differ from ``b`` in at most ``bits`` bits: first by the lower bound, then exactly."""
    near = [a[:0]]
    for k in range(0, len(a), 1 << 17):
        i, j = a[k : k + (1 << 17)], b[k : k + (1 << 17)]
        close = np.abs(point[i] - point[j]).sum(1, dtype=np.int16) <= bits
        i, j = i[close], j[close]
        near.append(i[np.bitwise_count(prints[i] ^ prints[j]) <= bits])
    return np.concatenate(near)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b`` in ``root``, where every node points straight to its root."""
    while len(a):
        ra, rb = root[a], root[b]
        low, high = np.minimum(ra, rb), np.maximum(ra, rb)
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        if not len(a):
            return
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up


def link_fingerprints(prints: DataFrame, bits: int = 3, limit: int = CELL_LIMIT) -> DataFrame:
    """Links (a, b) between the distinct 64-bit values ``print``, with the components of all pairs ``bits`` apart or less.

    Each fingerprint's popcount embedding is put into the cells of several grids, so that close points meet in one. Tasks
    compare the points of a cell by Manhattan distance, and what is left bit by bit. The points of a cell with more than
    ``limit`` members go to finer grids, whose cells hold 4096 different fingerprints at most (for 3 bits).
    """
    found = _links_in_cells(_cells(prints, COARSE[0] * bits or 1, bits, COARSE[1]), bits, limit).checkpoint()
    rest = found.where("b is null").select(F.col("a").alias("print")).distinct()
    links = found.where("b is not null").distinct()
    if rest.isEmpty():
        return links
    return links.union(_links_in_cells(_cells(rest, FINE[0], bits, FINE[1]), bits, 1 << 62).distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 3, limit: int = CELL_LIMIT) -> DataFrame:
    """(doc_id, fingerprint, component, component_id) for every row of ``docs``.

    ``fingerprint`` is the SimHash of the whole text as a signed 64-bit number. Texts whose fingerprints differ in at
    most ``bits`` bits are linked. ``component`` is the smallest fingerprint that links lead to, and ``component_id`` the
    smallest doc_id there. Exact copies are one fingerprint from the start, whatever their number.

    Texts without a word share fingerprint zero and are linked like any other. Repeated rows give a row each; rows with a
    null doc_id take part, and their component_id is null only if the component has no other; an empty table gives no
    rows.
    """

    @F.arrow_udf("bigint")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array(fingerprints(text, shingle).view(np.int64))

    rows = docs.select("doc_id", simhash("text").alias("fingerprint")).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(distinct.select(F.col("fingerprint").alias("print")), bits, limit))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    placed = placed.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("component"))
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(ids, "component").select("fingerprint", "component", "component_id")
    return rows.join(placed, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id, all columns as they are.

    Rows without a doc_id stay only where their group has no other. Where several rows of a group share that doc_id, one
    of them stays.
    """
    groups = near_duplicate_groups(docs, shingle, bits).where("doc_id <=> component_id")
    kept = groups.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.countDistinct("component").alias("_groups"))
    kept = kept.select(F.col("doc_id").alias("_kept_id"), "_rows", "_groups").checkpoint()
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]))
    columns = [docs[c] for c in docs.columns]
    single = rows.where(kept["_rows"] == 1).select(columns)
    if kept.where("_rows > 1").isEmpty():
        return single
    return single.union(_one_of_each(rows.where(kept["_rows"] > 1).select(columns), groups, shingle))


def _one_of_each(rows: DataFrame, groups: DataFrame, shingle: int) -> DataFrame:
    """One row for each component among rows that share their doc_id with others."""

    @F.arrow_udf("bigint")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array(fingerprints(text, shingle).view(np.int64))

    prints = groups.select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print"), F.col("component").alias("_component")).distinct()
    rows = rows.select("doc_id", simhash("text").alias("_own"), F.struct("*").alias("_row"))
    rows = rows.join(prints, rows["doc_id"].eqNullSafe(prints["_id"]) & (rows["_own"] == prints["_print"]))
    return rows.dropDuplicates(["_id", "_component"]).select("_row.*")
