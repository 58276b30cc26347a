"""Packing of tokenised documents into training sequences of a fixed length, with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from drainwatch.llm.tokenizing import encoder

#: Tokens that a task holds and packs together; 1,000 sequences of 4,096 leave well under 1 % of padding.
GROUP_TOKENS = 4 << 20
BATCH_PIECES = 500


class OpenWindows:
    """Partly filled windows, found by the room they have left.

    A segment tree over the possible amounts of room counts the windows below each node, so the tightest window that
    still takes a piece is found in a walk up and down the tree.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the window with the least room that is at least ``need``."""
        node = self.leaves + need
        while not self.count[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack documents of ``sizes`` tokens: (document, start in it, sequence, offset there) of every piece.

    Documents longer than the window are first cut into full windows and a rest. Rests and short documents then go, the
    longest first, into the open window that they fill best, or else open a new one.
    """
    full = sizes // window
    doc = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * window
    sequence, offset = np.arange(len(doc)), np.zeros(len(doc), np.int64)
    rest = sizes - full * window
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    windows, put, at, n = OpenWindows(window), [], [], len(doc)
    for size in rest[order].tolist():
        room, where = windows.take(size) or (window, -1)
        if where < 0:
            where, n = n, n + 1
        put.append(where)
        at.append(window - room)
        if room > size:
            windows.add(room - size, where)
    return (
        np.concatenate([doc, order]),
        np.concatenate([start, full[order] * window]),
        np.concatenate([sequence, np.array(put, np.int64)]),
        np.concatenate([offset, np.array(at, np.int64)]),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pieces of the tokenised texts of all ``docs``, placed in sequences of at most ``window`` tokens.

    A document's tokens are the ids of its whole text and ``end_id``. One row per piece: doc_id, start (ids of the
    document before it), length, doc_tokens (of the whole document), sequence_id, offset (in the sequence, gapless from
    0) and ids (little-endian unsigned 32-bit). Each task packs its own documents in groups of about ``group_tokens``
    tokens, so nothing is shuffled, memory is bounded, and a task that runs again after a lost executor gives the same
    rows. Sequence ids are unique over the table.

    A null or empty text is a document of one id; repeated rows are packed each; an empty table gives no rows; columns
    other than doc_id and text are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 36
        names: list[pa.Array] = []
        parts: list[bytes] = []
        sizes: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            size, ids = np.concatenate(sizes), pa.concat_arrays(names)
            raw = b"".join(parts)
            parts.clear()
            doc, start, sequence, offset = best_fit_decreasing(size, window)
            length = np.minimum(size[doc] - start, window)
            begin = 4 * ((np.cumsum(size) - size)[doc] + start)
            for at in range(0, len(doc), BATCH_PIECES):
                some = slice(at, at + BATCH_PIECES)
                pieces = [raw[b : b + 4 * n] for b, n in zip(begin[some].tolist(), length[some].tolist(), strict=True)]
                numbers = (start, length, size[doc], sequence + first, offset)
                columns = [ids.take(pa.array(doc[some])), *(pa.array(x[some]) for x in numbers), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(sequence.max(initial=-1)) + 1

        for batch in batches:
            ids, bounds = encode(batch.column(1))
            names.append(batch.column(0))
            parts.append(np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes())
            sizes.append(np.diff(bounds) + 1)
            held += int(sizes[-1].sum())
            if held >= group_tokens:
                yield from packed()
                names, parts, sizes, held = [], [], [], 0
        if held:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
