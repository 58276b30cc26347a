"""Exact token ids and counts from public tokenizer files, with each distinct word encoded about once per worker.

A text is cut at white space that follows something else; no token of the supported tokenizers spans such a point, so
the tokens of the words are those of the text. The words of a whole column are found and hashed with numpy, and only
words that the worker hasn't met are handed to the tokenizer.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa

from drainwatch.llm.text_arrays import SPACES, hash_words, row_blocks, text_buffer

MEMO_WORDS = 2_000_000
MEMO_PARTS = 200_000
#: Bytes that begin white space beyond the ASCII blanks (or, harmlessly, other characters); such texts are encoded whole.
_RARE = np.zeros(256, bool)
_RARE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_RARE_SPACE = re.compile(r"[^\S \t\r\n\v\f]")
_LETTERS, _SIGNS = "0-9A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
_PART = re.compile(rf"\s*(?:[{_LETTERS}]+(?=[{_SIGNS}]|$)|[{_SIGNS}]+(?=[{_LETTERS}]|$)|\S+)|\s+")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: How byte-level vocabularies write bytes: printable Latin-1 characters stand for themselves, the others follow from 256.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SHOWN = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
_loaded: dict[str, Encoder] = {}


def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer file, which names the tokenizer's version."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


class Encoder:
    """Token ids of Arrow text columns for one ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    No begin, end or other special token is added, and nothing is cut or padded. Null reads as an empty text.
    """

    def __init__(self, path: str):
        self.pieces = path.endswith(".model")
        if self.pieces:
            import sentencepiece

            self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = [s.lower().encode() for s in self.special]
        #: Whether white space is part of the tokens, so that a word is looked up with the blanks before it.
        self.spaced = self._plain(" a") != self._plain("a")
        self.folds = self._plain("A") == self._plain("a")
        self.simple = all(
            [t.id for t in self.tokenizer.model.tokenize(w.encode().decode("latin-1").translate(_SHOWN))] == self._plain(w)
            for w in ("a", "worthwhile", "über", *([" a", " Überall"] if self.spaced else []))
        )
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, list[int]] = {}
        self.keys = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """Ids of a part; one run of Latin letters needs no normalising or splitting and goes straight to the merges."""
        if self.simple:
            blank = self.spaced and part[0] == " "
            word = part[1:] if blank else part
            if _LATIN.fullmatch(word):
                small = word.lower() if self.folds else word
                if len(small) == len(word):
                    shown = small if small.isascii() else small.encode().decode("latin-1").translate(_SHOWN)
                    return [t.id for t in self.tokenizer.model.tokenize(_SHOWN[32] + shown if blank else shown)]
        return self._plain(part)

    def _word(self, word: str) -> list[int]:
        out: list[int] = []
        for part in _PART.findall(word):
            ids = self.parts.get(part)
            if ids is None:
                if len(self.parts) >= MEMO_PARTS:
                    self.parts.clear()
                ids = self.parts[part] = self._part(part)
            out += ids
        return out

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts in a row (unsigned 32-bit), and the offset of each text plus the end."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, last in row_blocks(column):
            part = column.slice(first, last - first)
            more, size = self._whole(part) if self.pieces else self._block(part)
            ids.append(more)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)

    def count(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Tokens of each text."""
        sizes = [np.zeros(0, np.int64)]
        for first, last in row_blocks(column):
            part = column.slice(first, last - first)
            sizes.append(self._whole(part)[1] if self.pieces else self._block(part, ids=False)[1])
        return np.concatenate(sizes)

    def _whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.tokenizer.encode(t or "") if self.pieces else self._plain(t or "") for t in column.to_pylist()]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _block(self, column: pa.Array, ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffer(column)
        if _RARE[data].any():
            texts = column.to_pylist()
            odd = [i for i, t in enumerate(texts) if t and _RARE_SPACE.search(t)]
            if odd:
                return self._mixed(column, odd, ids)
        starts, ends, bounds = self._units(data, offsets)
        raw = data.tobytes().lower()
        marked = any(s in raw for s in self.marks)
        folds = self.folds and not marked
        hashes = hash_words(data, starts, ends, lower=folds)
        unique, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        slot = self._look_up(unique, first, data, starts, ends, self._plain if marked else self._word)[back]
        size = self.size[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        per_text = total[bounds[1:]] - total[bounds[:-1]]
        if not ids:
            return np.zeros(0, np.uint32), per_text
        take = np.repeat(self.at[slot] - total[:-1], size) + np.arange(total[-1])
        return self.ids[take], per_text

    def _mixed(self, column: pa.Array, odd: list[int], ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """Texts with rare white space are encoded whole, the runs of rows between them by words."""
        out, sizes, at = [], [], 0
        for i in [*odd, len(column)]:
            if i > at:
                more, size = self._block(column.slice(at, i - at), ids)
                out.append(more)
                sizes.append(size)
            if i < len(column):
                more, size = self._whole(column.slice(i, 1))
                out.append(more if ids else more[:0])
                sizes.append(size)
            at = i + 1
        return np.concatenate(out), np.concatenate(sizes)

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words (with the white space before them, where it counts; the white space that ends a text is one more)."""
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = SPACES[data] != 0
        begins = inside[:-1].copy()  # first byte of a word, or of the white space before it
        begins[1:] &= ~inside[:-2]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= inside[offsets[:-1][offsets[:-1] < len(data)]]
        if self.spaced:
            begins = ~inside[:-1]
            begins[1:] &= inside[:-2]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))
        else:
            starts = np.flatnonzero(begins)
            closes = inside[:-1] & ~inside[1:]
            last = offsets[1:][offsets[1:] > 0] - 1
            closes[last] |= inside[last]
            ends = np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def _look_up(self, unique, first, data, starts, ends, encode) -> np.ndarray:
        """The memo's slot of each distinct word, after encoding those that it lacks."""
        if len(self.keys) + len(unique) > MEMO_WORDS:
            self._forget()
        slot = np.searchsorted(self.keys, unique)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == unique[known]
        if known.all():
            return slot
        new = first[~known]
        raw = data.tobytes()
        found = [encode(raw[s:e].decode()) for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        size = np.array([len(x) for x in found], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        keys = np.concatenate([self.keys, unique[~known]])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.at, self.size = np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        return np.searchsorted(self.keys, unique)


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one per process."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]
