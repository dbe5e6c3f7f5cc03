"""Token ids of whole text columns, each distinct piece of text encoded once.

Tokenizers split texts before they merge characters, and no token spans the
place where white space begins after other text, or where letters and punctuation
meet. Cut at these places, a text is a sequence of short pieces whose
tokens are the text's tokens. Most pieces occur again and again, so only those
not known yet go through the tokenizer; the rest is looked up with numpy, by
hash first and then byte by byte.

Work proceeds in blocks of about ``wordhash.BLOCK`` bytes that end at such
places. Neither one very long text nor many short ones change the memory
needed; only a run of text without any such place stays in one piece.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dossier.llm import wordhash

KEPT = 1_000_000  # distinct pieces that an encoder knows at a time

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Last bytes but one, or first bytes, of characters beyond ASCII that may be
# white space; no cut is made after a character that holds one of them there.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


def punctuation(definition: str) -> np.ndarray:
    """Which ASCII characters a tokenizer always parts from letters and digits beside them.

    Apostrophes stay, as some tokenizers keep contractions together, and so do
    characters of special tokens.
    """
    from tokenizers import Tokenizer

    split, known = Tokenizer.from_str(definition).pre_tokenizer, json.loads(definition).get("added_tokens", [])
    special = set("'").union(*[t["content"] for t in known])
    out = np.zeros(256, bool)
    for c in map(chr, range(33, 127)):
        if split and not c.isalnum() and c not in special:
            out[ord(c)] = all([a for _, (a, _) in split.pre_tokenize_str(f"{x}{c}{x}")][-2:] == [2, 3] for x in ("ab", "Ba"))
    return out


class Table:
    """An array of rows that grows at its end."""

    def __init__(self, kind: type):
        self.room, self.size = np.zeros(1 << 16, kind), 0

    @property
    def rows(self) -> np.ndarray:
        return self.room[: self.size]

    def extend(self, rows: np.ndarray) -> None:
        if self.size + len(rows) > len(self.room):
            room = np.zeros(max(self.size + len(rows), len(self.room) * 3 // 2), self.room.dtype)
            room[: self.size] = self.rows
            self.room = room
        self.room[self.size : self.size + len(rows)] = rows
        self.size += len(rows)


def gathered(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``begins``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)]


class PieceEncoder:
    """Encodes text columns; keeps the tokens of up to ``kept`` distinct pieces."""

    def __init__(self, tokenizer_json: str, kept: int = KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.punctuation = punctuation(tokenizer_json)
        self.kept = kept
        self._clear()

    def _clear(self) -> None:
        self.slots = np.full(4 * self.kept + 2 * wordhash.BLOCK, -1, np.int32)
        self.hashes, self.uses = Table(np.uint64), Table(np.int32)
        self.bytes, self.ids = Table(np.uint8), Table(np.uint32)
        self.begins = {"bytes": Table(np.int64), "ids": Table(np.int64)}
        self.lengths = {"bytes": Table(np.int32), "ids": Table(np.int32)}

    def _forget(self) -> None:
        """Keep the pieces used in most blocks since the last time, half of them at most."""
        uses = self.uses.rows
        rows = np.flatnonzero(uses > max(1, int(np.partition(uses, len(uses) // 2)[len(uses) // 2])))
        parts = {k: (self.begins[k].rows[rows], self.lengths[k].rows[rows]) for k in self.begins}
        hashes, text = self.hashes.rows[rows], gathered(self.bytes.rows, *parts["bytes"])
        ids = gathered(self.ids.rows, *parts["ids"]) if self.ids.size else self.ids.rows
        lengths = {k: v[1] for k, v in parts.items()}
        self._clear()
        self._enter(hashes)
        self._add(text, lengths["bytes"], ids, lengths["ids"])

    def _add(self, text: np.ndarray, sizes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append what belongs to new rows."""
        for name, table, values, lengths in (("bytes", self.bytes, text, sizes), ("ids", self.ids, ids, counts)):
            self.begins[name].extend(table.size + np.cumsum(lengths) - lengths)
            self.lengths[name].extend(lengths)
            table.extend(values)
        self.uses.extend(np.zeros(len(sizes), np.int32))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash in the table of known pieces, or -1 (a hash table with linear probing)."""
        known = self.hashes.rows
        slot = (hashes % np.uint64(len(self.slots))).astype(np.int64)
        rows = self.slots[slot]
        open_ = np.flatnonzero(rows >= 0)
        open_ = open_[known[rows[open_]] != hashes[open_]]
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            rows[open_] = found = self.slots[slot[open_]]
            wrong = found >= 0
            wrong[wrong] = known[found[wrong]] != hashes[open_[wrong]]
            open_ = open_[wrong]
        return rows

    def _enter(self, hashes: np.ndarray) -> None:
        """Give new distinct hashes the next rows."""
        rows = np.arange(self.hashes.size, self.hashes.size + len(hashes), dtype=np.int32)
        slot = (hashes % np.uint64(len(self.slots))).astype(np.int64)
        self.hashes.extend(hashes)
        while len(rows):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = rows[free]
            left = self.slots[slot] != rows
            rows, slot = rows[left], (slot[left] + 1) % len(self.slots)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, with_ids: bool) -> None:
        """Encode the pieces ``data[start:end]`` as the next rows."""
        counts, ids = [], []
        for at in range(0, len(starts), 4096):
            pieces = [data[s:e].tobytes().decode() for s, e in zip(starts[at : at + 4096], ends[at : at + 4096])]
            for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
                found = e.ids
                counts.append(len(found))
                if with_ids:
                    ids += found
        sizes = ends - starts
        self._add(gathered(data, starts, sizes), sizes, np.array(ids, np.uint32), np.array(counts, np.int64))

    def _rows(self, data: np.ndarray, starts: np.ndarray, with_ids: bool) -> np.ndarray:
        """The row of each piece; the pieces follow each other and fill ``data``."""
        ends = np.append(starts[1:], len(data))
        hashes = wordhash.span_hashes(data, starts, ends, wordhash.BYTE_VALUES)
        rows = self._find(hashes)
        new = np.flatnonzero(rows < 0)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            self._enter(distinct)
            self._learn(data, starts[new[first]], ends[new[first]], with_ids)
            rows[new] = self._find(hashes[new])
        sizes = ends - starts
        places = np.arange(len(data)) + np.repeat(self.begins["bytes"].rows[rows] - starts, sizes)
        same = np.logical_and.reduceat(self.bytes.rows[np.minimum(places, self.bytes.size - 1)] == data, starts)
        other = np.flatnonzero(~same | (self.lengths["bytes"].rows[rows] != sizes))
        if len(other):  # another piece with the same hash is known: these get rows that no hash leads to
            rows[other] = np.arange(self.hashes.size, self.hashes.size + len(other))
            self.hashes.extend(hashes[other])
            self._learn(data, starts[other], ends[other], with_ids)
        self.uses.rows[rows] += 1
        return rows

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each byte of ``data``, whatever stands before and after it."""
        out = np.zeros(len(data), bool)
        space, letter, point = SPACE[data], LETTER[data], self.punctuation[data]
        out[1:] = (letter[1:] & point[:-1]) | (point[1:] & letter[:-1])
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        wide = (data[at - 1] >= 0x80) & WIDE_SPACE[data[np.maximum(at - 2, 0)]]
        out[at[~wide]] = True
        return out

    def blocks(self, data: np.ndarray, offsets: np.ndarray, with_ids: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block: where its pieces begin and their rows in the table of known pieces."""
        at, width = 0, wordhash.BLOCK
        while at < len(data):
            to = min(at + width, len(data))
            begins = self.cuts(data[at:to])
            begins[offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, to, "left")] - at] = True
            starts = np.flatnonzero(begins)
            if to < len(data) and to not in offsets[np.searchsorted(offsets, to) :][:1]:
                if not len(starts):
                    width *= 2
                    continue
                last = -1 if width == wordhash.BLOCK else 0  # a widened block is one long piece
                to, starts = at + int(starts[last]), starts[:last]
            width = wordhash.BLOCK
            starts = np.concatenate([[0], starts])
            if self.hashes.size > self.kept:
                self._forget()
            yield starts + at, self._rows(data[at:to], starts, with_ids)
            at = to

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; an encoder is used for counts or for ids, not both."""
        data, offsets = wordhash.buffer_of(texts)
        total = np.zeros(len(offsets), np.int64)
        for starts, rows in self.blocks(data, offsets, with_ids=False):
            sums = np.concatenate([[0], np.cumsum(self.lengths["ids"].rows[rows], dtype=np.int64)])
            bounds = np.searchsorted(starts, offsets)
            total[1:] += sums[bounds[1:]] - sums[bounds[:-1]]
        return total[1:]

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin."""
        data, offsets = wordhash.buffer_of(texts)
        ids, total = [np.zeros(0, np.uint32)], np.zeros(len(offsets), np.int64)
        for starts, rows in self.blocks(data, offsets, with_ids=True):
            lengths = self.lengths["ids"].rows[rows]
            sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            ids.append(gathered(self.ids.rows, self.begins["ids"].rows[rows], lengths))
            bounds = np.searchsorted(starts, offsets)
            total[1:] += sums[bounds[1:]] - sums[bounds[:-1]]
        return np.concatenate(ids), np.cumsum(total)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str, purpose: str) -> PieceEncoder:
    """One encoder for each tokenizer and purpose in a Python worker, kept between tasks."""
    return PieceEncoder(tokenizer_json)
