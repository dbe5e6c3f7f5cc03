"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A column of texts is one UTF-8 buffer with offsets. Words are maximal runs of
bytes of a given class, so a rule over ASCII characters (with every other
character inside or outside words) works on bytes directly, and a whole batch
is cut and hashed without a Python object per word.

The hash of a word is a polynomial in random byte values modulo 2**64, mixed
at the end; words beyond ``LONG`` bytes are hashed by BLAKE2b. Byte values can
be shared between characters, which makes hashes blind to their difference
(upper and lower case).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONG = 4096
BLOCK = 1 << 19
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit integers."""
    steps = np.arange(1, n + 1, dtype=U64) + U64(seed << 32)
    return mixed(steps * U64(0x9E3779B97F4A7C15)) | U64(1)


POWERS = np.cumprod(np.full(LONG, 0x9E3779B97F4A7C15 | 4, dtype=U64))
BYTE_VALUES = random_values(256, 1)
PLACES = random_values(64, 2)


def folded(values: np.ndarray) -> np.ndarray:
    """Byte values under which A-Z equal a-z."""
    values = values.copy()
    values[65:91] = values[97:123]
    return values


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins (NULL is empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    ``in_word`` has a boolean for each byte value. The last array has one entry
    more than there are texts.
    """
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    begins, ends = offsets[:-1][full], offsets[1:][full] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of each span ``data[start:end]``; spans ascend and don't overlap."""
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        if ends[to - 1] - starts[at] > BLOCK:  # a single span beyond the block
            to = at + 1
        s, e = starts[at:to], ends[at:to]
        lengths = e - s
        if to == at + 1 and lengths[0] > LONG:
            out[at] = 0
        else:
            gaps = np.append(s[1:], e[-1]) - s
            place = np.arange(s[0], e[-1]) - np.repeat(s, gaps)
            terms = values[data[s[0] : e[-1]]] * POWERS[np.minimum(place, LONG - 1)]
            if (gaps != lengths).any():
                terms[place >= np.repeat(lengths, gaps)] = 0
            out[at:to] = mixed(np.add.reduceat(terms, s - s[0]) + lengths.astype(U64))
        for i in np.flatnonzero(lengths > LONG):
            plain = values[data[s[i] : e[i]]].tobytes() if values[65] == values[97] else data[s[i] : e[i]].tobytes()
            out[at + i] = int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little")
        at = to
    return out


def joint_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words that begin at each index of ``firsts``."""
    total = np.full(len(firsts), size, U64)
    for k in range(size):
        total += words[firsts + k] * PLACES[k]
    return mixed(total)


def windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first one.

    A text of fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - offsets[:-1], runs)
    out = np.empty(len(firsts), U64)
    full = np.repeat(counts >= size, runs)
    out[full] = joint_hashes(words, firsts[full], size)
    for n in range(1, size):
        short = bounds[:-1][counts == n]
        out[short] = joint_hashes(words, firsts[short], n)
    return out, bounds


def byte_blocks(offsets: np.ndarray, block: int = BLOCK) -> list[tuple[int, int]]:
    """Ranges of texts of about ``block`` bytes each; a longer text stands alone."""
    out, at, n = [], 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block, "right")) - 1)
        out.append((at, min(to, n)))
        at = out[-1][1]
    return out
