"""Word and shingle hashes of whole Arrow batches, with NumPy.

A batch's texts lie end to end in one byte buffer. Words are runs of bytes
other than white space (space and 0x09 to 0x0D); A-Z count as a-z. All words
of the buffer are hashed together: a 64-bit polynomial hash of every word
falls out of one running sum over the bytes. A shingle is ``width`` words in a
row; a text with fewer words is one shingle of all its words, a text without
words has none. Hashes have 64 bits, so two different shingles agree with a
chance of about 1 in 10^18.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
SLICE_BYTES = 2 << 20  # of texts that are worked on together
_BLOCK = 1 << 20  # bytes hashed at a time, which bounds the working memory

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input changes every bit of the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants, the same ones in every process."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE = constants(256, 1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = constants(64, 2)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept per process."""
    if len(_POWER.get("up", ())) < n:
        _POWER["up"] = _powers(_BASE, n)
        _POWER["down"] = _powers(pow(_BASE, -1, 1 << 64), n)
    return _POWER["up"], _POWER["down"]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of slices that hold about ``most`` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield at, upto - at
        at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and the offsets between them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the number of words before it."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, at + _BLOCK, "right")))
        s, e = starts[done:upto] - at, ends[done:upto] - at
        up, down = _power(int(e[-1]))
        sums = np.zeros(int(e[-1]) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[at:at + e[-1]]] * up[:e[-1]], out=sums[1:])
        hashes[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle in order, and the offsets that divide them among the texts."""
    words, bounds = word_hashes(*text_bytes(texts))
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words from here to the text's end
    for j in range(width):
        part = padded[j:j + len(words)] * _PLACE[j]
        if j:
            part[left <= j] = 0
        total += part
    whole = left >= width
    firsts = bounds[:-1][(counts > 0) & (counts < width)]
    whole[firsts] = True
    return mix(total)[whole], np.concatenate([[0], np.cumsum(whole)])[bounds]


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and their offsets."""
    out, sizes = [], np.zeros(len(offsets), dtype=np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = np.sort(hashes[a:b])
        if b - a > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        out.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.cumsum(sizes)
