"""Word and shingle hashes of whole texts, computed per Arrow batch with numpy.

A word is a longest run of bytes other than space and 0x09-0x0D. Words are
compared by 64-bit hashes: a hash is a polynomial in the word's bytes with
random coefficients per byte value, then mixed, so equal hashes mean equal
words except with a chance of about 2**-60 per compared pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, so temporary arrays stay small.
BLOCK_BYTES = 1 << 19

#: Byte translation that leaves letters (and all non-ASCII bytes) and turns the rest into spaces.
ONLY_LETTERS = np.arange(256, dtype=np.uint8)
ONLY_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20

_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES[_SPACE] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hand_back_memory() -> None:
    """Give memory that Arrow and numpy no longer use back to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call; others need none.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step over Arrow batches that hands back unused memory at its end.

    Spark keeps Python workers for later tasks. What they still hold of the
    last one would otherwise count against the executor all that time.
    """
    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        hand_back_memory()

    return run


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or len(at) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes each; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][(offsets[:-1] < len(data))]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    # A word ends at the next space, the next text or the end.
    stops = ~inside
    ends_at = np.zeros(len(data) + 1, bool)
    ends_at[:-1] = stops
    ends_at[offsets] = True
    stop_at = np.flatnonzero(ends_at)
    ends = stop_at[np.searchsorted(stop_at, starts, "right")]
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Hash of every word, given where the words start and end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = (_LOWER_CODES if lower else _CODES)[data]
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    # Spaces have code 0, so what follows a word adds nothing to its sum.
    codes[starts[0]:] *= _power_table(int(spans.max()) + 1)[place]
    return mix(np.add.reduceat(codes, starts) + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of the first word of each text (one more at the end)."""
    starts, ends, first = word_bounds(data, offsets)
    return hash_words(data, starts, ends, lower), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words; with fewer words, of the whole text."""
    if len(words) >= size:
        run = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            run = run * _BASE + words[k: len(words) - size + 1 + k]
        run = mix(run)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(run[a:b - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            h = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                h = mix(h * _BASE + words[k:k + 1])
            yield h
        else:
            yield np.zeros(0, np.uint64)
