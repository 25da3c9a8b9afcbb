"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Texts are handled as UTF-8 bytes, so a word is a run of bytes of one class.
A word's hash is a polynomial over its bytes, taken from running sums, so no
Python code runs per word.  Words longer than ``LONG_WORD`` bytes are hashed
one by one, since the polynomial is weak on very long periodic strings.
"""

from __future__ import annotations

import ctypes
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONG_WORD = 256
#: Bytes hashed at once: bounds the 8-byte work arrays, whatever a text's length.
BLOCK = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Everything but ASCII white space belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, lower-case letters and all non-ASCII characters belong to a word.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    if n <= BLOCK + 1024:
        return _powers(int(base), BLOCK + 1024)[:n]
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums S with S[j] - S[i] = the polynomial of ``data[i:j]`` times the base to the power i."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_ODD, len(data)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_ODD_INVERSE, len(sums))[starts])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n+1 positions between them.  A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of lower-cased ``data``; words never cross ``bounds``."""
    inside = classes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    if len(cuts) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = cuts[:-1], cuts[1:]
    word = inside[starts]
    return starts[word], ends[word]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    long = ends - starts > LONG_WORD
    i = 0
    while i < len(starts):
        # Words are in order, so one block of bytes holds a run of them.
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK - LONG_WORD)))
        at, to = starts[i], starts[j - 1] + min(LONG_WORD, ends[j - 1] - starts[j - 1])
        out[i:j] = span_hash(running_hash(data[at:to]), starts[i:j] - at, np.minimum(ends[i:j], to) - at)
        i = j
    for k in np.flatnonzero(long):
        out[k] = int.from_bytes(blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest(), "little")
    return out


def words(texts: pa.Array, classes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (ASCII letters lower-cased), and where each text's words begin (n+1 positions)."""
    data, bounds = text_bytes(texts)
    return words_of_bytes(data, bounds, classes)


def words_of_bytes(data: np.ndarray, bounds: np.ndarray,
                   classes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """As ``words``, for texts already laid end to end."""
    data = _LOWER[data]
    starts, ends = word_spans(data, bounds, classes)
    return word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


@cache
def _trim():
    try:
        return ctypes.CDLL("libc.so.6").malloc_trim
    except (OSError, AttributeError):
        return lambda _: 0  # another C library


def give_back_memory() -> None:
    """Return freed memory to the system.  Python workers serve many tasks, and would keep the most that one of them took."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(table: pa.RecordBatch | pa.Table, column: str, most_bytes: int = 1 << 20):
    """Consecutive row ranges of about ``most_bytes`` of ``column`` (one row at least).  Memory is given back after the last."""
    if not table.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    i = 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + most_bytes, side="right")))
        yield table.slice(i, j - i)
        i = j
    give_back_memory()
