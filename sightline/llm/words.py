"""Word and shingle hashes of whole Arrow batches of text.

Runs inside ``mapInArrow`` tasks. Text is hashed where it lies in the Arrow buffers, a
few megabytes at a time, so a task's memory does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_POWER = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(separators: bytes) -> np.ndarray:
    """One random code per byte, 0 for separators. A-Z share the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words are runs of anything but the space and the controls from tab to carriage return.
BLANK_SEPARATED = byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class WordBatch:
    """The words of consecutive rows: row ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    row: int
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _POWER), np.full(n, np.uint64(_inverse(int(_POWER))))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(texts: pa.Array, codes: np.ndarray) -> Iterator[WordBatch]:
    """Word hashes of a string column, in slices of about ``SLICE_BYTES``. Nulls have no words.

    A word's hash is the sum of its bytes' codes times powers of an odd constant, taken
    from one running sum over the slice and shifted back to the word's start.
    """
    texts = pa.array([], pa.string()) if len(texts) == 0 else texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if n == 0:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    up, down = _powers(SLICE_BYTES + 1)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        end = min(end, n)
        part, bounds = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        if len(part) > len(up) - 1:
            up, down = _powers(len(part) + 1)
        yield _hash_slice(at, part, bounds, codes, up, down)
        at = end


def _hash_slice(row: int, part: np.ndarray, bounds: np.ndarray, codes, up, down) -> WordBatch:
    if len(part) == 0:
        return WordBatch(row, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    coded = codes[part]
    inside = coded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(part))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    coded *= up[: len(part)]
    total = np.cumsum(coded, dtype=np.uint64)
    before = np.where(starts > 0, total[np.maximum(starts, 1) - 1], np.uint64(0))
    hashes = mix64((total[ends] - before) * down[starts])
    return WordBatch(row, hashes, np.searchsorted(starts, bounds))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _POWER + hashes[k : k + n]
    return mix64(out)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of one text, sorted; a shorter text is one shingle, no words none."""
    if len(hashes) == 0:
        return hashes
    return np.unique(shingle_hashes(hashes, min(size, len(hashes))))
