"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A batch of texts is one run of UTF-8 bytes.  Finding words, lower-casing A-Z
and hashing words and runs of words are array operations over those bytes, so
no Python object is made per word.  Texts are taken in slices of a few
megabytes, which bounds memory whatever the size of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# ASCII letters and digits and every non-ASCII character; UTF-8 writes the
# latter with bytes from 0x80 up, so the rule holds byte by byte.
LETTERS_DIGITS = (
    ((LOWER >= 97) & (LOWER <= 122)) | ((LOWER >= 48) & (LOWER <= 57)) | (_BYTES >= 128)
)
# Everything but the ASCII white space characters.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        # With room to spare, so that slightly longer slices find them ready.
        size = max(n + n // 4, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.cumprod(row)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.cuts)

    def hashes(self) -> np.ndarray:
        """A hash of each word with A-Z lower-cased."""
        return run_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), lower-cased, joined by spaces."""
        low = LOWER[self.data[self.starts[first] : self.ends[last - 1]]].tobytes()
        base = self.starts[first]
        return b" ".join(
            low[a:b] for a, b in zip(self.starts[first:last] - base, self.ends[first:last] - base)
        )


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes of ``kind`` inside each text ``data[offsets[i]:offsets[i + 1]]``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh)
    fresh[:-1] = ~inside[1:]
    fresh[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside[:-1] & fresh[:-1]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """``(first row, data, offsets)`` for runs of whole texts of about ``limit`` bytes.

    A null text counts as empty.  A text longer than the limit makes a slice
    of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, body = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def sums_by_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of ``values[cuts[i]:cuts[i + 1]]`` for each text; 0 for a text without values."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]]
