"""Words and their hashes for whole batches of texts, computed on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: A batch of texts is worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, end row, their bytes, offsets into the bytes).

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else as it is."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_spans(is_word_byte: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; no run crosses two texts."""
    inside = is_word_byte[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[inside[cuts] & inside[cuts - 1]]
    starts[both] = True
    ends[both] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(n, m, np.uint64)) for m in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span's bytes, the same wherever the span stands."""
    up, down = _powers(1 << max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pack(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of every hash; the rest is the bucket they travel in."""
    return np.ascontiguousarray(hashes).view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def unpack(packed: bytes, bucket: int) -> np.ndarray:
    parts = np.zeros((len(packed) // 6, 4), np.uint16)
    parts[:, :3] = np.frombuffer(packed, np.uint16).reshape(-1, 3)
    parts[:, 3] = bucket
    return parts.view(np.uint64).ravel()
