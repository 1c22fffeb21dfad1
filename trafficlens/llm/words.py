"""Words of many texts as arrays of hashes.

The operators on word sequences compare 64-bit hashes instead of strings. A
partition's texts are hashed together, so the cost for a byte is that of a few
array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

#: Texts are hashed in groups of about this many bytes.
GROUP_BYTES = 500_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
_POWERS = np.multiply.accumulate(np.full(1 << 12, _BASE))


def _powers(n: int) -> np.ndarray:
    return _POWERS if n <= len(_POWERS) else np.multiply.accumulate(np.full(n, _BASE))


def word_hashes(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Hashes of all words of the texts, one after another.

    Words are what spaces and the control characters 9 to 13 separate; with
    ``lower``, A-Z count as a-z. Returns the hashes, the texts' bounds in them
    (one more than texts), the words' first and end bytes, and those bytes.
    """
    encoded = [text.encode() if text else b"" for text in texts]
    data = b" ".join([*encoded, b""])
    raw = np.frombuffer(data, np.uint8)
    letter = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    if not len(starts):
        return np.empty(0, np.uint64), bounds, starts, ends, data
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = (_LOWER_BYTES if lower else _BYTES)[raw[letter]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first)), bounds, starts, ends, data


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; shorter by ``size`` - 1 than ``words``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : i + n]
    return mix(total)


def grouped(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``GROUP_BYTES`` each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size > GROUP_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 0) -> Iterator[pd.DataFrame]:
    """Regroup a partition that is sorted by ``key``, so that no value is spread over two frames.

    Frames have at least ``rows`` rows, but for the last one.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        split = int((batch[key] != last).sum())
        complete = split > 0 or held and held[-1][key].iloc[-1] != last
        if complete and sum(map(len, held)) + split >= rows:
            yield pd.concat([*held, batch.iloc[:split]], ignore_index=True)
            held, batch = [], batch.iloc[split:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
