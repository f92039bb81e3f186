"""64-bit hashes of all words of many texts at once, with numpy.

A word's hash is a polynomial over random values of its bytes. With running sums
over the whole slice, every word's hash is one difference, so the cost is a few
array operations per byte and no Python work per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(0, 2**64, 256, np.uint64)
_LOWER = np.array([_BYTE[b + 32] if 65 <= b <= 90 else _BYTE[b] for b in range(256)], np.uint64)
_ORDER = _rng.integers(0, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: 0 for white space, 1 for everything else; then 2 for ASCII marks, which become words of their own.
_WORD = np.array([0 if b == 32 or 9 <= b <= 13 else 1 for b in range(256)], np.uint8)
_MARKED = np.array([2 if w and b < 128 and not chr(b).isalnum() else w for b, w in enumerate(_WORD)], np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str], lower: bool = True, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin, with the total at the end.

    Words are runs without ASCII white space. With `marks`, runs of ASCII punctuation are words of their own.
    """
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    ends = np.cumsum([len(d) + 1 for d in data])
    raw = np.frombuffer(b" ".join([*data, b""]), np.uint8)
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = (_MARKED if marks else _WORD)[raw]
    step = kind[1:] != kind[:-1]
    first = np.flatnonzero(step[:-1] & (kind[1:-1] > 0))
    last = np.flatnonzero(step[1:] & (kind[1:-1] > 0)) + 1
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * down[first])
    return hashes, np.concatenate([[0], np.searchsorted(first, ends)])


def byte_windows(data: bytes, size: int) -> np.ndarray:
    """The hash of every run of `size` bytes, by its first byte."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(raw) - size + 1])


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of `size` words in a row, letters A-Z in either case.

    A text with fewer words has its whole sequence as the only one; one without words has none.
    """
    words, starts = word_hashes(texts)
    count = max(0, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs += words[i : i + count] * _ORDER[i]
    runs = mix(runs)
    out = []
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        if end - begin >= size:
            out.append(np.unique(runs[begin : end - size + 1]))
        elif end > begin:
            out.append(mix(np.sum(words[begin:end] * _ORDER[: end - begin], dtype=np.uint64, keepdims=True) + np.uint64(end - begin)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
