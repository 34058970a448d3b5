"""Words of a text as 64-bit hashes, computed with numpy over the whole UTF-8 buffer.

A word is a run of characters other than space and the controls U+0009 to
U+000D, with A-Z lower-cased. Equal words have equal hashes everywhere: the
hash depends on nothing but the word's bytes.
"""

from __future__ import annotations

import numpy as np

_U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

#: The same words for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random-looking value for each byte; capitals share that of their small letter.
_BYTE = mix(np.arange(1, 257, dtype=_U64))
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
#: Powers of the base and of its inverse, made longer as texts need it.
_POWERS = [np.ones(1, _U64), np.ones(1, _U64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of ``text``, in order; none for a null or blank text."""
    return words_and_lines(text)[0]


def words_and_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of ``text``, and for each line feed the number of words before it."""
    if not text:
        return np.empty(0, _U64), np.empty(0, np.int64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))
    return hashes, np.searchsorted(starts, np.flatnonzero(data == 0x0A))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words, sorted; with fewer words, the whole sequence as one."""
    if not len(words):
        return words
    n = min(length, len(words))
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out = mix(out * _U64(_ODD) + words[i : len(words) - n + 1 + i])
    return np.unique(out)
