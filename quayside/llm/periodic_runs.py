"""Find stretches of text that repeat with a fixed period, and reduce them to one period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import texts_by_id
from quayside.llm.words import mix

#: A run has at least so many words and repeats its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Periods up to this one are found by comparing each word with the one a period later.
SHORT_PERIOD = 16
#: Texts are searched together until they have so many words.
WORDS_AT_ONCE = 1 << 18


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[: len(values) - width + done], values[width - done :]) if done < width else values


def _selected(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some ``width`` neighbouring ones.

    Whether a position is selected depends on its surroundings only, so equal
    passages select alike. Of any ``width`` positions in a row at least one is
    selected.
    """
    least = _windows(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_windows(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def _same_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences share from their start on."""
    at, step, end = 0, 64, min(len(left), len(right))
    while at < end:
        stop = min(at + step, end)
        differ = left[at:stop] != right[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, step * 2
    return end


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        least = max(LEAST_WORDS, LEAST_TIMES * period) - period
        breaks = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
        for i in np.flatnonzero(np.diff(breaks) > least):
            yield int(breaks[i]) + 1, int(breaks[i + 1]) + period, period


def _long_periods(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Periods above SHORT_PERIOD, from equal surroundings of selected positions.

    Each scale looks for the periods between the scale before and its own
    length. In a run of such a period, one of the selected positions in the
    first repeat is followed by as many equal words as the scale is long, and
    so is the position one period later. No position between them can be, as
    the period would then be shorter.
    """
    ends, hashes, length, before = np.cumsum(sizes), {1: words}, 1, SHORT_PERIOD
    while True:
        for scale in (length, length * 3 // 2):
            if scale <= before:
                continue
            # Texts are in order of length: those that can hold three such periods come first.
            stop = int(ends[np.count_nonzero(sizes >= LEAST_TIMES * (before + 1)) - 1]) if sizes[0] >= LEAST_TIMES * (before + 1) else 0
            if not stop:
                return
            around = hashes[length] if scale == length else _joined(hashes[length][: -(length // 2)], hashes[length // 2][length:])
            width = scale // 6
            gram = 1 << (width.bit_length() - 1)
            at = _selected(hashes[gram][:stop], width)
            at = at[at < len(around)]
            at = at[np.argsort(around[at], kind="stable")]
            apart = np.diff(at)
            near = np.flatnonzero((apart > before) & (apart <= scale) & (around[at[1:]] == around[at[:-1]]))
            seen: dict[int, int] = {}
            for i in near[np.argsort(at[near], kind="stable")].tolist():
                start, period = int(at[i]), int(apart[i])
                if start < seen.get(period, 0):
                    continue
                end = start + period + _same_words(words[start:], words[start + period :])
                first = start - _same_words(words[:start][::-1], words[: start + period][::-1])
                seen[period] = end - period
                if end - first >= LEAST_TIMES * period:
                    yield first, end, period
            before = scale
        if len(hashes[length]) <= length:
            return
        hashes[length * 2] = _joined(hashes[length][:-length], hashes[length][length:])
        length *= 2
        hashes.pop(length // 16, None)


def numbered(words: list[bytes], text: int) -> np.ndarray:
    """A 64-bit number for each word, the same for equal words of one ``text`` and different in others."""
    return mix(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) + np.uint64(text))


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, as (first word, number of words, period), ordered by start and period.

    The texts are searched as one. No run reaches from one into the next, as their words have different numbers.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    values = np.concatenate([texts[i] for i in order])
    if len(values) < LEAST_WORDS:
        return [[] for _ in texts]
    found: dict[tuple[int, int], int] = {}
    for search in (_short_periods(values), _long_periods(values, sizes)):
        for start, end, period in search:
            found[start, end] = min(period, found.get((start, end), period))
    first = np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in found.items():
        text = int(np.searchsorted(first, start, "right")) - 1
        runs[order[text]].append((start - int(first[text]), end - start, period))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that a run contains after its first period."""
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [w for w, drop in zip(words, gone.tolist(), strict=True) if not drop]
    return b" ".join(words).decode("utf-8")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every run of words that repeats with a period, in each text.

    A run is a stretch of words with smallest period q: words q apart are the
    same, letter case included. It has at least 24 words and at least three
    periods, and no word next to it continues the period. ``documents`` has doc_id and
    text; other columns are ignored. Returns doc_id, runs (start, length and
    period in words, by start and period) and collapsed, the text's words
    joined by single spaces with each run cut to its first period. One row
    comes back for each row that has a doc_id, repeated ones included. A null,
    empty or blank text has no runs and collapses to an empty one. An empty
    table gives an empty result.
    """

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = 0
            while at < len(part):
                texts, values, size, first = [], [], 0, at
                while at < len(part) and size < WORDS_AT_ONCE:
                    texts.append((part.text.iat[at] or "").encode("utf-8").split())
                    values.append(numbered(texts[-1], at))
                    size, at = size + len(texts[-1]), at + 1
                runs = find_runs(values)
                yield pd.DataFrame({
                    "doc_id": part.doc_id.iloc[first:at].to_numpy(),
                    "runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs],
                    "collapsed": [collapse(words, found) for words, found in zip(texts, runs, strict=True)],
                })

    return texts_by_id(documents).mapInPandas(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def with_strongest_run(found: DataFrame) -> DataFrame:
    """Add n_runs and strongest, the run that repeats its period most often (null without runs).

    ``found`` comes from ``periodic_runs``. Lengths over periods are compared
    exactly; of equal ones the earliest run counts, then the shortest period.
    """
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    return found.withColumns({"n_runs": F.size("runs").cast("long"), "strongest": strongest})
