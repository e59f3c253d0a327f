"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words that has a period q (words q apart are
identical), is long enough, and can't be extended with that period.  Two
positions that are q apart lead to it: from there the stretch is extended to
both sides by comparing words at distance q.

Such pairs come from minimizers on several scales.  On the scale of k words, each
window keeps the position whose k words have the smallest hash.  Inside a run
with a period of at most k, windows one period apart hold the same words, so
they keep positions one period apart, and no other position between them starts
with the same k words.  Neighbouring minimizers with equal words therefore name
every run, and there are no more of them than words.  Scales grow by a third.
Periods too short for minimizers are found by scanning the words at each distance.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
#: Periods up to this one are found by comparing all words at that distance.
SHORT = 12

RUN = "struct<start:bigint,length:bigint,period:bigint>"
FOUND = f"n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed string"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, in order."""
    h = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class _Windows:
    """Hashes of any number of consecutive words, from those of powers of two."""

    def __init__(self, words: np.ndarray):
        self.powers = [_mixed(words.astype(np.uint64), np.zeros(1, np.uint64))]

    def hashes(self, size: int) -> np.ndarray:
        level = size.bit_length() - 1
        while len(self.powers) <= level:
            half, last = 1 << (len(self.powers) - 1), self.powers[-1]
            self.powers.append(_mixed(last[:-half], last[half:]))
        part = self.powers[level]
        rest = size - (1 << level)
        return _mixed(part[: len(part) - rest], part[rest:]) if rest else part


def _minimizer_pairs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring minimizers with equal hashes: their positions.

    The smallest hash of a window counts, the first of several; hashes lose the
    low bits that hold positions while minima are taken."""
    bits = np.uint64(len(hashes).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        if len(least) <= step:
            break
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    at = at[np.r_[True, at[1:] != at[:-1]]]  # minimizers never move back
    order = np.argsort(hashes[at], kind="stable")
    at = at[order]
    same = hashes[at[1:]] == hashes[at[:-1]]
    return at[:-1][same], at[1:][same]


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, equal, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def find_runs(
    words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in numbered words, by start, then period.

    A run has at least `min_words` words and `min_repeats` periods, three at least;
    its period is its smallest one.  Different runs may overlap."""
    if min_repeats < 3:
        raise ValueError("runs need three periods at least")
    n = len(words)
    # In a run, words one period apart agree over all but its last period.
    again = max(1, min_words - min_words // min_repeats)
    if n < max(min_words, min_repeats):
        return []
    windows = _Windows(words)
    seeds = np.sort(windows.hashes(again))
    if not (seeds[1:] == seeds[:-1]).any():
        return []
    spans: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(min_words, min_repeats * period):
            # A stretch found with several periods has the smallest one.
            spans[start, end] = min(period, spans.get((start, end), period))

    longest = n // min_repeats
    for period in range(1, min(SHORT, longest) + 1):
        starts, ends = _stretches(words[period:] == words[:-period])
        for i in np.flatnonzero(ends - starts + period >= max(min_words, min_repeats * period)):
            add(int(starts[i]), int(ends[i]) + period, period)
    low = SHORT
    while low < longest:
        # Periods over `low` up to `size`.  The windows of both copies of a
        # minimizer lie in the run, as window + size + period <= 3 * period.
        size = max(low + 1, low * 4 // 3)
        window = 2 * (low + 1) - size + 1
        first, second = _minimizer_pairs(windows.hashes(size), window)
        _extend(words, first, second, low, size, add)
        low = size
    return sorted((start, end - start, period) for (start, end), period in spans.items())


def _extend(words, first, second, low, high, add) -> None:
    """Extend pairs of equal positions to runs, each run once."""
    apart = second - first
    fits = (apart > low) & (apart <= high)
    if not fits.any():
        return
    first, apart = first[fits], apart[fits]
    for period in np.unique(apart):
        # All pairs of one distance share one comparison of the words around them.
        at = np.sort(first[apart == period])
        reached = -1
        for start in at:
            if start < reached:
                continue
            begin = int(start) - _agree(words, int(start), int(period), -1)
            end = int(start) + _agree(words, int(start), int(period), 1)
            reached = end
            add(begin, end + int(period), int(period))


def _agree(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words in a row from `at` on (`step` 1) or before it (-1) equal
    those one period later, found in blocks of growing size."""
    count, size = 0, 64
    while True:
        if step > 0:
            a, b = at + count, min(at + count + size, len(words) - period)
        else:
            a, b = max(at - count - size, 0), at - count
        if a >= b:
            return count
        same = words[a:b] == words[a + period : b + period]
        if not same.all():
            return count + int(np.argmin(same) if step > 0 else np.argmin(same[::-1]))
        count, size = count + b - a, 2 * size


def collapse(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each of `n` words stays: those outside runs and in a run's first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most repetitions, compared exactly; ties go to the first, then
    to the shorter period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def runs_of_text(text: str | None, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS):
    """Number of words, runs, strongest run and collapsed text of one whole text."""
    words = (text or "").encode("utf-8", "replace").split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = find_runs(ids, min_words, min_repeats)
    if runs:
        words = [words[i] for i in np.flatnonzero(collapse(len(words), runs))]
    return len(ids), runs, strongest(runs), b" ".join(words).decode()


def periodic_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """`docs` with `n_words`, `runs`, `strongest` and `collapsed`.

    `runs` holds (start, length, period) in words, by start, then period, and
    `strongest` the run with most repetitions, null without runs.  `collapsed` is
    the text without the words that a run repeats after its first period, joined
    by single spaces.  Words are runs of characters other than ASCII white space.

    Every text is read whole.  Null and empty texts have no words and the
    collapsed text ''.  Every row is judged alone, repeated rows too; columns of
    these four names are replaced, all others stay."""
    names = [f.split()[0] for f in FOUND.split(", ")]

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([runs_of_text(t, min_words, min_repeats) for t in texts], columns=names)

    kept = [c for c in docs.columns if c not in names]
    found = docs.select(*kept, find(F.col(text_col)).alias("__found"))
    return found.select(*kept, *(F.col(f"__found.{name}") for name in names))
