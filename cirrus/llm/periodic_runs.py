"""Periodic runs of words: stretches in which a passage repeats itself, found and collapsed.

A run is a stretch of words with smallest period q (words q apart are equal) and at least 2q words
that neither neighbour extends. Runs are found with a dictionary of basic factors: every passage of
1, 2, 4, ... words gets a number, equal passages the same one. In a run with period q, the passages
of the power of two between q/2 and q come back q words later, so the distances between occurrences
within twice a passage's length propose all periods. A proposal is extended both ways by comparing
numbers, longest passages first, and equal results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cirrus.llm.common import free_name

MIN_WORDS = 12
# Documents are handled together up to this many words; a longer one is handled alone.
WORDS_AT_ONCE = 200_000


def _basic_factors(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For passages of 1, 2, 4, ... words: their numbers by position, and positions sorted by number.

    Passages that occur once get negative numbers, different ones; they are left out of the sorted
    positions, and so is everything that contains them. It ends when no passage repeats.
    """
    size, names, at, parts = 1, words, np.arange(len(words)), words
    while True:
        order = np.argsort(parts, kind="stable")
        parts, at = parts[order], at[order]
        new = np.append(True, parts[1:] != parts[:-1])[:len(parts)]
        number = np.cumsum(new) - 1
        often = np.bincount(number, minlength=1)[number] > 1 if len(number) else np.zeros(0, bool)
        at, number = at[often], number[often]
        names = -1 - np.arange(len(words))
        names[at] = number
        yield names, at
        if not len(at):
            return
        # A passage twice as long can only repeat where both of its halves do.
        at = np.sort(at[at + 2 * size <= len(words)])
        at = at[names[at + size] >= 0]
        parts = names[at] * len(words) + names[at + size]
        size *= 2


def _proposals(number: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Periods that occurrences of passages of ``size`` words propose, and where.

    Occurrences near each other form evenly spaced series. Each occurrence is paired with the next
    one, with the first one after its series, and with the last one before it; further ones in a
    series only give multiples of its step.
    """
    if len(at) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = np.where(number[1:] == number[:-1], np.diff(at), 0)
    turns = np.flatnonzero(np.append(True, gap[1:] != gap[:-1]))
    series = np.repeat(np.arange(len(turns)), np.diff(np.append(turns, len(gap))))
    before, after = turns[series] - 1, np.append(turns[1:], len(gap))[series] + 1
    here = np.arange(len(gap))
    first = np.concatenate([here, here, before])
    second = np.concatenate([here + 1, after, here + 1])
    inside = (first >= 0) & (second < len(at))
    first, second = first[inside], second[inside]
    period = at[second] - at[first]
    near = (number[first] == number[second]) & (period <= 2 * size)
    return period[near], at[first[near]]


def _common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from positions ``a`` and ``b`` on are equal, forwards (step 1) or backwards (-1)."""
    n, length = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        # Backwards, a passage that ends at a position is looked up where it starts.
        shift = 0 if step > 0 else 1 - (1 << k)
        while True:
            x, y = a + step * length + shift, b + step * length + shift
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
            same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
            if not same.any():
                break
            length += same.astype(np.int64) << k
    return length


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run of at least ``min_words`` words, in that order.

    ``words`` holds a number per word, from 0 to below the number of words, the same for equal words.
    """
    levels, proposed = [], [np.zeros(0, np.int64)]
    for k, (names, at) in enumerate(_basic_factors(words)):
        levels.append(names)
        period, start = _proposals(names[at], at, 1 << k)
        found = np.unique(period * (len(words) + 1) + start)
        # Neighbouring positions with the same period lie in the same run.
        proposed.append(found[np.append(True, np.diff(found) != 1)[:len(found)]])
    period, start = np.divmod(np.unique(np.concatenate(proposed)), len(words) + 1)
    back = _common_length(levels, start - 1, start + period - 1, -1)
    length = back + period + _common_length(levels, start, start + period, 1)
    runs = np.stack([start - back, length, period], axis=1)[length >= 2 * period]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a run's period give the same stretch; the smallest comes first.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first & (runs[:, 1] >= min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[list[bytes]], min_words: int) -> list[np.ndarray]:
    """The runs of several split texts, found in one go."""
    numbers: list[int] = []
    first = 0
    for words in texts:
        # Each text has its own numbers, and a number of its own ends it, so no run leaves a text.
        of: dict[bytes, int] = {}
        numbers += [first + of.setdefault(w, len(of)) for w in words]
        numbers.append(first + len(of))
        first += len(of) + 1
    runs = find_runs(np.array(numbers, np.int64), min_words)
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    cuts = np.searchsorted(runs[:, 0], begins)
    return [runs[a:b] - [begin, 0, 0] for a, b, begin in zip(cuts[:-1], cuts[1:], begins)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run drops, joined by single spaces."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()]
    return b" ".join(words).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text without repeats inside runs.

    runs is an array of (start, length, period) in words, by start, then period. A word goes if any
    run contains it after that run's first period; the words left are joined by single spaces. Words
    are separated by ASCII white space. NULL, empty and blank texts have no words, no runs and an
    empty collapsed text. Where ``docs`` has a column of one of these names, the new one gets
    underscores after its name.
    """
    names = [free_name(docs, name) for name in ("n_words", "runs", "collapsed")]
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, collapsed, waiting, total = [], [], [], [], 0

            def finish() -> None:
                for words, runs in zip(waiting, _runs_of_texts(waiting, min_words)):
                    counts.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])
                    collapsed.append(_collapsed(words, runs))

            for value in batch.column(text):
                words = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
                if waiting and total + len(words) > WORDS_AT_ONCE:
                    finish()
                    waiting, total = [], 0
                waiting.append(words)
                total += len(words)
            finish()
            columns = [pa.array(counts, pa.int64()), pa.array(found, run_type), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *names])

    added = [T.StructField(name, kind) for name, kind in zip(names, (T.LongType(), T.ArrayType(run), T.StringType()))]
    return docs.mapInArrow(compute, T.StructType([*docs.schema, *added]))
