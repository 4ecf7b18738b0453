"""Passages that repeat themselves over and over: their periods, and the text with one period of each left.

A suffix automaton takes in the words of a text one by one. Each of its states stands for passages that
have ended at the same places so far; the path from the newest state up its suffix links holds all
passages that end at the newest word, in segments that also ended together once before. If that was q words
back and the segment's longest passage has at least q words, two equal passages of q words stand side
by side, and the longest passage tells how far back the period q holds. The suffix links are kept as
link-cut trees, so that a word visits each segment of its path once and then makes the path one segment.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edupanel.llm.text_blocks import blocks, text_bytes, words_between

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Any window of this length in such a run occurs again one period before or after it, inside the run.
WINDOW = 8

Run = tuple[int, int, int]


class _SuffixPaths:
    """A suffix automaton whose suffix links are link-cut trees; state 0 is none, state 1 the empty passage.

    Each segment of a path is a splay tree ordered by length. The root of a splay tree holds where
    the segment's passages ended last (0: nowhere yet) and the state above the segment.
    """

    def __init__(self) -> None:
        self.longest, self.link, self.left, self.right, self.up, self.ended = (array("i", [0, 0]) for _ in range(6))
        # Most states have a single next word; the others keep the rest in dictionaries.
        self.word, self.target = array("i", [-1, -1]), array("i", [0, 0])
        self.others: dict[int, dict[int, int]] = {}
        self.newest = 1

    def _add(self, longest: int, above: int) -> int:
        for column, value in ((self.longest, longest), (self.link, above), (self.left, 0), (self.right, 0), (self.up, above), (self.ended, 0), (self.word, -1), (self.target, 0)):
            column.append(value)
        return len(self.up) - 1

    def _next(self, state: int, word: int) -> int:
        if self.word[state] == word:
            return self.target[state]
        return self.others[state].get(word, 0) if state in self.others else 0

    def _connect(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (word, -1):
            self.word[state], self.target[state] = word, target
        else:
            self.others.setdefault(state, {})[word] = target

    def append(self, word: int) -> None:
        """Take in a word; the newest state then stands for the whole text so far."""
        before, new = self.newest, self._add(self.longest[self.newest] + 1, 1)
        while before and not (known := self._next(before, word)):
            self._connect(before, word, new)
            before = self.link[before]
        if before:
            if self.longest[known] > self.longest[before] + 1:
                known = self._split(before, word, known)
            self.link[new] = self.up[new] = known
        self.newest = new

    def _split(self, before: int, word: int, state: int) -> int:
        """Give the shorter passages of ``state``, which now end at the new word too, a state above it."""
        self._to_root(state)
        above, inner = self.link[state], self.left[state]
        upper = self._add(self.longest[before] + 1, above)
        self.word[upper], self.target[upper] = self.word[state], self.target[state]
        if state in self.others:
            self.others[upper] = dict(self.others[state])
        # Both have ended at the same places so far: the new state joins the segment.
        self.up[upper], self.left[upper], self.left[state], self.link[state] = state, inner, upper, upper
        if inner:
            self.up[inner] = upper
        while before and self._next(before, word) == state:
            self._connect(before, word, upper)
            before = self.link[before]
        return upper

    def _to_root(self, x: int) -> None:
        """Splay ``x`` to the root of its segment's tree."""
        left, right, up = self.left, self.right, self.up
        y = up[x]
        while y and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
            self._rotate(x)
            y = up[x]

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        y = up[x]
        z = up[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z
        if z and left[z] == y:
            left[z] = x
        elif z and right[z] == y:
            right[z] = x
        else:
            self.ended[x] = self.ended[y]

    def join_path(self) -> list[tuple[int, int]]:
        """Note that all passages up from the newest state end here; returns each old segment's longest passage and last end."""
        below, x, segments = 0, self.newest, []
        while x:
            self._to_root(x)
            ended, deeper = self.ended[x], self.right[x]
            if deeper:
                self.ended[deeper] = ended
            segments.append((self.longest[x], ended))
            self.right[x] = below
            below, x = x, self.up[x]
        self.ended[below] = self.longest[self.newest]
        return segments


def find_runs(words: list[int]) -> list[Run]:
    """``(start, length, period)`` of every run in a text given by the numbers of its words, by start and period.

    A run is a stretch with a smallest period that holds for neither neighbouring word, of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    ends: dict[tuple[int, int], int] = {}
    paths = _SuffixPaths()
    for place, word in enumerate(words, 1):
        paths.append(word)
        for longest, ended in paths.join_path():
            period = place - ended
            if ended and longest + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                ends[place - period - longest, period] = place
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, equal for equal words, and where the words of each text begin."""
    data, rows = text_bytes(texts)
    space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = space[1:] != space[:-1]
    change[rows] = True
    limits = np.flatnonzero(change)
    is_word = ~space[limits[:-1]]
    numbers = words_between(data, limits).dictionary_encode().indices.to_numpy()[is_word]
    return numbers, np.searchsorted(limits[:-1][is_word], rows)


def _repeated_stretches(numbers: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where a text goes on for ``LEAST_WORDS`` or more in windows that occur in it more than once; all runs lie there."""
    windows = len(numbers) - WINDOW + 1
    if windows < 2:
        return
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    found = row[:windows] * np.uint64(0xD6E8FEB86659FD93)
    for k in range(WINDOW):
        found = found * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + windows]
    inside = np.flatnonzero(row[:windows] == row[WINDOW - 1 :])
    order = inside[np.argsort(found[inside])]
    same = found[order[1:]] == found[order[:-1]]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(numbers) + 2, bool)
    for k in range(WINDOW):
        covered[repeated + k + 1] = True
    limits = np.flatnonzero(covered[1:] != covered[:-1])
    cuts = np.unique(np.concatenate([limits, rows[(rows < len(numbers)) & covered[rows + 1]]]))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end - start >= LEAST_WORDS and covered[start + 1]:
            yield start, end


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of every whole text and leave one period of each.

    Words are what white space of ASCII separates. Returns the columns of ``docs`` without the text,
    ``runs`` (see `find_runs`; word numbers count from 0) and ``collapsed``: the words, joined by one blank,
    without those that any run holds after its first period. Columns of these names are replaced. A null or
    empty text has no runs and collapses to an empty one. An empty table stays empty.
    """
    others = docs.drop(text, "runs", "collapsed").columns

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "_text"):
            numbers, rows = _word_numbers(batch["_text"])
            runs: list[list[Run]] = [[] for _ in range(len(batch))]
            kept = np.ones(len(numbers), bool)
            for start, end in _repeated_stretches(numbers, rows):
                row = int(np.searchsorted(rows, start, side="right")) - 1
                for at, length, period in find_runs(numbers[start:end].tolist()):
                    runs[row].append((start + at - int(rows[row]), length, period))
                    kept[start + at + period : start + at + length] = False
            whole = []
            for row, value in enumerate(batch["_text"]):
                words = (value.as_py() or "").encode().split()
                whole.append(b" ".join(compress(words, kept[rows[row] : rows[row + 1]].tolist()) if runs[row] else words).decode())
            found = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, _RUNS), pa.array(whole, pa.string())], [*others, "runs", "collapsed"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(others).schema)
    return docs.select(*others, docs[text].alias("_text")).mapInArrow(collapsed, f"{fields}runs array<struct<start: long, length: long, period: long>>, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
