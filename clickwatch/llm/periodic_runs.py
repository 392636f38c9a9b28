"""Periodic runs of words: stretches in which a passage repeats itself at once, two times or more.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that
no neighbouring word extends, at least ``SHORTEST`` words and two periods long. Texts
that loop (broken pages, generated filler) are full of them.

The texts of a slice are compressed into one grammar by pair replacement (Re-Pair): pairs
that occur most often become symbols, until no pair occurs twice. What is left is
paired by neighbours up to one symbol a stretch. A run lies across the boundary
between the two halves of the smallest symbol that holds it. So each symbol's boundary
is searched once, however often the symbol occurs, and its runs are then carried to
all places where it is derived. Of the intervals found for a period only the
largest stay. Words outside any repeated passage can't be part of a run and stay out of the grammar.

Defined cases: null, empty and one-word texts have no run; equal rows give equal results;
a text longer than a slice is treated whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from clickwatch.llm.texts import WORD_SLICE_BYTES, dense, text_udf, words_of

SHORTEST = 12
RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
# Pairs of equal passages looked at together.
PAIRS_AT_ONCE = 1 << 21


def _pair_names(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal pairs as equal small numbers, and how many there are."""
    return dense(a * (int(b.max(initial=0)) + 1) + b)


def _passages(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each passage of ``size`` words by its first word, equal for equal passages."""
    names, length = words, 1
    while length < size:
        step = min(length, size - length)
        names, _ = _pair_names(names[: len(names) - step], names[step:])
        length += step
    return names


def _repeated_stretches(rows: np.ndarray, words: np.ndarray, half: int) -> list[tuple[int, int]]:
    """(start, stop) of the stretches covered by passages of ``half`` words that their text holds twice."""
    if len(words) < 2 * half:
        return []
    same = rows[: len(rows) - half + 1] == rows[half - 1 :]
    names, n = _pair_names(_passages(words, half)[same], rows[: len(same)][same])
    starts = np.flatnonzero(same)[np.bincount(names, minlength=n)[names] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + half, -1)
    covered = np.cumsum(edges[:-1]) > 0
    # A stretch also ends with its text.
    change = np.flatnonzero((covered[1:] != covered[:-1]) | (rows[1:] != rows[:-1])) + 1
    bounds = np.concatenate(([0], change, [len(words)]))
    return [(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if covered[a] and b - a >= 2 * half]


class Grammar:
    """Symbols from ``first`` up are pairs of others; ``size`` counts a symbol's words, ``at`` is one place of it."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, first: int):
        self.first = first
        self.left, self.right, self.at = [], [], []
        self.sizes = [np.ones(first, np.int64)]
        self.symbols, self.places = text, np.arange(len(text))
        self.end = np.zeros(len(text), bool)
        self.end[ends] = True
        while self._replace(self._frequent):
            pass
        while self._replace(self._neighbours):
            pass
        empty = [np.zeros(0, np.int64)]
        self.left, self.right, self.at = (np.concatenate(empty + x) for x in (self.left, self.right, self.at))
        self.size = np.concatenate(self.sizes)

    def _replace(self, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> bool:
        """Replace the chosen pairs, no two of which overlap; false if there are none."""
        real = ~self.end[:-1] & ~self.end[1:]
        names, _ = _pair_names(self.symbols[:-1], self.symbols[1:])
        taken = np.flatnonzero(choose(names, real))
        if not len(taken):
            return False
        fresh, n = dense(names[taken])
        example = np.zeros(n, np.int64)
        example[fresh] = taken
        left, right = self.symbols[example], self.symbols[example + 1]
        size = np.concatenate(self.sizes)
        self.left.append(left)
        self.right.append(right)
        self.at.append(self.places[example])
        self.sizes = [size, size[left] + size[right]]
        keep = np.ones(len(self.symbols), bool)
        keep[taken + 1] = False
        self.symbols = self.symbols.copy()
        self.symbols[taken] = fresh + len(size)
        self.symbols, self.places, self.end = self.symbols[keep], self.places[keep], self.end[keep]
        return True

    @staticmethod
    def _frequent(names: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Pairs that occur twice or more, where no overlapping pair is more frequent.

        Frequencies count by powers of two; a mixed number decides between equals, so that
        long chains shrink by a fixed share each time.
        """
        count = np.bincount(names[real], minlength=int(names.max(initial=0)) + 1)
        mixed = (np.arange(len(count), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)
        rank = np.empty(len(count), np.int64)
        rank[np.lexsort((mixed, np.frexp(count.astype(float))[1]))] = np.arange(1, len(count) + 1)
        weight = np.where(real & (count[names] > 1), rank[names], 0)
        # A word repeated many times gives equal pairs that overlap: every second one is taken.
        first = np.flatnonzero(np.concatenate(([True], weight[1:] != weight[:-1])))
        group = np.cumsum(np.concatenate(([0], weight[1:] != weight[:-1])))
        each = np.concatenate(([0], weight[first], [0]))
        top = (each[1:-1] > each[:-2]) & (each[1:-1] > each[2:])
        return top[group] & ((np.arange(len(weight)) - first[group]) % 2 == 0)

    def _neighbours(self, names: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Every second pair of each stretch."""
        place = np.arange(len(self.symbols))
        since = place - np.maximum.accumulate(np.where(self.end, place, -1)) - 1
        return real & (since[:-1] % 2 == 0)

    def derivations(self, smallest: int) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every symbol of ``smallest`` words or more: symbols and places."""
        symbols, places = self.symbols, self.places
        found = []
        while len(symbols):
            large = (self.size[symbols] >= smallest) & (symbols >= self.first)
            symbols, places = symbols[large], places[large]
            found.append((symbols, places))
            left, right = self.left[symbols - self.first], self.right[symbols - self.first]
            symbols, places = np.concatenate((left, right)), np.concatenate((places, places + self.size[left]))
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


class Extensions:
    """How far two equal places of a text stay equal, by numbers for passages of 1, 2, 4 ... words."""

    def __init__(self, text: np.ndarray):
        self.levels, length = [text], 1
        while len(self.levels[-1]) > length:
            names, n = _pair_names(self.levels[-1][:-length], self.levels[-1][length:])
            if n == len(names):
                break
            self.levels.append(names)
            length *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """The number of equal words from ``a`` and ``b`` on, or before them."""
        found = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            names, length = self.levels[level], 1 << level
            x, y = (a - found - length, b - found - length) if backwards else (a + found, b + found)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            equal = np.zeros(len(a), bool)
            equal[inside] = names[x[inside]] == names[y[inside]]
            found += equal * length
        return found


def _boundary_runs(text: np.ndarray, grammar: Grammar, shortest: int) -> np.ndarray:
    """Runs within each symbol that cross its boundary: rows of (symbol, start, length, period).

    Such a run repeats a passage of half the shortest length that begins at most this half
    before the boundary, so only equal passages of these few are compared.
    """
    half = shortest // 2
    nodes = np.flatnonzero(grammar.size[grammar.first :] >= shortest)
    low = grammar.at[nodes]
    high = low + grammar.size[grammar.first + nodes]
    middle = low + grammar.size[grammar.left[nodes]]
    names = _passages(text, half)
    key = names * len(text) + np.arange(len(names))
    order = np.argsort(key)
    key = key[order]
    extend = Extensions(text)
    node = np.repeat(np.arange(len(nodes)), half + 1)
    anchor = np.repeat(middle, half + 1) - np.tile(np.arange(half + 1), len(nodes))
    fits = (anchor >= low[node]) & (anchor + half <= high[node])
    node, anchor = node[fits], anchor[fits]
    reach = (high - low)[node] // 2
    base = names[anchor] * len(text)
    since = np.searchsorted(key, base + np.maximum(low[node], anchor - reach))
    until = np.searchsorted(key, base + np.minimum(high[node] - half, anchor + reach), side="right")
    own = np.searchsorted(key, base + anchor)

    def between(at: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """(symbol, start, length, period) of what repeats at the distance of two equal passages."""
        a, b = np.minimum(one, other), np.maximum(one, other)
        start = np.maximum(a - extend(a, b, backwards=True), low[at])
        return np.stack((at, start, np.minimum(b + extend(a, b), high[at]) - start, b - a), axis=1)

    def long(rows: np.ndarray) -> np.ndarray:
        return _distinct(rows[rows[:, 2] >= np.maximum(shortest, 2 * rows[:, 3])])

    # The next equal passage on either side.
    found, nearest = [], {}
    for side, other in ((1, np.minimum(own + 1, len(key) - 1)), (-1, np.maximum(own - 1, 0))):
        rows = between(node, anchor, order[other])
        rows[(other < since) | (other >= until) | (other == own), 1:] = (0, 0, len(text) + 1)
        nearest[side] = rows
        found.append(long(rows))
    # The others, without those that only lie some periods further within the same run.
    total, done = np.concatenate(([0], np.cumsum(until - since))), 0
    while done < len(node):
        stop = max(done + 1, int(np.searchsorted(total, total[done] + PAIRS_AT_ONCE, side="right")) - 1)
        counts = (until - since)[done:stop]
        which = np.repeat(np.arange(done, stop), counts)
        place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + since[which]
        far = np.abs(place - own[which]) > 1
        which, partner = which[far], order[place[far]]
        distance = partner - anchor[which]
        near = np.where((distance > 0)[:, None], nearest[1][which], nearest[-1][which])
        inside = (partner >= near[:, 1]) & (partner + half <= near[:, 1] + near[:, 2])
        new = ~inside | (distance % near[:, 3] != 0)
        found.append(long(between(node[which[new]], anchor[which[new]], partner[new])))
        done = stop
    rows = _distinct(np.concatenate(found))
    rows[:, 1] -= low[rows[:, 0]]
    rows[:, 0] = nodes[rows[:, 0]] + grammar.first
    return rows


def _distinct(rows: np.ndarray) -> np.ndarray:
    """The different rows, sorted."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))[: len(rows)]]


def _largest(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Indices of the intervals that no other of their period holds, each with its smallest period."""
    end = start + length
    order = np.lexsort((-end, start, period))
    reach = period[order] * (int(end.max(initial=0)) + 1) + end[order]
    order = order[np.concatenate(([True], reach[1:] > np.maximum.accumulate(reach)[:-1]))[: len(order)]]
    order = order[np.lexsort((period[order], end[order], start[order]))]
    first = np.ones(len(order), bool)
    first[1:] = (start[order][1:] != start[order][:-1]) | (end[order][1:] != end[order][:-1])
    order = order[first]
    return order[np.lexsort((period[order], start[order]))]


def find_runs(rows: np.ndarray, words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in texts given as word numbers with each word's row: (start, length, period), by start.

    Starts count from the first word of all texts.
    """
    stretches = _repeated_stretches(rows, words, shortest // 2)
    if not stretches:
        return np.zeros((0, 3), np.int64)
    # One text of all stretches, each closed by a symbol of its own.
    n_words, lengths = int(words.max()) + 1, np.array([b - a + 1 for a, b in stretches])
    ends = np.cumsum(lengths) - 1
    text = np.concatenate([np.append(words[a:b], n_words + i) for i, (a, b) in enumerate(stretches)])
    grammar = Grammar(text, ends, n_words + len(stretches))
    runs = _boundary_runs(text, grammar, shortest)
    symbols, places = grammar.derivations(shortest)
    since, until = (np.searchsorted(runs[:, 0], symbols, side=side) for side in ("left", "right"))
    counts = until - since
    which = np.arange(counts.sum()) + np.repeat(since - np.cumsum(counts) + counts, counts)
    start, length, period = runs[which, 1] + np.repeat(places, counts), runs[which, 2], runs[which, 3]
    kept = _largest(start, length, period)
    shift = np.array([a for a, _ in stretches]) - (ends - lengths + 1)
    origin = start[kept] + shift[np.searchsorted(ends, start[kept])]
    return np.stack((origin, length[kept], period[kept]), axis=1)


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without the repetitions: of each run its first period stays."""
    for start, length, period in runs:
        words[start + period : start + length] = [None] * (length - period)
    return b" ".join(word for word in words if word is not None)


def periodic_runs(shortest: int = SHORTEST) -> Callable[[Column], Column]:
    """A column function: text -> its number of words, its runs, and the text with each run cut to one period."""

    def compute(texts: pa.Array) -> pa.Array:
        rows, words, _ = words_of(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        firsts = np.cumsum(sizes) - sizes
        runs = find_runs(rows, words, shortest)
        of_row = rows[runs[:, 0]]
        runs[:, 0] -= firsts[of_row]
        counts = np.bincount(of_row, minlength=len(texts))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        values = list(map(tuple, runs.tolist()))
        split = map(bytes.split, texts.cast(pa.binary()).to_pylist())
        collapsed = [_without(each, values[a:b]) for each, a, b in zip(split, offsets[:-1], offsets[1:], strict=True)]
        fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"]
        )

    return text_udf(compute, RUNS, WORD_SLICE_BYTES)
