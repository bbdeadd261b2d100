"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is S if it is smaller than the next one, else L.  Leftmost S suffixes
are sorted first; all others follow by induction: going through the suffixes in
order, each one tells where the suffix one byte longer belongs.  One bucket of
equal first bytes at a time, these steps are array operations.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import RangeHash


def classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are S, and the places of the leftmost S suffixes."""
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes + 1] > text[changes], False)
    small = np.repeat(rises, np.diff(np.concatenate([[0], changes + 1, [n]])))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    return small, leftmost


def _deal(waiting: list[list[np.ndarray]], text: np.ndarray, places: np.ndarray) -> None:
    """Append places to the buckets of their first bytes, in order."""
    if len(places):
        first = text[places]
        order = np.argsort(first, kind="stable")
        bounds = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(places[order], bounds):
            waiting[text[part[0]]].append(part)


def _sweep(text: np.ndarray, wanted: np.ndarray, waiting: list[list[np.ndarray]],
           others: list[np.ndarray], buckets: range) -> list[np.ndarray]:
    """Induce the wanted kind of suffixes, bucket by bucket, from itself and from ``others``."""
    done = [np.zeros(0, np.int64)] * 256
    for c in buckets:
        parts = []
        front = np.concatenate(waiting[c]) if waiting[c] else others[c][:0]
        while len(front):
            parts.append(front)
            longer = front[front > 0] - 1
            longer = longer[wanted[longer]]
            same = text[longer] == c
            _deal(waiting, text, longer[~same])
            front = longer[same]
        if parts:
            done[c] = np.concatenate(parts)
        longer = others[c][others[c] > 0] - 1
        _deal(waiting, text, longer[wanted[longer]])
    return done


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text, leftmost)
    seeds = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in seeds]
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    large = _sweep(text, ~small, waiting, seeds, range(256))
    waiting = [[] for _ in range(256)]
    lower = _sweep(text, small, waiting, [x[::-1] for x in large], range(255, -1, -1))
    return np.concatenate([x for c in range(256) for x in (large[c], lower[c][::-1])])


def sort_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``reach`` names at least.

    The reduced string has too many distinct symbols for buckets, so pairs of
    neighbouring ranks become new ranks, each round twice as long.
    """
    rank, span = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-span] = rank[span:] + 1
        pair = rank * (rank.max() + 2) + after
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank[order] = new
        span *= 2
        if span >= min(reach, len(rank)) or new[-1] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray, reach: int, ranges: RangeHash | None = None) -> np.ndarray:
    """Places of all suffixes of ``text`` in the order of their first ``reach`` bytes at least."""
    if len(text) < 2:
        return np.arange(len(text))
    ranges = ranges or RangeHash(text)
    small, leftmost = classify(text)
    if len(leftmost) > 1:
        # Induction from unsorted places sorts the substrings between them; equal ones get one name.
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        found = induce(text, small, leftmost)
        found = found[is_leftmost[found]]
        end = np.minimum(np.append(leftmost[1:] + 1, len(text)), len(text))
        content = np.zeros(len(text), np.uint64)
        content[leftmost] = ranges(leftmost, end)
        names = np.zeros(len(text), np.int64)
        names[found] = np.concatenate([[0], np.cumsum(content[found][1:] != content[found][:-1])])
        leftmost = leftmost[sort_names(names[leftmost], reach)]
    return induce(text, small, leftmost)


def repeated_places(text: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Which of ``places`` start a string of ``size`` bytes that starts at another of them too.

    Neighbours in the suffix array share the longest prefixes; whether these
    reach ``size`` bytes is noted by place in the text.
    """
    ranges = RangeHash(text)
    asked = np.zeros(len(text), bool)
    asked[places] = True
    order = suffix_array(text, size, ranges)
    order = order[asked[order]]
    common = ranges(order[1:], order[1:] + size) == ranges(order[:-1], order[:-1] + size)
    shared = np.zeros(len(text), bool)
    shared[order[1:][common]] = True
    shared[order[:-1][common]] = True
    return shared[places]
