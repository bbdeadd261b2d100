"""A minimal acyclic transducer from terms to their places in sorted order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.llm.words import STEP, mix


def as_columns(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms as one row of bytes each, filled up with zeros, and their lengths."""
    terms = terms.cast(pa.large_binary())
    _, bounds, data = terms.buffers()
    bounds = np.frombuffer(bounds, np.int64)[terms.offset:terms.offset + len(terms) + 1]
    size = np.diff(bounds)
    at = np.arange(size.max(initial=0))
    inside = at < size[:, None]
    chars = np.zeros(inside.shape, np.uint8)
    chars[inside] = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    return chars, size


@dataclass
class Transducer:
    """States with byte transitions; what a path's transitions give adds up to its term's place.

    ``roots`` has the first state of each vocabulary and ``first`` the place of its
    first term.  Transitions are sorted by ``keys``, which are state * 256 + byte.
    """

    roots: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    gives: np.ndarray
    final: np.ndarray

    def places(self, vocabulary: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start:end]`` in its vocabulary's terms, or -1.

        A negative vocabulary has no terms.
        """
        found = np.full(len(start), -1)
        left = np.flatnonzero(vocabulary >= 0)
        state, place, at = self.roots[vocabulary[left]], self.first[vocabulary[left]], start[left]
        while len(left):
            done = at == end[left]
            hit = done & self.final[state]
            found[left[hit]] = place[hit]
            on = np.flatnonzero(~done)
            key = state[on] * 256 + data[at[on]]
            row = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[row] == key
            on, row = on[known], row[known]
            left, state, place, at = left[on], self.targets[row], place[on] + self.gives[row], at[on] + 1
        return found


def build(terms: pa.Array, vocabulary: np.ndarray) -> Transducer:
    """The transducer of distinct terms sorted by vocabulary (0, 1, ...) and then by bytes.

    A state stands for the set of all ways to go on to the end of a term.  States
    are found from the ends of the terms towards their beginnings, for all terms at
    once, and known by a hash of this set; equal sets are one state.
    """
    chars, size = as_columns(terms)
    n, width = chars.shape
    # How many bytes each term has in common with the one before; -1 where a vocabulary begins.
    common = np.full(n, -1)
    if n > 1:
        same = np.cumprod(chars[1:] == chars[:-1], axis=1, dtype=np.uint8).sum(1, dtype=np.int64)
        common[1:] = np.where(vocabulary[1:] == vocabulary[:-1], np.minimum(same, np.minimum(size[1:], size[:-1])), -1)

    # The nodes at a depth are the distinct beginnings of that length, named by their first term.
    nodes = [np.flatnonzero((size >= depth) & (common < depth)) for depth in range(width + 1)]
    hashes, edges = [np.zeros(0, np.uint64)] * (width + 1), []
    for depth in range(width, -1, -1):
        here = nodes[depth]
        sums = (size[here] == depth).astype(np.uint64)
        if depth < width:
            below = nodes[depth + 1]
            parent = np.searchsorted(here, below, "right") - 1
            byte = chars[below, depth]
            np.add.at(sums, parent, mix(hashes[depth + 1] * STEP + byte.astype(np.uint64) + np.uint64(1)))
            edges.append((depth, parent, byte, below - here[parent]))
        hashes[depth] = mix(sums + STEP)

    offset = np.cumsum([0, *map(len, nodes)])
    _, shown, state = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    keys, targets, gives = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for depth, parent, byte, skipped in edges:
        node = parent + offset[depth]
        one = shown[state[node]] == node
        keys.append(state[node[one]] * 256 + byte[one])
        targets.append(state[offset[depth + 1]:offset[depth + 2]][one])
        gives.append(skipped[one])
    keys, targets, gives = map(np.concatenate, (keys, targets, gives))
    order = np.argsort(keys)
    ends = np.concatenate([size[here] == depth for depth, here in enumerate(nodes)])
    return Transducer(state[:len(nodes[0])], nodes[0], keys[order], targets[order], gives[order], ends[shown])
