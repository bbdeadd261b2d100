"""Splitting of texts for byte-level BPE vocabularies, on whole arrays of characters.

Gives the pieces that the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
finds one after another, with special tokens taken out of the text first.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np

from tidemark.llm.words import RangeHash, Texts, Words

SIGN, LETTER, NUMBER, BLANK = range(4)
BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = BLANK
    return table


def split_pretokens(texts: Texts, special: tuple[str, ...] = ()) -> tuple[np.ndarray, Words, np.ndarray]:
    """The pieces of all texts: their bytes, places and hashes."""
    raw = texts.data.tobytes()
    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    place = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    n = len(chars)
    kind = np.append(kinds()[chars], BLANK)
    alone = np.zeros((0, 2), np.int64)
    if special:
        found = re.finditer(b"|".join(re.escape(s.encode()) for s in special), raw)
        alone = np.searchsorted(place, np.array([m.span() for m in found], np.int64).reshape(-1, 2))
    cut = np.zeros(n + 1, bool)
    cut[np.searchsorted(place, texts.bounds)] = True
    cut[alone.ravel()] = True

    blank, space = kind == BLANK, np.append(chars == 0x20, False)
    begins = cut.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # A space joins the word after it; the last blank before a word stands apart from those before it.
    joined = np.zeros(n + 1, bool)
    joined[1:] = space[:-1] & ~blank[1:] & ~cut[1:]
    begins &= ~joined
    begins[:-1] |= blank[:-1] & ~blank[1:] & ~cut[1:]

    # Contractions: an apostrophe that begins a piece, and the letters after it.
    at = np.flatnonzero(begins[:-1] & (chars == ord("'")))
    at = at[(kind[at + 1] == LETTER) & ~cut[at + 1]]
    padded = np.append(chars, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    pair = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    pair &= ~cut[np.minimum(at + 2, n)]
    single = np.isin(one, [ord(c) for c in "stmd"])
    begins[at[single | pair] + 1] = False
    begins[at[single] + 2] = True
    begins[at[pair] + 3] = True

    for a, b in alone:
        begins[a + 1:b] = False
    start = place[np.flatnonzero(begins[:-1])]
    end = np.append(start[1:], len(texts.data))[:len(start)]
    first = np.searchsorted(start, texts.bounds)
    words = Words(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)
    return texts.data, words, RangeHash(texts.data)(start, end)
