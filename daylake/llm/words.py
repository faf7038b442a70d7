"""Words of texts as flat NumPy arrays: the shared first step of the text operators.

A word is a run of characters other than space and the control characters tab to carriage
return. Everything here works on a whole Arrow batch at once, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# odd 64-bit multipliers, one for each place of a word in its shingle
PLACES = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal values stay equal, close values end far apart."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words start (one more entry than texts).

    A null text has no words. ``lower`` turns A to Z into a to z and leaves other letters.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    return flat.filter(pa.array(filled)), before[ends - ends[0]]


def word_codes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every task; each distinct word is hashed once."""
    if not len(words):
        return np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()]


def shingles(codes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and where each text's runs start.

    A text with words, but fewer than ``width``, has one run: all its words.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    out_starts = np.concatenate([[0], np.cumsum(counts)])
    text_of = np.repeat(np.arange(len(lengths)), counts)
    first = starts[:-1][text_of] + np.arange(len(text_of)) - out_starts[:-1][text_of]
    last = starts[1:][text_of]
    hashes = np.zeros(len(first), np.uint64)
    for place in range(width):
        at = first + place
        inside = at < last
        hashes += np.where(inside, codes[np.minimum(at, max(len(codes) - 1, 0))], np.uint64(0)) * PLACES[place]
    return mix(hashes), out_starts


def distinct_within(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each text."""
    return [np.unique(values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
