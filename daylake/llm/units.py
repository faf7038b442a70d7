"""Texts cut at single spaces into units that a tokenizer treats independently.

A tokenizer gives the same tokens for a text as for its units one after the other, and most units
repeat, so each distinct unit is encoded once and the result is gathered with NumPy.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# spaces inside a run of white space, which tokenizers take as one piece: such texts stay whole
RUN_OF_SPACES = WHITE + " (" + WHITE + "|$)"
# pieces with leading spaces need every space alone, and no literal piece mark
NOT_SINGLE_SPACED = "^ |" + WHITE + " | " + WHITE + "| $|▁"
SLICE_BYTES = 2_000_000
# rows sent to a Python worker at once
ROWS_AT_ONCE = 1000
CACHED_UNITS, CACHED_LENGTH = 600_000, 48


def worker_cache(name: str) -> dict:
    """A dict that lives as long as this Python worker, so later tasks find what earlier ones encoded."""
    store = sys.modules.setdefault("_daylake_worker_cache", types.ModuleType("_daylake_worker_cache"))
    return store.__dict__.setdefault(name, {})


def small_batches(spark) -> None:
    """Send texts to Python workers in small batches; several long ones at once would fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, or one row with a longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # the worker lives on; what this task no longer needs goes back to the system
    pa.default_memory_pool().release_unused()


def units(texts: pa.Array, whole: str, keep_space: bool = True) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct units, which of them stands at every place, and where each text's places start.

    Texts that match ``whole`` are one unit each. With ``keep_space`` a unit keeps the space before it.
    """
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, whole)
    lists = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    is_first = np.zeros(len(words), bool)
    is_first[starts[:-1]] = True
    rest = words.filter(pa.array(~is_first)).dictionary_encode()
    first = pc.if_else(uneven, texts, words.take(pa.array(starts[:-1]))).dictionary_encode()
    later = rest.dictionary.to_pylist()
    codes = np.empty(len(words), np.int64)
    codes[~is_first] = rest.indices.to_numpy()
    codes[is_first] = first.indices.to_numpy() + len(later)
    return [" " + w for w in later] * keep_space + later * (not keep_space) + first.dictionary.to_pylist(), codes, starts


def looked_up(distinct: list[str], encode: Callable[[list[str]], list], cache: dict) -> list:
    """``encode`` of every unit, from the cache where it has it."""
    found = [cache.get(w) for w in distinct]
    missing = [i for i, x in enumerate(found) if x is None]
    for at in range(0, len(missing), 10_000):
        part = missing[at : at + 10_000]
        for i, x in zip(part, encode([distinct[i] for i in part])):
            found[i] = x
            if len(cache) < CACHED_UNITS and len(distinct[i]) <= CACHED_LENGTH:
                cache[distinct[i]] = x
    return found


def gathered(found: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in order, and where each text's ids start; ``found`` holds each unit's ids as uint32 bytes."""
    flat = np.frombuffer(b"".join(found), np.uint32)
    sizes = np.array([len(x) for x in found], np.int64) // 4
    begins = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    before = np.concatenate([[0], np.cumsum(counts)])
    return flat[np.repeat(begins[codes] - before[:-1], counts) + np.arange(before[-1])], before[starts]


def json_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` file, loaded once per worker and without threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    held = worker_cache("tokenizers")
    if path not in held:
        held[path] = Tokenizer.from_file(path)
        held[path].no_truncation()
        held[path].no_padding()
    return held[path]


def json_ids(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encodes units to uint32 bytes, without added special tokens."""
    tokenizer = json_tokenizer(path)
    return lambda texts: [
        np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
