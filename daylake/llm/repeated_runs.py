"""Runs of words that repeat with a period, such as a sentence copied many times in a row.

Inside a run with period q, a stretch of at least q words occurs again exactly every q words. At
each scale (a power of two) the smallest hash in every window of word stretches is marked: inside a
run these minima lie one period apart, so two equal neighbouring minima give a period and a place
to start from. Periods too short for that are found by comparing the text with itself at each lag.
Both ways find every run; a run is then extended word by word in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import slices
from daylake.llm.words import mix, split_words, word_codes

REPEATS, LEAST_WORDS = 4, 6
# periods up to this one are found by lag scans; minima need longer ones. A power of two.
LONGEST_LAG = 16
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, in time that does not grow with ``width``."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: n - width + 1], from_left[width - 1 : n])


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the smallest of some window of ``width`` neighbouring values."""
    if len(values) < width:
        return np.empty(0, np.int64)
    least = window_least(values, width)
    edge = np.full(width - 1, np.iinfo(values.dtype).max, values.dtype)
    # the largest minimum of the windows around a place is its own value if it wins one of them
    around = ~window_least(np.concatenate([edge, ~least, edge]), width)
    return np.flatnonzero(around == values)


def _stretch(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken stretches of true values."""
    change = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    return change[::2], change[1::2]


def _extend(words: np.ndarray, low: int, high: int, at: int, lag: int) -> tuple[int, int]:
    """The longest run with period ``lag`` around ``at``, inside the text from ``low`` to ``high``."""
    end, step = at, 64
    while end < high - lag:
        stop = min(end + step, high - lag)
        differs = np.flatnonzero(words[end:stop] != words[end + lag : stop + lag])
        if len(differs):
            end += int(differs[0])
            break
        end, step = stop, step * 2
    start, step = at, 64
    while start > low:
        stop = max(start - step, low)
        differs = np.flatnonzero(words[stop:start] != words[stop + lag : start + lag])
        if len(differs):
            start = stop + int(differs[-1]) + 1
            break
        start, step = stop, step * 2
    return start, end + lag


def word_runs(words: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of all texts as rows (start, length, smallest period), ordered by start, then period.

    ``words`` has a number per word, the same only for equal words, and ``codes`` its hash. Text t has
    the words from ``starts[t]`` to ``starts[t + 1]``. A run has ``LEAST_WORDS`` words and ``REPEATS``
    periods at least, and no neighbouring word extends it.
    """
    lengths = np.diff(starts)
    text_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    found: list[np.ndarray] = []
    for lag in range(1, min(LONGEST_LAG, lengths.max(initial=0) // REPEATS) + 1):
        begins, ends = _stretch((words[:-lag] == words[lag:]) & (text_of[:-lag] == text_of[lag:]))
        long = ends + lag - begins >= max(LEAST_WORDS, REPEATS * lag)
        found.append(np.stack([begins[long], ends[long] + lag - begins[long], np.full(long.sum(), lag)], axis=1))
    scale = LONGEST_LAG * 2
    while lengths.max(initial=0) >= REPEATS * (scale // 2 + 1):
        # texts too short for this scale take no further part in it
        kept = np.flatnonzero(lengths >= REPEATS * (scale // 2 + 1))
        place = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in kept])
        hashes, width = codes[place], 1
        while width < scale:
            hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
            width *= 2
        marked = _minima(hashes, scale)
        lag = np.diff(marked)
        pair = np.flatnonzero((hashes[marked[:-1]] == hashes[marked[1:]]) & (lag > scale // 2) & (lag <= scale))
        seen_to, seen_lag = 0, 0
        for at, q in zip(place[marked[pair]].tolist(), lag[pair].tolist()):
            text = text_of[at]
            if at + q >= starts[text + 1] or (q == seen_lag and at + q < seen_to):
                continue
            start, end = _extend(words, int(starts[text]), int(starts[text + 1]), at, q)
            seen_to, seen_lag = end, q
            if end - start >= REPEATS * q:
                found.append(np.array([[start, end - start, q]]))
        scale *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # multiples of a run's period give the same stretch again
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its periodic runs of words and the text without their repetitions.

    ``runs`` lists (start, length, period) in words, counted from 0, by start and then period: stretches
    in which every word equals the one a period before it, of 4 periods and 6 words at least, that no
    neighbouring word extends. ``collapsed`` has the words outside of runs and each run's first period,
    joined by one space. A null or empty text has no runs and an empty ``collapsed``. Every row comes
    back, repeated ones and those with null ids too; own columns with these two names are replaced.
    """
    kept = docs.drop("runs", "collapsed")
    schema = kept.withColumns({"runs": F.lit(None).cast(RUN_TYPE), "collapsed": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words, starts = split_words(batch[text_col], lower=False)
            runs = word_runs(words.dictionary_encode().indices.to_numpy(), word_codes(words), starts)
            text = np.searchsorted(starts, runs[:, 0], "right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(stays)])[starts]
            left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(stays)))
            columns = [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans, pc.binary_join(left, " ")], names=schema.names)

    return kept.mapInArrow(run, schema)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_runs``, the most repeated run, and digests to compare results by.

    The most repeated run has the greatest length for its period; of equal ones the first, then the one
    with the shorter period. Its ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length by period) are null without runs. ``runs_sha256`` covers a line ``start,length,period`` per
    run, ``collapsed_sha256`` the text without repetitions.
    """
    found = with_runs(docs.select(F.col(id_col), F.col(text_col)), text_col)
    more = lambda best, r: best["period"].isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        id_col,
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
