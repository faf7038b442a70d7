"""Passages that stand in more than one place of a corpus, found by seed and extend.

Every passage of ``width`` words has an anchor: the smallest hash of its short word runs. Equal
passages have equal anchors wherever they stand, so documents are joined on anchors alone, about one
for every dozen words. From an anchor that two places share, the match is extended to both sides as
far as passages keep that anchor. If that whole extent occurs again, all its passages do; where extents
differ, as at the end of a copy, each passage in them is compared. Overlapping repeats then form
maximal ones. Equal extents are compared once, so a passage with very many copies costs little more
than one with two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.repeated_runs import window_least
from daylake.llm.units import slices
from daylake.llm.words import mix, split_words, word_codes
from daylake.session import stage

SEED_WORDS = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(ODD), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, from the one that is 1."""
    return np.cumprod(np.where(np.arange(n) > 0, base, np.uint64(1)), dtype=np.uint64)


class Passages:
    """All passages of ``width`` words in a batch of texts, and the extents of their anchors."""

    def __init__(self, texts: pa.Array, width: int):
        self.words, self.starts = split_words(texts, lower=False)
        codes = word_codes(self.words)
        n = max(len(codes) - width + 1, 0)
        text_of = np.repeat(np.arange(len(texts)), np.diff(self.starts))
        self.text_of = text_of[:n]
        inside = self.text_of == text_of[len(codes) - n :]
        seeds, have = codes, 1
        while have < SEED_WORDS and n:
            seeds, have = mix(seeds[:-have] * ODD + seeds[have:]), have * 2
        least = window_least(seeds, width - SEED_WORDS + 1) if n else seeds[:0]
        # sums of the words so far, each times a power by its place, give the hash of any stretch
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(ODD, len(codes)), out=self.sums[1:])
        self.back = _powers(BACK, len(codes))
        new = inside.copy()
        # the anchor changes with a smaller hash, or when the next passage no longer has the anchor's first word
        new[1:] &= (least[1:] != least[:-1]) | (seeds[: n - 1] == least[:-1]) | ~inside[:-1] | (self.text_of[1:] != self.text_of[:-1])
        # passages from first[i] to last[i] share an anchor
        self.first = np.flatnonzero(new)
        self.last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)[:n])
        self.anchor = least[self.first]
        self.extent = self.stretch(self.first, self.last + width)
        self.text = self.text_of[self.first]

    def stretch(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from ``begin`` to ``end``, wherever they stand."""
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64))

    def passages(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The extent and the place of every passage in the chosen extents."""
        sizes = (self.last - self.first + 1)[chosen]
        extent = np.repeat(np.flatnonzero(chosen), sizes)
        return extent, self.first[extent] + np.arange(len(extent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _listed(lists: pa.Array, texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the list of their text."""
    lists = lists.fill_null([])
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return np.isin(mix(hashes + texts.astype(np.uint64) * ODD), mix(held + owner.astype(np.uint64) * ODD))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _counted(refs: pa.Array, texts: np.ndarray, anchors: np.ndarray, name: str, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for all equal hashes of a text, with their number, so that "ha ha ha ..." is not a row per word."""
    _, first, n = np.unique(mix(hashes + texts.astype(np.uint64) * ODD), return_index=True, return_counts=True)
    columns = {"ref": refs.take(pa.array(texts[first])), "anchor": _signed(anchors[first]), name: _signed(hashes[first])}
    return pa.record_batch({**columns, "n": pa.array(n, pa.int64())})


def _anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Passages(batch["text"], width)
            yield _counted(batch["ref"], found.text, found.anchor, "extent", found.extent)

    return run


def _opened(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Passages(batch["text"], width)
            extent, at = found.passages(_listed(batch["open"], found.text, found.extent))
            yield _counted(batch["ref"], found.text[extent], found.anchor[extent], "passage", found.stretch(at, at + width))

    return run


def _cut(width: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Passages(batch["text"], width)
            whole = _listed(batch["whole"], found.text, found.extent)
            extent, at = found.passages(~whole)
            at = at[_listed(batch["passages"], found.text[extent], found.stretch(at, at + width))]
            change = np.zeros(len(found.words) + 1, np.int64)
            change[at] += 1
            np.add.at(change, at + width, -1)
            np.add.at(change, found.first[whole], 1)
            np.add.at(change, found.last[whole] + width, -1)
            stays = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(stays)])[found.starts]
            kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), found.words.filter(pa.array(stays)))
            n, left = np.diff(found.starts), np.diff(before)
            made = {"text": pc.binary_join(kept, " "), "n_words": pa.array(n), "n_removed": pa.array(n - left)}
            yield pa.RecordBatch.from_arrays([batch["doc"], *made.values()], names=["doc", *made])

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """``docs`` without the passages of ``width`` words or more that stand in more than one place.

    A word goes if it lies in ``width`` consecutive words of one text that also start anywhere else, in the
    same text or another; all copies go, the first one too. The kept words are joined by one space. Words
    are compared as they are, letter case included. ``n_words`` and ``n_removed`` (long) count each text's
    words before and those removed; own columns with these names are replaced. A null text has no words and
    becomes empty. Every row comes back; repeated rows, also with null ids, are copies of each other.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    # rows with one reference by chance do no harm: what is listed for them is compared by content
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("ref")
    )
    found = texts.select("ref", "text").mapInArrow(_anchors(width), "ref long, anchor long, extent long, n long")
    found = stage(spark, found, "passage_anchors")
    shared = found.groupBy("anchor").agg(F.sum("n").alias("n"), (F.min("extent") != F.max("extent")).alias("differ")).where("n > 1")
    met = stage(spark, found.join(shared.drop("n").hint("merge"), "anchor"), "passage_anchors")
    extents = met.groupBy("anchor", "extent").agg(F.sum("n").alias("n"), F.min("ref").alias("opener"))
    marks = met.drop("n").join(extents, ["anchor", "extent"]).where("n > 1 or differ").groupBy("ref").agg(
        F.collect_set(F.when(F.col("n") > 1, F.col("extent"))).alias("whole"),
        F.collect_set(F.when(F.col("differ") & (F.col("ref") == F.col("opener")), F.col("extent"))).alias("open"),
    )
    marks = stage(spark, marks, "passage_marks")
    # both joins below take the texts from one shuffle
    opened = texts.join(marks.where(F.size("open") > 0).select("ref", "open").hint("merge"), "ref")
    opened = opened.mapInArrow(_opened(width), "ref long, anchor long, passage long, n long")
    again = opened.groupBy("anchor", "passage").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    passages = opened.join(again, ["anchor", "passage"]).groupBy("ref").agg(F.collect_set("passage").alias("passages"))
    marked = texts.join(marks.select("ref", "whole").join(passages, "ref", "left").hint("merge"), "ref", "left")
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, text string, n_words long, n_removed long"
    cut = marked.mapInArrow(_cut(width, others), schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c in others or c == text_col]
    return cut.select(*columns, "n_words", "n_removed")


def document_repeats(spark, folder: str) -> DataFrame:
    """For every document of ``<folder>/documents.parquet``: how many words stand in repeated passages, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
