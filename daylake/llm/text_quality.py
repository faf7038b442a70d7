"""Text quality: counts behind simple rules, and likeness to trusted texts.

Words and word pairs are hashed into buckets. Two multinomials over the buckets, one from trusted
texts and one from all texts, give each word a log-likelihood ratio; a text's mean ratio says
which of the two it resembles, whatever its length, and is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import slices
from daylake.llm.words import PLACES, mix, split_words, word_codes

BUCKET_BITS = 16


def _grams(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours in a text, and their texts."""
    together = text[:-1] == text[1:]
    pairs = mix(codes[:-1] * PLACES[0] + codes[1:] * PLACES[1])[together]
    buckets = np.concatenate([mix(codes), pairs]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([text, text[:-1][together]])


def _coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    words, starts = split_words(texts, lower=False)
    return words, starts, word_codes(words), np.repeat(np.arange(len(texts)), np.diff(starts))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int64)
    for batch in slices(batches, "text"):
        _, _, codes, text = _coded(batch["text"])
        buckets, text = _grams(codes, text)
        counts[0] += np.bincount(buckets, minlength=counts.shape[1])
        trusted = batch["trusted"].to_numpy(zero_copy_only=False)[text]
        counts[1] += np.bincount(buckets[trusted], minlength=counts.shape[1])
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["bucket", "raw", "trusted"])


def trusted_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of every bucket, trusted against all texts.

    ``trusted`` lists ids of trusted documents. Both counts cover every document they stand for.
    Without trusted texts all ratios are 0.
    """
    # a merge join at every size: the ids grow with the documents, so no task may need them all
    ids = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(ids.withColumn("trusted", F.lit(True)).hint("merge"), "id", "left")
    counted = marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInArrow(
        _gram_counts, "bucket long, raw long, trusted long"
    )
    # one row for each of the 65,536 buckets at most
    found = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    counts = np.zeros((2, 2**BUCKET_BITS))
    counts[:, found.bucket] = found.raw, found.trusted
    if not counts[1].any():
        return np.zeros(2**BUCKET_BITS)
    # a bucket is expected in trusted texts as often as in all texts until they show otherwise
    prior = (counts[0] + 1) / (counts[0] + 1).sum()
    return np.log((counts[1] + 10 * prior * 2**BUCKET_BITS) / (counts[1].sum() + 10 * 2**BUCKET_BITS) / prior)


def _repeated_words(codes: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """Per text, words that lie in a run of three words which the text has twice or more."""
    if len(codes) < 3:
        return np.zeros(rows, np.int64)
    inside = np.flatnonzero(text[:-2] == text[2:])
    runs = mix(codes[inside] * PLACES[0] + codes[inside + 1] * PLACES[1] + codes[inside + 2] * PLACES[2])
    _, place, counts = np.unique(runs + text[inside].astype(np.uint64) * PLACES[3], return_inverse=True, return_counts=True)
    first = inside[counts[place] > 1]
    covered = np.zeros(len(codes), bool)
    for n in range(3):
        covered[first + n] = True
    return np.bincount(text[covered], minlength=rows)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    filled = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    same = lines.dictionary_encode().indices.to_numpy().astype(np.int64)[filled]
    text = text[filled]
    distinct = np.unique(text * (len(lines) + 1) + same) // (len(lines) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def with_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", threshold: float = -0.06) -> DataFrame:
    """``docs`` with word and repetition counts, ``likeness``, ``base_failed`` and ``kept`` as last columns.

    ``base_failed`` marks texts with fewer than 50 words or more than half of their words in
    repeated runs of three. ``likeness`` is the mean log-likelihood ratio of the text's words and
    word pairs (0 without words); other texts are kept from ``threshold`` on. A null text has no
    words. Own columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness"]
    kept = docs.drop(*names, "base_failed", "kept")
    schema = kept.select("*", *[F.lit(0).cast("long").alias(c) for c in names[:5]], F.lit(0.0).alias("likeness")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, rows = pc.fill_null(batch[text_col], ""), batch.num_rows
            words, starts, codes, text = _coded(texts)
            letters = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy().astype(np.int64))])[starts]
            buckets, owner = _grams(codes, text)
            likeness = np.bincount(owner, weights[buckets], rows) / np.maximum(np.bincount(owner, minlength=rows), 1)
            columns = [
                np.diff(starts),
                np.diff(letters),
                pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(),
                _repeated_lines(texts),
                _repeated_words(codes, text, rows),
            ]
            made = [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(likeness, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *names])

    counted = kept.mapInArrow(run, schema)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document of ``<folder>/documents.parquet``; documents labelled good are the trusted ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return with_quality(docs, trusted_weights(docs, trusted)).drop("text")
