"""Token counts of documents by lookup: a shared table of frequent words, then a cache per worker.

No word is ever shuffled to be encoded. Each task lists its most frequent words; the most frequent
of all are encoded once and sent to every task with their token counts. A worker encodes the other
words itself and remembers them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import NOT_SINGLE_SPACED, RUN_OF_SPACES, json_tokenizer, looked_up, slices, units, worker_cache

SHARED_WORDS, LISTED_WORDS = 50_000, 5_000


def _counter(path: str) -> tuple[Callable[[list[str]], list[int]], str, bool]:
    """Token counts of units for a tokenizer file, which texts stay whole, and whether units keep their space."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        held = worker_cache("pieces")
        if path not in held:
            held[path] = SentencePieceProcessor(model_file=path)
        model = held[path]
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], NOT_SINGLE_SPACED, False
    tokenizer = json_tokenizer(path)
    return (
        lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        RUN_OF_SPACES,
        True,
    )


def _frequent(whole: str, keep_space: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            distinct, codes, _ = units(batch["text"], whole, keep_space)
            counts = np.bincount(codes, minlength=len(distinct))
            top = np.argsort(-counts, kind="stable")[:LISTED_WORDS]
            top = [i for i in top.tolist() if counts[i] > 1 and len(distinct[i]) <= 48]
            yield pa.record_batch({"word": pa.array([distinct[i] for i in top], pa.string()), "n": pa.array(counts[top], pa.int64())})

    return run


def with_token_count(docs: DataFrame, tokenizer: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens (long) as last column; an own column of that name is replaced.

    ``tokenizer`` is a file of the ``tokenizers`` library (.json) or of ``sentencepiece`` (.model)
    that every executor finds. Counts are the library's for the whole text, without added special
    tokens, truncation or padding; a null or empty text has none.
    """
    spark = docs.sparkSession
    _, whole, keep_space = _counter(tokenizer)
    listed = docs.select(F.col(text_col).alias("text")).mapInArrow(_frequent(whole, keep_space), "word string, n long")
    top = listed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(SHARED_WORDS)
    words = [r.word for r in top.select("word").collect()]
    shared = spark.sparkContext.broadcast(dict(zip(words, _counter(tokenizer)[0](words))))
    kept = docs.drop(count_col)
    schema = kept.withColumn(count_col, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, cache, frequent = _counter(tokenizer)[0], worker_cache(f"count {tokenizer}"), shared.value
        for batch in slices(batches, text_col):
            distinct, codes, starts = units(batch[text_col], whole, keep_space)
            sizes = [frequent.get(w, -1) for w in distinct]
            missed = [i for i, n in enumerate(sizes) if n < 0]
            for i, n in zip(missed, looked_up([distinct[i] for i in missed], count, cache)):
                sizes[i] = n
            before = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64)[codes])])
            totals = pa.array(np.diff(before[starts]), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, totals], names=[*batch.schema.names, count_col])

    return kept.mapInArrow(run, schema)


def document_token_counts(spark, folder: str) -> DataFrame:
    """Bytes and tokens of every document of ``<folder>/documents.parquet``, and whether it exceeds 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = with_token_count(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
