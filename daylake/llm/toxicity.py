"""Toxicity of documents: a factorization machine over hashed terms.

A linear model adds up single terms. The factorization machine also learns a weight for every
pair of terms, such as an insult next to the name of a group, through a short vector per term.
Terms are the words of a text and their first four and five letters, which stand for a stem in
languages that inflect or compound. All are hashed into a table of 2**18 places. Which places count
depends only on how often they occur, since a word may say nothing alone and much beside another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import slices, small_batches
from daylake.llm.words import mix, split_words, word_codes

STEMS = (4, 5)
TABLE_BITS = 18
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass
class FactorizationMachine:
    """A score for a set of places in the table; each has a linear weight, then its factors.

    Places that are not ``known`` count for nothing. A text's places weigh as much together in a
    long text as in a short one.
    """

    known: np.ndarray
    bias: float
    weights: np.ndarray

    def scores(self, hits: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Probability per row, from the places (``hits``) that each ``row`` has."""
        return _chance(self._sums(hits, row, rows)[0])

    def _sums(self, hits, row, rows):
        use = self.known[hits]
        hits, row = hits[use], row[use]
        scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=rows), 1))
        at = self.weights[hits]
        total = np.stack([np.bincount(row, w, rows) for w in at.T], 1) * scale[:, None]
        squares = np.bincount(row, (at[:, 1:] ** 2).sum(1), rows) * scale**2
        logit = self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2
        return logit, total, scale, hits, row, at

    def fit(self, hits: np.ndarray, starts: np.ndarray, toxic: np.ndarray, rarity: np.ndarray, steps: int = 200, batch: int = 512, rate: float = 0.05, decay: float = 1e-4):
        """Minimise the log loss with Adam; every fifth row only sets the scale of the scores.

        ``starts`` says where the places of each row begin in ``hits``, ``rarity`` what a place
        weighs before anything is learnt.
        """
        draw = np.random.default_rng(3)
        tuned = np.arange(len(toxic)) % 5 == 4
        learnt, order = np.flatnonzero(~tuned), np.empty(0, np.int64)
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        plain = self.weights
        for step in range(1, steps + 1):
            while len(order) < min(batch, len(learnt)):
                order = np.concatenate([order, draw.permutation(learnt)])
            rows, order = order[:batch], order[batch:]
            self.weights = plain * rarity[:, None]
            logit, total, scale, at, row, held = self._sums(*_chosen(hits, starts, rows), len(rows))
            wrong = (_chance(logit) - toxic[rows]) / len(rows)
            pull = (wrong * scale)[row] * rarity[at]
            slopes = [pull, *(pull * (total[row, i] - held[:, i] * scale[row]) for i in range(1, held.shape[1]))]
            slope = np.stack([np.bincount(at, x, len(plain)) for x in slopes], 1).astype(np.float32) + np.float32(decay) * plain
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            plain = plain - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-4)
            self.bias -= 0.1 * rate * float(wrong.sum())
        self.weights = plain * rarity[:, None]
        self._rescale(np.flatnonzero(tuned), hits, starts, toxic)
        return self

    def _rescale(self, rows, hits, starts, toxic):
        """Platt's scaling: a factor and an offset that make scores of unseen rows probabilities."""
        bad = toxic[rows].sum()
        if not 0 < bad < len(rows):
            return
        logit = np.concatenate([self._sums(*_chosen(hits, starts, part), len(part))[0] for part in np.array_split(rows, len(rows) // 512 + 1)])
        goal = np.where(toxic[rows] > 0, (bad + 1) / (bad + 2), 1 / (len(rows) - bad + 2))
        x, line = np.stack([logit, np.ones(len(rows))], 1), np.array([1.0, 0.0])
        loss = lambda line: np.logaddexp(0, x @ line).sum() - goal @ (x @ line)
        for _ in range(50):
            chance = _chance(x @ line)
            move = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (chance - goal))
            while np.abs(move).max() > 1e-9 and loss(line - move) > loss(line):
                move = move / 2
            line = line - move
        if line[0] > 0:
            self.bias = float(line[0] * self.bias + line[1])
            self.weights = self.weights * np.array([line[0], *[np.sqrt(line[0])] * (self.weights.shape[1] - 1)], np.float32)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _chosen(hits: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of some rows, and which of these rows each belongs to."""
    sizes = starts[rows + 1] - starts[rows]
    row = np.repeat(np.arange(len(rows)), sizes)
    return hits[np.arange(len(row)) + (starts[rows] - np.cumsum(sizes) + sizes)[row]], row


def _hits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which places of the table each text has: places and texts in order of texts, each pair once."""
    words, starts = split_words(texts, lower=False)
    coded = words.dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary.cast(pa.string())), PUNCTUATION)
    columns = [word_codes(bare), *(mix(word_codes(pc.utf8_slice_codeunits(bare, 0, n)) + np.uint64(n)) for n in STEMS)]
    places = (np.stack(columns, 1) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    size = max(1, len(bare))
    seen = np.unique(np.repeat(np.arange(len(texts)), np.diff(starts)) * size + coded.indices.to_numpy())
    pairs = np.unique(((seen // size) << TABLE_BITS)[:, None] + places[seen % size])
    return pairs & (2**TABLE_BITS - 1), pairs >> TABLE_BITS


def _listed_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hits, text = _hits(batch["text"])
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hits, pa.int32()))
        yield pa.record_batch({"key": batch["key"], "toxic": batch["toxic"], "hits": listed})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    factors: int = 4,
) -> FactorizationMachine:
    """Learn from documents that ``labels`` (id, 0 or 1) marks; null labels and ids are ignored.

    At most ``sample_rows`` labelled ids are used, those with the smallest hashes; an id labelled
    twice counts as toxic if one label says so. Places of the table count if at least 5 of these
    documents and one in 200 have them, whatever their labels. Without documents of both kinds the
    model scores every text alike.
    """
    spark = docs.sparkSession
    marked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    chosen = marked.agg(F.max(label_col).cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    # bounded by sample_rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    held = texts.select(F.xxhash64("id", "text").alias("key"), "toxic", "text").mapInArrow(_listed_hits, "key long, toxic int, hits array<int>").toArrow()
    # the same order in every run, so that the same model is learnt
    held = held.sort_by("key").combine_chunks()
    toxic = held["toxic"].to_numpy().astype(float)
    bad, good = int(toxic.sum()), int((1 - toxic).sum())
    size = 2**TABLE_BITS
    prior = np.log((bad + 0.5) / (good + 0.5)) if bad + good else -3.0
    model = FactorizationMachine(np.zeros(size, bool), float(prior), np.zeros((size, factors + 1), np.float32))
    if not (bad and good):
        return model
    hits = pc.list_flatten(held["hits"]).to_numpy()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(held["hits"]).to_numpy())])
    often = np.bincount(hits, minlength=size)
    model.known = often >= max(5, len(toxic) / 200)
    model.weights[:, 1:] = np.random.default_rng(3).normal(0, 0.05, (size, factors))
    return model.fit(hits, starts, toxic, np.log(1 + len(toxic) / np.maximum(often, 1)).astype(np.float32))


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 as last column; an own column of that name is replaced.

    A null or empty text has the score of a text without any known term.
    """
    small_batches(docs.sparkSession)
    kept = docs.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            hits, text = _hits(batch[text_col])
            scores = model.scores(hits, text, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, score_col])

    return kept.mapInArrow(run, schema)


def _held_out(id_col: str):
    """A third of all ids, by checksum, never used to learn."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document of ``<folder>/documents.parquet``, learnt from two thirds of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out("doc_id"))
    scored = with_toxicity(docs, fit_toxicity(docs, labels), score_col="score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
