"""Segmentation of texts into the pieces of a SentencePiece model, and back.

Ordinary texts go through the library in one go. Giant texts are cut into chunks at fixed places,
which pieces may cross. The piece that stands over a border, or ends there, is the state at that
border; each chunk yields a matrix with the best score from every state at its start to every state
at its end. Matrices combine by (max, +), which is associative, so all prefixes come from a
parallel scan; with its two states known, each chunk is segmented on its own.

In a model with log-probabilities (unigram), a segmentation scores the sum of its pieces. In a
merging model (BPE), it scores 0 if the merges of every two neighbours end in just these two
pieces, and minus infinity otherwise. A merge across a border of the text would also happen
between the two neighbours alone, so exactly the library's own segmentation scores 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import slices, small_batches, worker_cache
from daylake.session import stage

MARK = "▁"
# stands for a literal mark while a text is segmented; no UTF-8 text has this code point
LITERAL_MARK = "\udc00"
CHUNK = 16_384
# pairs of pieces whose merging a worker remembers
CACHED_PAIRS = 100_000


class Pieces:
    """The pieces of a model file with their scores, for encoding and decoding.

    A character that no piece covers is encoded as its UTF-8 bytes, and so is a literal piece
    mark, which keeps decoding exact.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        kind = model.trainer_spec.model_type
        if kind not in (model.trainer_spec.UNIGRAM, model.trainer_spec.BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        self.merging = kind == model.trainer_spec.BPE
        # the space in front is part of the text here, so that a chunk may begin without one
        model.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        texts = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError(f"{path} has pieces that go on past a space")
        self.reach = max(map(len, self.ids))
        byte_id = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.mark_ids = [byte_id[b] for b in MARK.encode()]
        # score by id; of a character's bytes, the first one has the score of a missing character
        self.scores, self.missing = np.zeros(len(texts)), 0.0
        if not self.merging:
            self.missing = min(model.pieces[i].score for i in self.ids.values()) - 10
            self.scores[list(self.ids.values())] = [model.pieces[i].score for i in self.ids.values()]
            self.scores[[i for b, i in enumerate(byte_id) if not 0x80 <= b < 0xC0]] = self.missing
        as_bytes = {i: bytes([b]) for b, i in enumerate(byte_id)}
        self.as_text = [as_bytes.get(i, p.replace(MARK, " ").encode()) for i, p in enumerate(texts)]
        self.fits = lru_cache(CACHED_PAIRS)(self._fits)

    def steps(self, text: str, at: int) -> Iterator[tuple[int, float]]:
        """(length, score) of every piece that begins at a place."""
        for n in range(1, min(self.reach, len(text) - at) + 1):
            found = self.ids.get(text[at : at + n])
            if found is not None:
                yield n, self.scores[found]
            elif n == 1:
                yield 1, self.missing

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, which is empty where no merge can cross."""
        if not self.merging:
            return True
        alone = [[self.ids[p]] if p in self.ids else self.segment([p])[0] for p in (left, right)]
        return self.segment([left + right])[0] == alone[0] + alone[1]

    def segment(self, texts: list[str]) -> list[list[int]]:
        """Ids of marked texts; nothing joins a literal mark, so the parts around it stand alone."""
        parts = [text.replace(MARK, " ").split(LITERAL_MARK) for text in texts]
        found = iter(self.library.encode([p for each in parts for p in each], num_threads=1))
        out = []
        for each in parts:
            ids = next(found)
            for _ in each[1:]:
                ids = ids + self.mark_ids + next(found)
            out.append(ids)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        return b"".join([self.as_text[i] for i in ids.tolist()]).decode()[1:]


def marked(text: str) -> str:
    """``text`` as pieces see it, with marks for spaces; a literal mark steps aside."""
    return text.replace(MARK, LITERAL_MARK).replace(" ", MARK)


def border_pieces(pieces: Pieces, text: str, border: int) -> list[tuple[int, int]]:
    """(begin, end) of every piece that stands over a border or ends there: the border's states.

    Place 0 is the start of a whole text, with nothing before it.
    """
    if not border:
        return [(0, 0)]
    begins = range(max(0, border - pieces.reach), border)
    return [(at, at + n) for at in begins for n, _ in pieces.steps(text, at) if at + n >= border]


def _last_word(text: str, start: int, end: int) -> int:
    """The last place from ``start``, itself one, up to ``end`` where a word's space follows a character."""
    at = text.rfind(MARK, start, end)
    while at > start and text[at - 1] == MARK:
        at -= 1
    return max(at, start)


def transfer(pieces: Pieces, text: str, start: int, size: int) -> tuple[np.ndarray, list[int]]:
    """Best scores from every state at the start of a chunk to every state at its end.

    The chunk is ``size`` characters of ``text`` from ``start``; around it, ``text`` has what pieces
    can reach. Also returns how many characters past its end each end state covers.
    """
    end = start + size
    before, after = border_pieces(pieces, text, start), border_pieces(pieces, text, end)
    # by end and begin of the last piece, the best scores from every start state
    best: list[dict[int, np.ndarray]] = [{} for _ in range(len(text) + 1)]
    for state, (a, b) in enumerate(before):
        best[b][a] = np.where(np.arange(len(before)) == state, 0.0, -np.inf)
    at = start
    while at < end:
        if best[at] and text[at] == MARK and (at == 0 or text[at - 1] != MARK):
            # no piece crosses here: words up to the last such place add the same to every entry
            scores, last = np.maximum.reduce(list(best[at].values())), _last_word(text, at, end)
            if last > at and not pieces.merging:
                scores = scores + pieces.scores[pieces.segment([text[at:last]])[0]].sum()
            at = last
            best[at] = {at: scores}
        for begin, scores in best[at].items():
            for n, score in pieces.steps(text, at):
                if pieces.fits(text[begin:at], text[at : at + n]):
                    known = best[at + n].get(at)
                    best[at + n][at] = scores + score if known is None else np.maximum(known, scores + score)
        at += 1
    never = np.full(len(before), -np.inf)
    return np.stack([best[b].get(a, never) for a, b in after], 1), [b - end for _, b in after]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(max, +) product of stacks of matrices."""
    out = a[..., :, 0, None] + b[..., 0, None, :]
    for k in range(1, a.shape[-1]):
        np.maximum(out, a[..., :, k, None] + b[..., k, None, :], out=out)
    return out


def border_states(matrices: list[np.ndarray]) -> np.ndarray:
    """The states of the best path at all borders of a text, its start and end included."""
    widest = max(max(m.shape) for m in matrices)
    padded = np.full((len(matrices), widest, widest), -np.inf)
    for k, m in enumerate(matrices):
        padded[k, : m.shape[0], : m.shape[1]] = m
    prefix, step = padded.copy(), 1
    while step < len(prefix):
        prefix[step:] = combine(prefix[:-step], prefix[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    states[-1] = np.argmax(prefix[-1, 0])
    for k in range(len(matrices) - 1, 0, -1):
        states[k] = np.argmax(prefix[k - 1, 0] + padded[k, :, states[k + 1]])
    return states


def _loaded(path: str) -> Pieces:
    held = worker_cache("segmenters")
    if path not in held:
        held[path] = Pieces(path)
    return held[path]


def _list_of(found: list[list[int]]) -> pa.Array:
    return pa.array(found, pa.list_(pa.int32()))


def _giant_ids(giants: DataFrame, model: str, chunk: int) -> DataFrame:
    """(row, ids) of (row, text) with texts longer than ``chunk``, one task per some chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _loaded(model).reach
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                # the space in front belongs to the text, so places count from it
                text = " " + text
                begins = np.arange(0, len(text), chunk)
                yield pa.record_batch(
                    {
                        "row": pa.array([row] * len(begins), pa.int64()),
                        "k": pa.array(np.arange(len(begins)), pa.int64()),
                        "text": pa.array([text[max(b - reach, 0) : b + chunk + reach] for b in begins], pa.string()),
                        "start": pa.array(np.minimum(begins, reach), pa.int32()),
                        "size": pa.array(np.minimum(chunk, len(text) - begins), pa.int32()),
                    }
                )

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = (batch[c].to_pylist() for c in ("text", "start", "size"))
            made = [transfer(_loaded(model), marked(text), start, size) for text, start, size in zip(*columns)]
            held = {"matrix": pa.array([m.tobytes() for m, _ in made], pa.binary()), "past": _list_of([p for _, p in made])}
            yield pa.record_batch({"row": batch["row"], "k": batch["k"], **held})

    def borders(group: pa.Table) -> pa.Table:
        group = group.sort_by("k")
        past = group["past"].to_pylist()
        states = border_states([np.frombuffer(m).reshape(-1, len(p)) for m, p in zip(group["matrix"].to_pylist(), past)])
        ends = [p[state] for p, state in zip(past, states[1:])]
        return pa.table({"row": group["row"], "k": group["k"], "begin": pa.array([0, *ends[:-1]], pa.int64()), "end": pa.array(ends, pa.int64())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = (batch[c].to_pylist() for c in ("text", "start", "size", "begin", "end"))
            texts = [marked(text)[start + begin : start + size + end] for text, start, size, begin, end in zip(*columns)]
            yield pa.record_batch({"row": batch["row"], "k": batch["k"], "ids": _list_of(_loaded(model).segment(texts))})

    # cut again for each use, which costs less than storing the texts once more
    chunks = giants.mapInArrow(cut, "row long, k long, text string, start int, size int")
    scored = chunks.mapInArrow(matrices, "row long, k long, matrix binary, past array<int>")
    # one group is one text: a few kilobytes for each of its chunks
    states = scored.groupBy("row").applyInArrow(borders, "row long, k long, begin long, end long")
    parts = chunks.join(states, ["row", "k"]).mapInArrow(encoded, "row long, k long, ids array<int>")
    ordered = F.sort_array(F.collect_list(F.struct("k", "ids")))
    return parts.groupBy("row").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def with_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "piece_ids", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the piece ids (array of int) as last column; an own column of that name is replaced.

    ``model`` is a SentencePiece file, unigram or BPE, that every executor finds. The ids are those
    of the library, but for a literal ``▁``: it becomes its bytes, where the library makes it a
    space. A null or empty text has no ids. Texts longer than ``chunk`` characters, which is above
    a piece's longest length, are segmented in chunks.
    """
    spark = docs.sparkSession
    small_batches(spark)
    kept = docs.drop(ids_col)
    schema = kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch[text_col].to_pylist()
            ids = _list_of(_loaded(model).segment([marked(" " + t) if t else "" for t in texts]))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_col])

    is_giant = F.coalesce(F.length(text_col) > chunk, F.lit(False))
    short = kept.where(~is_giant).mapInArrow(run, schema)
    doc = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("doc")
    giants = stage(spark, kept.where(is_giant).select(F.monotonically_increasing_id().alias("row"), doc), "pieces")
    ids = _giant_ids(giants.select("row", F.col("doc")[text_col].alias("text")), model, chunk)
    long = giants.join(ids, "row").select(*[F.col("doc")[c].alias(c) for c in kept.columns], F.col("ids").alias(ids_col))
    return short.union(long)


def with_decoded(docs: DataFrame, model: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for as last column; null ids give null."""
    kept = docs.drop(text_col)
    schema = kept.withColumn(text_col, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(_loaded(model).as_text, pa.binary())
        for batch in batches:
            ids = batch[ids_col]
            flat, starts = known.take(ids.flatten()), ids.offsets.to_numpy()
            # the pieces' bytes lie one after the other; texts only need their own borders
            ends = np.frombuffer(flat.buffers()[1], np.int32)[starts - starts[0]]
            joined = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), flat.buffers()[2]])
            text = pc.if_else(ids.is_null(), None, pc.utf8_slice_codeunits(joined.cast(pa.string()), 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, text_col])

    return kept.mapInArrow(run, schema)


def document_pieces(spark, folder: str) -> DataFrame:
    """Piece ids of every document of ``<folder>/documents.parquet``, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = with_decoded(with_pieces(docs, model), model)
    return back.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.col("text")).alias("exact"))
