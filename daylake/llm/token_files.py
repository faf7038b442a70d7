"""Token ids of documents in Arrow files with rows of equal length.

Every row holds ``ids`` and ``mask`` as fixed-size lists, so sequence i of a file lies at a known
place and a reader maps it into memory without copying. Documents follow one another, each closed
by an end id; the last sequence of a file is padded, which ``mask`` shows. ``documents`` lists the
documents that begin in the row and where.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daylake.llm.units import RUN_OF_SPACES, gathered, json_ids, json_tokenizer, looked_up, slices, units, worker_cache
from daylake.session import run_dir, stage
from daylake.sources.stored import qualified

ROWS_PER_BATCH = 256


def _place(uri: str):
    """The file system of a URI as Spark writes it, and the path there."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri("s3:" + uri[4:] if uri.startswith(("s3a:", "s3n:")) else uri)


class _SequenceFile:
    """Writes ids as rows of ``length``; holds one batch of rows at most."""

    def __init__(self, uri: str, length: int, width: str):
        self.length, self.width, self.left, self.starts, self.total = length, width, np.empty(0, width), [], 0
        kind = pa.from_numpy_dtype(width)
        self.documents = pa.list_(pa.struct({"doc_id": pa.int64(), "at": pa.int32()}))
        self.schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length), "documents": self.documents})
        store, path = _place(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.sink = store.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray, doc_ids: list, starts: np.ndarray) -> None:
        self.starts += zip(doc_ids, (self.total + starts).tolist())
        self.total += len(ids)
        ids = np.concatenate([self.left, ids.astype(self.width)])
        step = ROWS_PER_BATCH * self.length
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self._write(ids[at : at + step], self.total - len(ids) + at)
        self.left = ids[whole:]

    def _write(self, ids: np.ndarray, first: int) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.width)
        padded[: len(ids)] = ids
        here = 0
        while here < len(self.starts) and self.starts[here][1] < first + len(ids):
            here += 1
        begun, self.starts = self.starts[:here], self.starts[here:]
        at = np.array([s for _, s in begun], np.int64) - first
        cuts = pa.array(np.searchsorted(at, np.arange(rows + 1) * self.length), pa.int32())
        values = pa.StructArray.from_arrays(
            [pa.array([d for d, _ in begun], pa.int64()), pa.array(at % self.length, pa.int32())], names=["doc_id", "at"]
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.length),
            pa.ListArray.from_arrays(cuts, values),
        ]
        self.writer.write_batch(pa.record_batch([c.cast(f.type) for c, f in zip(columns, self.schema)], schema=self.schema))

    def close(self) -> None:
        if len(self.left):
            self._write(self.left, self.total - len(self.left))
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every document's ids below ``folder`` and return the list of files.

    Files follow one another in ascending id order (null ids first, equal ids by text); a null text
    has only its end id. ``tokenizer`` is a file of the ``tokenizers`` library that every executor
    finds. The result has ``shard``, ``uri``, ``before`` (ids in earlier files) and ``n_tokens``.
    Only files in it count: a task that ran twice leaves another file, which it does not list. An
    empty table gives an empty list.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, shard = None, TaskContext.get().partitionId()
        uri = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        encode, cache = json_ids(tokenizer), worker_cache(tokenizer)
        largest = max(end_id, json_tokenizer(tokenizer).get_vocab_size() - 1)
        for batch in slices(batches, "text"):
            file = file or _SequenceFile(uri, length, "uint16" if largest < 2**16 else "uint32")
            distinct, codes, starts = units(batch["text"], RUN_OF_SPACES)
            ids, begins = gathered(looked_up(distinct, encode, cache), codes, starts)
            closed = np.insert(ids, begins[1:], end_id)
            file.add(closed, batch["id"].to_pylist(), begins[:-1] + np.arange(batch.num_rows))
        if file:
            file.close()
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "uri": [uri], "n_tokens": pa.array([file.total], pa.int64())})

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    files = ordered.sortWithinPartitions("id", "text").mapInArrow(run, "shard int, uri string, n_tokens long")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # one row for each file
    return stage(spark, files, "token_files").withColumn("before", F.coalesce(before, F.lit(0)))


def read_sequences(uri: str):
    """An open file's record batches by number, mapped into memory where the file is local."""
    store, path = _place(uri)
    local = type(store).__name__ == "LocalFileSystem"
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def documents_in(uri: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, first id's place in the file, part of its ids) for every document; a document that
    goes on in a later batch comes back there with the same id and place."""
    file = read_sequences(uri)
    first, current = 0, None
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        length = batch.schema.field("ids").type.list_size
        real = batch["mask"].flatten().true_count
        ids = batch["ids"].flatten().to_numpy()[:real]
        begun = batch["documents"].flatten()
        rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["documents"].offsets.to_numpy()))
        at = rows * length + begun.field("at").to_numpy()
        edges = [0, *at.tolist(), real]
        for doc, a, b in zip([current, *zip(begun.field("doc_id").to_pylist(), (first + at).tolist())], edges, edges[1:]):
            current = doc
            if b > a:
                yield (*doc, ids[a:b])
        first += real


def stored_documents(files: DataFrame) -> DataFrame:
    """Per document, read back from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over little-endian
    unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch["uri"].to_pylist(), batch["before"].to_pylist()):
                rows: list[list] = []
                for doc, start, ids in documents_in(uri):
                    if not rows or rows[-1][1] != before + start:
                        rows.append([doc, before + start, 0, 0])
                    rows[-1][2] += len(ids)
                    rows[-1][3] = zlib.crc32(ids.astype("<u4"), rows[-1][3])
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.repartitionByRange(tasks, "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark, folder: str) -> DataFrame:
    """Write ``<folder>/documents.parquet`` as token files in the shared folder, and list what they hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return stored_documents(write_token_files(docs, run_dir(spark, "token_files"), tokenizer, end_id=2))
