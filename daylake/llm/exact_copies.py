"""Exact copies of documents, by partitioned hash tables that compare complete texts.

Texts are partitioned by hash. A task fills a hash table with the distinct texts of its partition;
once the table has its share of memory, texts that it lacks are passed on. They are stored in the
shared folder and partitioned anew by other bits of the hash, until every text has found a table.
Copies are merged before each shuffle, so a text with very many copies arrives a few times only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.session import stage

TABLE_BYTES = 64_000_000


def _merge(limit: int, emit_texts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge rows (text, sha, keep, n) with equal texts in a table of at most ``limit`` bytes.

    Rows that the full table lacks come out as they are. ``passed`` tells them apart; the text
    comes out with them, and with merged rows only if ``emit_texts``.
    """

    def rows(table: list, passed: bool) -> pa.RecordBatch:
        text, sha, keep, n = map(list, zip(*table))
        return pa.record_batch(
            {
                "text": pa.array(text if passed or emit_texts else [None] * len(text), pa.binary()),
                "sha": pa.array(sha, pa.binary()),
                "keep": pa.array(keep, pa.int64()),
                "n": pa.array(n, pa.int64()),
                "passed": pa.array([passed] * len(text), pa.bool_()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python's dict is an open-addressing table; a key matches only if all its bytes do
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            passed = []
            for text, sha, keep, n in zip(*(batch[c].to_pylist() for c in ("text", "sha", "keep", "n"))):
                entry = table.get(text)
                if entry is not None:
                    entry[1] = min((k for k in (entry[1], keep) if k is not None), default=None)
                    entry[2] += n
                elif held < limit:
                    table[text] = [sha, keep, n]
                    held += len(text) + 200
                else:
                    passed.append((text, sha, keep, n))
            if passed:
                yield rows(passed, True)
        entries = list(table.items())
        for at in range(0, len(entries), 1000):
            yield rows([(text, *entry) for text, entry in entries[at : at + 1000]], False)

    return run


def copy_groups(texts: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(sha, keep, n) for every distinct text of (text binary, sha binary, keep long, n long).

    ``keep`` is the smallest not-null one and ``n`` the sum over rows with the same complete text.
    """
    spark = texts.sparkSession
    schema = "text binary, sha binary, keep long, n long, passed boolean"
    left = texts.mapInArrow(_merge(table_bytes // 4, True), schema)
    done, level = None, 0
    while True:
        dealt = left.select("text", "sha", "keep", "n").repartition(F.xxhash64("sha", F.lit(level)))
        merged = stage(spark, dealt.mapInArrow(_merge(table_bytes, False), schema), "exact_copies")
        part = merged.where("not passed").select("sha", "keep", "n")
        done = part if done is None else done.union(part)
        left = merged.where("passed")
        if left.isEmpty():
            return done
        level += 1


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of spaces and control characters from
    tab to carriage return becomes one space; a null text counts as empty. The row with the
    smallest id of a group stays. Rows that repeat that id all count as kept. Null ids stay only
    in groups without any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x09-\x0D\x20]+", " ")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text"))
    hashed = rows.select("id", "text", F.unhex(F.sha2("text", 256)).alias("sha"))
    groups = copy_groups(hashed.select("text", "sha", F.col("id").alias("keep"), F.lit(1).cast("long").alias("n")), table_bytes)
    # two different texts with one hash would be two rows here, and the join could not tell them apart
    one = groups.groupBy("sha").agg(
        F.min("keep").alias("keep_id"),
        F.sum("n").alias("group_size"),
        F.when(F.count("*") > 1, F.raise_error(F.lit("two different texts have the same SHA-256"))).cast("string").alias("clash"),
    )
    return hashed.select("id", "sha").join(one, "sha").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & F.col("clash").isNull()).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def document_copies(spark, folder: str) -> DataFrame:
    """For every document of ``<folder>/documents.parquet``: its group of exact copies and which one stays."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
