"""Near-duplicate documents: exact Jaccard links between word-shingle sets.

The join works on a token-group matrix. Documents with equal sets become one node. Nodes that
agree on a band of minimum hashes meet in a neighbourhood; there, similar nodes are partitioned
into groups, every group keeps the union of its shingles, and a node's overlap with that union
bounds its overlap with each member. Only groups whose bound reaches the threshold are opened
and compared member by member, with exact set sizes.

Two sets at the threshold of 0.8 miss each other in all bands with a probability of 4e-7, and
more similar ones far less often; every link that is reported is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.components import components
from daylake.llm.units import slices, small_batches
from daylake.llm.words import distinct_within, mix, shingles, split_words, word_codes
from daylake.session import stage

BAND_HASHES, BANDS = 4, 28
# shingles that one task holds at a time for one neighbourhood; larger ones are cut into blocks
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``width`` words."""
    words, starts = split_words(texts)
    return distinct_within(*shingles(word_codes(words), starts, width))


def _set_key(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _bands(tokens: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash per band, from the smallest permuted shingle of each of the band's permutations."""
    if not len(tokens):
        return np.empty(0, np.int64)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.array([(short * seed).min() for seed in seeds], np.uint64).reshape(BANDS, BAND_HASHES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for place in range(BAND_HASHES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, place])
    return keys.view(np.int64)


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(7).integers(0, 2**32, BANDS * BAND_HASHES, np.uint64).astype(np.uint32) | np.uint32(1)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([_set_key(s) for s in sets], pa.binary()),
                    "bands": pa.array([_bands(s, seeds) for s in sets], pa.list_(pa.int64())),
                }
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": pa.array([_set_key(s) for s in sets], pa.binary()),
                    "tokens": pa.array([s.tobytes() for s in sets], pa.binary()),
                }
            )

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two sets with 100 * intersection >= percent * union, directly or not.

    ``sets`` are sorted distinct tokens. Pairs already connected by earlier links are skipped.
    """
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    # groups: sets whose smallest token in one more permutation is the same
    leads = np.array([mix(s).min() for s in sets])
    group_of = np.unique(leads, return_inverse=True)[1]
    members: list[list[int]] = [[] for _ in range(group_of.max() + 1)]
    for x, g in enumerate(group_of):
        members[g].append(x)
    # the token-group matrix, by token: which groups have it in their union
    sizes = np.array([len(s) for s in sets])
    vocabulary, place = np.unique(np.concatenate(sets), return_inverse=True)
    cells = np.unique(place * len(members) + np.repeat(group_of, sizes))
    row, column = cells // len(members), cells % len(members)
    begins = np.searchsorted(row, np.arange(len(vocabulary) + 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    parts = [{x for x in m} for m in members]  # one set of each connected part of a group
    links = []
    for x, tokens in enumerate(sets):
        own = place[ends[x] : ends[x + 1]]
        counts = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        bound = np.bincount(column[at], minlength=len(members))
        for g in np.flatnonzero(100 * bound >= percent * len(tokens)):
            parts[g] = {root(y) for y in parts[g]}
            if parts[g] == {root(x)}:
                continue
            for y in members[g]:
                if root(y) == root(x) or 100 * min(sizes[x], sizes[y]) < percent * max(sizes[x], sizes[y]):
                    continue
                common = len(np.intersect1d(tokens, sets[y], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    links.append((x, y))
                    parent[max(root(x), root(y))] = min(root(x), root(y))
    return links


def _open_neighbourhoods(percent: int):
    """Rows arrive sorted by neighbourhood; each one is compared once all its rows are there."""

    def links_of(nodes: list[bytes], tokens: list[bytes]) -> pa.RecordBatch:
        links = linked_pairs([np.frombuffer(t, np.uint64) for t in tokens], percent) if len(nodes) > 1 else []
        return pa.record_batch(
            {"a": pa.array([nodes[x] for x, _ in links], pa.binary()), "b": pa.array([nodes[y] for _, y in links], pa.binary())}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, tokens = None, [], []
        for batch in batches:
            for place, node, held in zip(batch["place"].to_pylist(), batch["node"].to_pylist(), batch["tokens"].to_pylist()):
                if place != current:
                    if nodes:
                        yield links_of(nodes, tokens)
                    current, nodes, tokens = place, [], []
                nodes.append(node)
                tokens.append(held)
        if nodes:
            yield links_of(nodes, tokens)
        # the worker lives on; what this task no longer needs goes back to the system
        pa.default_memory_pool().release_unused()

    return run


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """(place, node): which nodes to compare where.

    Bands that bring the same nodes together count once. A neighbourhood with more shingles than
    one task should hold is cut into blocks, and every two blocks meet in a place of their own.
    """
    keyed = nodes.select("node", "n", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("nodes"), F.sum("n").alias("load"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")
    )
    chosen = shared.where("nodes > 1").groupBy("nodes", "load", "who").agg(F.min("key").alias("key"))
    blocks = F.ceil(2 * F.col("load") / BLOCK_SHINGLES).cast("int")
    placed = keyed.join(chosen.select("key", blocks.alias("blocks")), "key").select(
        "key", "node", "blocks", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int").alias("own")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = placed.select("key", "node", "own", "blocks", other).where("blocks = 1 or own <> other")
    return met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "node")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of distinct
    ``width``-word shingles (A to Z lower-cased). ``component_id`` is the smallest id reachable by
    links. A text with fewer words is one shingle; a null text or one without words has none and
    links with nothing. Repeated rows and equal ids come back as often as they went in; a null id
    takes part but is never the smallest unless all are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    prints = stage(
        spark, source.mapInArrow(_fingerprints(width), f"id {id_type}, n long, node binary, bands array<long>"), "near_duplicates"
    )
    nodes = prints.where("n > 0").groupBy("node", "n", "bands").agg(F.min("id").alias("first"))
    places = stage(spark, _neighbourhoods(nodes), "near_duplicates")
    wanted = places.select("node").distinct().join(nodes.select("node", "first"), "node")
    wanted = wanted.select("first").distinct()
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["first"]), "left_semi")
    sets = texts.mapInArrow(_sets(width), "node binary, tokens binary").dropDuplicates(["node"])
    met = places.join(sets, "node").select("place", "node", "tokens")
    links = (
        met.repartition("place").sortWithinPartitions("place").mapInArrow(_open_neighbourhoods(percent), "a binary, b binary")
    )
    roots = components(links)
    firsts = nodes.select("node", "first").join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = firsts.join(least, "root").select("node", "component_id")
    return prints.join(labels, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id, those with the same text count as one. Rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    firsts = groups.where(F.col(id_col) == F.col("component_id")).groupBy(id_col).agg(F.count("*").alias("rows"))
    firsts = stage(docs.sparkSession, firsts, "near_duplicates")
    once = docs.join(firsts.where("rows = 1"), id_col, "left_semi")
    repeated = docs.join(firsts.where("rows > 1"), id_col, "left_semi").dropDuplicates([id_col, text_col])
    return once.union(repeated).union(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``<folder>/documents.parquet``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
