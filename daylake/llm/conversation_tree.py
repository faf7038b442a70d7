"""The prefix tree of conversations that begin with turns of another one.

Every sequence of turns has a fingerprint made of its length, two hash products and its number of
words. Fingerprints compose: that of "the first turns of one conversation, then the rest of another"
follows from those of the two parts, so rebuilt conversations are never written out, and a long
conversation can be cut anywhere. Equal fingerprints make one node of the tree. A node's members must
agree on the node before it and, by the stored digest of role and text, on its last turn; if all nodes
do, members have equal turns from the start. A mismatch stops the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.session import stage

# odd, so that products modulo 2**64 can be taken back
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
INVERSES = np.array([pow(int(b), -1, 2**64) for b in BASES], np.uint64)
LONGEST_HEAD = 3
# conversation ids are joined to text in ranges of this many, then hashed range by range
IDS_AT_ONCE = 4096
NODE = ["depth", "g1", "g2"]
PRINT_TYPE = "g1 long, g2 long, words long"


def _digests(turns: pa.Array) -> np.ndarray:
    """The two 64-bit halves of every turn's digest."""
    return np.frombuffer(b"".join(turns.to_pylist()), np.uint64).reshape(-1, 2)


def _numbers(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    return np.stack([batch[n].to_numpy(zero_copy_only=False) for n in names], axis=1).view(np.uint64)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each conversation's turns so far, counted from its first turn in this task."""
    part, conv, count, total, held = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, words, rows = batch["conv"].to_numpy(), batch["n"].to_numpy(), np.arange(batch.num_rows)
        new = np.concatenate([[True], ids[1:] != ids[:-1]])
        first = np.maximum.accumulate(np.where(new, rows, 0))
        at = rows - first
        terms = _digests(batch["turn"]) * BASES ** at[:, None].astype(np.uint64)
        sums, read = np.cumsum(terms, axis=0), np.cumsum(words)
        g, read = sums - sums[first] + terms[first], read - read[first] + words[first]
        if ids[0] == conv:
            same = first == 0
            g[same] = total + BASES ** np.uint64(count) * g[same]
            at, read = at + count * same, read + held * same
        conv, count, total, held = ids[-1], int(at[-1]) + 1, g[-1], int(read[-1])
        g = g.view(np.int64)
        yield pa.record_batch(
            {"part": pa.array(np.full(len(ids), part, np.int32)), "conv": batch["conv"], "at": pa.array(at), "g1": pa.array(g[:, 0]), "g2": pa.array(g[:, 1]),
             "words": pa.array(read), "turn": batch["turn"], "n": batch["n"]}
        )


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv, at, fingerprint, turn, n): every turn, its place from 0, and the fingerprint up to it.

    Turns are sorted over the whole table, so one conversation may lie in several tasks. What such a
    conversation had in earlier tasks is added afterwards: one conversation per task at most.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv", "turn", "role", "text"]
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    ordered = rows.where("conv is not null").repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", digest.alias("turn"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n")
    )
    schema = f"part int, conv long, at long, {PRINT_TYPE}, turn binary, n long"
    spark = conversations.sparkSession
    turns = stage(spark, ordered.mapInArrow(_products, schema), "conversation_turns")
    stretches = turns.groupBy("conv", "part").agg(F.max(F.struct("at", "g1", "g2", "words")).alias("last"))
    cut = stretches.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "last"))).alias("parts")).where(F.size("parts") > 1)
    before = {}
    for row in cut.collect():
        count, g, words = 0, np.zeros(2, np.uint64), 0
        for part, last in row.parts:
            if count:
                before[part] = (row.conv, count, g, words)
            g = g + BASES ** np.uint64(count) * np.array([last.g1, last.g2], np.int64).view(np.uint64)
            count, words = count + last.at + 1, words + last.words

    def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids = batch["part"].to_numpy(), batch["conv"].to_numpy()
            at, words, g = batch["at"].to_numpy().copy(), batch["words"].to_numpy().copy(), _numbers(batch, "g1", "g2").copy()
            for part in np.unique(parts).tolist():
                conv, count, past, read = before.get(part, (None, 0, None, 0))
                if count:
                    same = (parts == part) & (ids == conv)
                    g[same] = past + BASES ** np.uint64(count) * g[same]
                    at[same] += count
                    words[same] += read
            g = g.view(np.int64)
            changed = {"at": at, "g1": g[:, 0], "g2": g[:, 1], "words": words}
            yield pa.record_batch({c: pa.array(changed[c]) if c in changed else batch[c] for c in batch.schema.names})

    return turns.mapInArrow(joined_up, schema).drop("part")


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of rebuilt conversations up to each turn: the head's, then what the own turns add."""
    for batch in batches:
        depth = batch["at"].to_numpy() - batch["skipped"].to_numpy() + batch["taken"].to_numpy() + 1
        moved = INVERSES ** (batch["skipped"].to_numpy() - batch["taken"].to_numpy()).astype(np.uint64)[:, None]
        g = _numbers(batch, "h1", "h2") + (_numbers(batch, "g1", "g2") - _numbers(batch, "o1", "o2")) * moved
        parent = g - _digests(batch["turn"]) * BASES ** (depth - 1).astype(np.uint64)[:, None]
        before = batch["words"].to_numpy() - batch["own_words"].to_numpy() + batch["head_words"].to_numpy() - batch["n"].to_numpy()
        g, parent = g.view(np.int64), parent.view(np.int64)
        yield pa.record_batch(
            {"conv": batch["conv"], "depth": pa.array(depth), "g1": pa.array(g[:, 0]), "g2": pa.array(g[:, 1]), "p1": pa.array(parent[:, 0]),
             "p2": pa.array(parent[:, 1]), "before": pa.array(before), "n": batch["n"], "turn": batch["turn"]}
        )


def rebuilt_prefixes(conversations: DataFrame, base: Column, taken: Column) -> DataFrame:
    """(conv, depth, fingerprint, parent's fingerprint, ...) for every beginning of every rebuilt conversation.

    Conversation ``conv`` is rebuilt from the first ``taken`` turns (3 at most) of conversation ``base``, both
    columns over ``conv``, and its own turns after as many of its own.
    """
    turns = stage(conversations.sparkSession, _turns(conversations), "conversation_turns")
    first = turns.where(F.col("at") < LONGEST_HEAD).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("at", "g1", "g2", "words", "turn", "n"))).alias("head")
    )
    heads = first.select(F.col("conv").alias("base"), F.col("head").alias("base_head"))
    pairs = first.withColumns({"base": base, "skipped": taken}).join(heads, "base", "left")
    pairs = pairs.withColumn("base_head", F.coalesce(F.expr("slice(base_head, 1, skipped)"), F.expr("slice(head, 1, 0)")))
    zero = F.lit(0).cast("long")
    at_end = lambda turn, name: F.coalesce(turn[name], zero)
    own, last = F.expr("try_element_at(head, nullif(skipped, 0))"), F.expr("try_element_at(base_head, nullif(size(base_head), 0))")
    parts = {"taken": F.size("base_head").cast("long"), "h1": at_end(last, "g1"), "h2": at_end(last, "g2"), "head_words": at_end(last, "words")}
    parts |= {"o1": at_end(own, "g1"), "o2": at_end(own, "g2"), "own_words": at_end(own, "words")}
    joints = pairs.select("conv", F.col("skipped").cast("long").alias("skipped"), *[c.alias(n) for n, c in parts.items()])
    tails = turns.join(joints, "conv").where("at >= skipped")
    from_base = pairs.select("conv", F.inline("base_head")).select("*", *[zero.alias(c) for c in ["skipped", *parts]])
    schema = "conv long, depth long, g1 long, g2 long, p1 long, p2 long, before long, n long, turn binary"
    empty = {c: zero for c in ["depth", "g1", "g2"]} | {"p1": F.lit(None), "p2": F.lit(None), "before": zero, "n": zero, "turn": F.lit(None)}
    roots = first.select("conv", *[c.alias(n) for n, c in empty.items()])
    return tails.unionByName(from_base).mapInArrow(_composed, schema).unionByName(roots)


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its ranges of ids, which arrive in order."""
    node, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        *keys, digests = zip(*done)
        return pa.record_batch({**{c: pa.array(v, pa.int64()) for c, v in zip(NODE, keys)}, "ends_sha256": pa.array(digests)})

    for batch in batches:
        for *key, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield rows()
            done.clear()
    if node:
        done.append((*node, digest.hexdigest()))
        yield rows()


def _ends(prefixes: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of all conversations that end at the node, ascending.

    Ids are joined in ranges first, so a node where very many conversations end is a few long rows.
    """
    last = prefixes.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("node")).select("conv", "node.*")
    ids = F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",")
    ranges = last.groupBy(*NODE, F.floor(F.col("conv") / IDS_AT_ONCE).alias("range")).agg(ids.alias("ids"))
    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return ordered.mapInArrow(_hash_ranges, "depth long, g1 long, g2 long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, base: Column, taken: Column) -> DataFrame:
    """One row per node of the prefix tree of rebuilt conversations (see ``rebuilt_prefixes``).

    A node is a distinct beginning (role and text of its turns); ``depth`` is its number of turns, 0 at the
    root. ``conv_id`` is its smallest member, ``parent_conv_id`` the parent's (null at the root), ``n_convs``
    its members, ``n_children`` its children, ``n_leaves`` the childless nodes under it, itself included.
    ``saved_tokens`` are the words that need not be stored twice: over all nodes under it, itself included,
    the words of the last turn times one less than the members. ``ends_sha256`` covers the ascending ids of
    members that end there.

    Turns come in the order of ``turn``, null first, then role and text. A null role or text is empty.
    Repeated rows are turns of their own. Rows without ``conv_id`` are left out, other columns are ignored,
    and a table without conversations has no nodes.
    """
    spark = conversations.sparkSession
    prefixes = stage(spark, rebuilt_prefixes(conversations, base, taken), "conversation_prefixes")
    seen = F.struct("p1", "p2", "turn")
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"), F.min(seen).alias("seen"), F.max(seen).alias("also")
    )
    clash = F.raise_error(F.lit("two different conversations have the same fingerprint"))
    nodes = nodes.withColumn("seen", F.when(F.col("seen").eqNullSafe(F.col("also")), F.col("seen")).otherwise(clash))
    nodes = stage(spark, nodes.select(*NODE, "seen.p1", "seen.p2", "conv_id", "n_convs", "before"), "conversation_nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("g1"), F.col("p2").alias("g2")).agg(F.count("*").alias("n_children"))
    tree = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    # a conversation is the smallest member from some depth on; what it has up to there is stored by others
    own = tree.groupBy(F.col("conv_id").alias("conv")).agg(F.min("before").alias("shared"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    all_words = prefixes.groupBy("conv").agg(F.max(F.col("before") + F.col("n")).alias("all_words"))
    each = all_words.join(own, "conv", "left").select("conv", F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    under = prefixes.select("conv", *NODE).join(each, "conv").groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"), (F.sum("shared") - F.min_by("shared", "conv")).alias("shared")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("g1").alias("p1"), F.col("g2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = tree.join(under, NODE).join(_ends(prefixes), NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
