"""Periodic runs, repeated passages and the conversation tree against plain versions of themselves.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from daylake.llm import conversation_tree, repeated_passages, repeated_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_word_runs_equal_a_scan_of_every_period():
    draw = random.Random(3)
    texts = [[], ["a"] * 5, ["a"] * 6, list("abab" * 3)]
    for _ in range(150):
        text = []
        while len(text) < 600:
            block = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 5, 17, 31, 32, 33, 40, 70]))]
            text += (block * 9)[: int(len(block) * draw.choice([0.5, 1, 3.9, 4, 4.5, 6]))]
        texts.append(text)
    words = np.array([ord(w) for t in texts for w in t])
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    got = repeated_runs.word_runs(words, np.random.default_rng(1).integers(0, 2**63, 200).astype(np.uint64)[words], starts)
    assert [tuple(r) for r in got.tolist()] == [(s + int(at), n, q) for t, at in zip(texts, starts) for s, n, q in plain_runs(t)]


def test_runs_are_collapsed_to_one_period(spark):
    rows = [(1, "so " + "one two " * 5 + "end", "x"), (1, None, "y"), (None, "", None), (4, " \n", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed, *[tuple(x) for x in r.runs]) for r in repeated_runs.with_runs(docs).collect()}
    assert got == {(1, "so one two end", (1, 10, 2)), (1, ""), (None, ""), (4, "")}
    report = {r.doc_id: r for r in repeated_runs.run_report(docs.where("runs = 'x' or doc_id = 4")).collect()}
    assert report[1][1:6] == (1, 1, 10, 2, 5000) and report[4][1:6] == (0, None, None, None, None)
    assert report[1].runs_sha256 == hashlib.sha256(b"1,10,2\n").hexdigest()
    assert repeated_runs.run_report(docs.limit(0)).count() == 0


def plain_cut(texts, width):
    words = [(t or "").split() for t in texts]
    seen = collections.Counter(tuple(w[s : s + width]) for w in words for s in range(len(w) - width + 1))
    kept = []
    for w in words:
        gone = {k for s in range(len(w) - width + 1) if seen[tuple(w[s : s + width])] > 1 for k in range(s, s + width)}
        kept.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    return kept


def test_repeated_passages_equal_a_count_of_all_passages(spark):
    draw = random.Random(5)
    shared = [[f"s{draw.randrange(300)}" for _ in range(draw.choice([34, 35, 36, 90]))] for _ in range(6)]
    texts = [None, "", "same " * 36, "same " * 35, "same " * 34, "a b " * 40]
    for _ in range(120):
        parts = [[f"w{draw.randrange(2000)}" for _ in range(draw.randrange(50))] if draw.random() < 0.6 else draw.choice(shared) for _ in range(5)]
        texts.append(" ".join(w for p in parts for w in p))
    texts += texts[-1:] * 3 + [texts[-1].replace("w1", "v", 1)]
    # repeated rows, null ids and a column with a name used inside
    rows = [(None if i % 10 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ref long")
    got = {r.ref: r for r in repeated_passages.without_repeats(docs).collect()}
    assert [got[i].text for i in range(len(texts))] == plain_cut(texts, 35)
    assert all(got[i].n_words - got[i].n_removed == len(got[i].text.split()) for i in got)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def plain_tree(rows, base, taken):
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(base(c), [])[: taken(c)] + turns[taken(c) :]) for c, turns in own.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    saved, leaves, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        last = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if built[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return out


def test_prefix_tree_equals_one_built_in_memory(spark):
    draw = random.Random(7)
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["user", None]), draw.choice(["yes", "no no", None, "why is that"])) for c in range(0, 90, 3) for _ in range(draw.randrange(1, 7))]
    # one conversation much longer than the rest, and copies that all end at one node far apart
    rows += [(40, i, "user", f"turn {i % 7}") for i in range(900)] + [(c, 0, "user", "hello") for c in range(5000, 90_000, 5000)]
    table = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string")
    got = conversation_tree.prefix_tree(table, F.expr("conv - conv % 10"), F.expr("cast(conv % 4 as int)"))
    want = plain_tree(rows + rows[:5], lambda c: c - c % 10, lambda c: c % 4)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert conversation_tree.prefix_tree(table.limit(0), F.col("conv"), F.lit(0)).count() == 0
