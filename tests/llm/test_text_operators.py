"""Text operators on small tables made up for the tests: nulls, empty texts, repeated rows and ids,
and extra columns whose names the operators use themselves."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from daylake.llm import exact_copies, pieces, private_data, similar_documents, site_lines, source_mix, text_quality, token_counts, token_files, toxicity

LONG = " ".join(f"word{i}" for i in range(100))
# made-up rows; the fourth column takes a name that operators use inside
ROWS = [
    (1, LONG, "a", "x"), (2, LONG + " end", "a", None), (2, LONG + " end", "a", None), (3, None, None, "y"),
    (4, "", "b", "z"), (None, "one two", "b", "z"), (5, " \n\t ", "b", "z"), (6, "Mail ann@example.org now", "c", "z"),
]
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, row string")


def test_near_duplicates(docs):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents.near_duplicates(docs).collect())
    assert got == [(0, 1, None), (1, 96, 1), (2, 97, 1), (2, 97, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6)]
    assert similar_documents.keep_one_of_each(docs).count() == 6
    assert similar_documents.near_duplicates(docs.limit(0)).count() == 0


def test_long_texts_are_fingerprinted_a_few_at_a_time():
    import pyarrow as pa

    texts = pa.record_batch({"id": [1, 2, 3, 4], "text": ["word " * 300_000] * 3 + [None]})
    parts = list(similar_documents._fingerprints(5)(iter([texts])))
    assert len(parts) == 3 and [n for p in parts for n in p["n"].to_pylist()] == [1, 1, 1, 0]


def test_linked_pairs_connect_like_brute_force():
    rng = np.random.default_rng(1)
    base = [rng.integers(0, 2**60, 60).astype(np.uint64) for _ in range(6)]
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1, 0.2]), rng.integers(0, 2**60, 60), b).astype(np.uint64)) for b in base for _ in range(12)]

    def parts(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == x) for x in root}

    near = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert parts(similar_documents.linked_pairs(sets, 80)) == parts(near)


def test_private_data(docs):
    spans = {r.doc.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in private_data.private_spans(docs, ["doc_id"]).collect()}
    assert spans[6] == [("email", 5, 20)] and not spans[3]
    # other texts show that the words beside the address are everyday ones
    everyday = docs.sparkSession.createDataFrame([(10 + i, "Mail it now", "a", "x") for i in range(5)], docs.schema)
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs.union(everyday)).collect()}
    assert clean[6] == "Mail [EMAIL] now" and clean[3] is None


def test_a_word_that_always_stands_beside_an_address_is_removed(spark):
    # made-up texts: one codename only ever appears with one address
    texts = [f"note{i} about falcon x@example.org and day{i}" for i in range(6)] + [LONG + " and about"] * 200
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.sanitise(rows).collect()}
    assert "falcon" not in clean[0] and "about" in clean[0] and clean[50] == texts[50]


def test_a_disclosing_word_is_masked_far_from_the_address_and_in_other_texts(spark):
    # made-up texts: a codename beside one address, far from it, and in a text without it
    texts = [f"note{i} about falcon x@example.org and day{i} {LONG} falcon, left" for i in range(6)] + ["here falcon is alone"] + [LONG + " and about here is alone left"] * 200
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.sanitise(rows).collect()}
    assert not any("falcon" in clean[i] for i in range(7)) and LONG in clean[0] and clean[6].startswith("here")


def test_a_name_beside_a_rare_address_is_masked_in_every_text(spark):
    # made-up texts: one address occurs once, another twice; the names also stand far from them
    texts = [f"write to Quillon x@example.org about it {LONG} then Quillon, left", "here Quillon is alone", "ask Merrow y@example.org today", "or Merrow at y@example.org now"]
    rows = spark.createDataFrame(list(enumerate(texts + [LONG + " write to about it ask today or at now here is alone then left"] * 300)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.sanitise(rows).collect()}
    assert not any(name in clean[i] for i in range(4) for name in ("Quillon", "Merrow"))
    assert "write to" in clean[0] and LONG in clean[0] and clean[1].endswith("is alone") and clean[50].startswith(LONG)


def test_quality(docs):
    got = {r.doc_id: r for r in text_quality.with_quality(docs, np.zeros(2**16)).collect()}
    assert got[1].n_words == 100 and got[1].kept and not got[1].base_failed
    assert got[3].n_words == 0 and got[3].base_failed and not got[3].kept
    assert text_quality.trusted_weights(docs, docs.limit(0)).any() == np.False_


def test_every_trusted_document_counts(spark):
    # made-up texts: of many trusted documents, the one with the largest hash has a word of its own
    ids = spark.range(20_001).withColumnRenamed("id", "doc_id")
    last = ids.selectExpr("max_by(doc_id, xxhash64(doc_id))").first()[0]
    rows = ids.selectExpr("doc_id", f"if(doc_id = {last}, repeat('telling ', 1000), 'plain') text")
    weights = text_quality.trusted_weights(rows, rows)
    assert text_quality.with_quality(rows.where(f"doc_id = {last}"), weights).first().likeness > 0


def test_mix_keeps_every_row_and_stays_within_a_block(spark, docs):
    assert source_mix.mix_sources(docs).count() == len(ROWS)
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    rows = spark.range(3000).selectExpr("id doc_id", "'t' text", "element_at(array('a','b','c'), cast(id % 3 + 1 as int)) source", "1 share")
    target = spark.createDataFrame(list(weights.items()), "source string, weight double")
    placed = source_mix.mix_sources(rows, target, block=1, slots=10).orderBy("mix_slot").collect()
    assert len({r.mix_slot for r in placed}) == 3000
    for source, weight in weights.items():
        done = np.cumsum([r.source == source for r in placed[:1500]])
        assert np.abs(done - np.arange(1, 1501) * weight / 10).max() < 1


def test_toxicity_learns_pairs(spark, docs):
    # made-up texts: "mild" and "group" are harmless alone and toxic together
    kinds = [("mild fine", 0), ("group fine", 0), ("mild group", 1), ("fine", 0)] * 60
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(kinds)] + [(None, 1), (0, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(rows, labels)
    scores = [r.toxicity for r in toxicity.with_toxicity(rows.limit(4), model).orderBy("doc_id").collect()]
    assert scores[2] > 0.7 > 0.5 > max(scores[0], scores[1], scores[3])
    blank = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.with_toxicity(docs, blank).count() == len(ROWS)


def test_toxicity_learns_pairs_of_words_that_say_nothing_alone(spark):
    # made-up texts: every word is as frequent in toxic texts as in others
    kinds = [("mild group", 1), ("plain thing", 1), ("mild thing", 0), ("plain group", 0)] * 60
    rows = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(kinds)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows, rows)
    scores = [r.toxicity for r in toxicity.with_toxicity(rows.limit(4), model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.3


def test_site_lines(spark, docs):
    rows = spark.createDataFrame([(i, f"own {i}\n Menu \n", "a") for i in range(20)] + [(99, "Menu", None)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in site_lines.drop_boilerplate(rows).collect()}
    assert got[3] == ("own 3\n", 1) and got[99] == ("Menu", 0)
    assert site_lines.drop_boilerplate(docs).count() == len(ROWS)


def test_a_long_passage_on_few_pages_of_a_large_source_is_dropped(spark):
    # made-up pages: a passage on 1 % of them, a short line on as many, and copies of one page
    texts = [f"own {i}" + f"\n{LONG}\nShort line" * (i % 100 == 0) for i in range(600)] + ["copied " + LONG] * 20
    rows = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(rows).collect()}
    assert got[100] == "own 100\nShort line" and got[610] == "copied " + LONG


def test_a_line_on_every_page_of_a_small_site_is_dropped(spark):
    rows = spark.createDataFrame([(i, f"own {i}\nMenu", "b") for i in range(4)], "doc_id long, text string, source string")
    assert {r.text for r in site_lines.drop_boilerplate(rows).collect()} == {f"own {i}" for i in range(4)}


def test_exact_copies(docs):
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs, table_bytes=400).collect())
    assert got == [(0, None, 1, True), (1, 1, 1, True), (2, 2, 2, True), (2, 2, 2, True), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True), (6, 6, 1, True)]


def test_token_files_round_trip(docs, scratch):
    from tokenizers import Tokenizer

    files = token_files.write_token_files(docs, scratch, TOKENIZER, end_id=2, length=8)
    stored = token_files.stored_documents(files).orderBy("start").collect()
    assert [r.doc_id for r in stored] == [None, 1, 2, 2, 3, 4, 5, 6]
    library = Tokenizer.from_file(TOKENIZER)
    want = [2 if not t else len(library.encode(t).ids) + 1 for _, t, *_ in sorted(ROWS, key=lambda r: r[0] or 0)]
    assert [r.n_tokens for r in stored] == [n if t else 1 for n, (_, t, *_) in zip(want, sorted(ROWS, key=lambda r: r[0] or 0))]


@pytest.mark.parametrize("path", [MODEL, TOKENIZER])
def test_token_counts_equal_the_library(spark, path):
    texts = ["a  b", " a", "a ", "a \n \n b", "x  y", "<|endoftext|> z", "a▁ b", "", "don't  stop\n\n now", "日本 語"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").withColumnRenamed("n_tokens", "id")
    got = [r.n_tokens for r in token_counts.with_token_count(rows, path).orderBy("id").collect()]
    if path == MODEL:
        from sentencepiece import SentencePieceProcessor

        assert got == [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    else:
        from tokenizers import Tokenizer

        assert got == [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]


PIECE_TEXTS = ["a▁b  c", "", None, LONG, "unbroken" * 40 + " end", re.sub(" ", "", LONG), "日本𓀀" * 30, " " * 70, "==--" * 50 + "\n"]


def _pieces(spark, model, **options):
    rows = spark.createDataFrame(list(enumerate(PIECE_TEXTS)), "row long, text string")
    found = pieces.with_decoded(pieces.with_pieces(rows, model, **options), model).orderBy("row").collect()
    assert [r.decoded for r in found] == [text or "" for text in PIECE_TEXTS]
    return [r.piece_ids for r in found]


def test_pieces_are_the_librarys_also_in_chunks(spark):
    from sentencepiece import SentencePieceProcessor

    whole, cut = _pieces(spark, MODEL), _pieces(spark, MODEL, chunk=50)
    assert whole == cut
    # the first text has a literal mark, which the library would decode to a space
    assert whole[1:] == SentencePieceProcessor(model_file=MODEL).encode([t or "" for t in PIECE_TEXTS[1:]])


def test_chunks_find_the_best_score_of_a_unigram_model(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    # the same pieces with log-probabilities made up from their ranks
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(SentencePieceProcessor(model_file=MODEL).serialized_model_proto())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -np.log(2 - piece.score)
    path = str(tmp_path / "unigram.model")
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    scores = pieces.Pieces(path).scores
    whole, cut = _pieces(spark, path), _pieces(spark, path, chunk=50)
    for a, b in zip(whole, cut):
        assert scores[a].sum() == pytest.approx(scores[b].sum())


def test_pieces_of_an_empty_table(spark, docs):
    assert pieces.with_pieces(docs.limit(0), MODEL).columns == [*docs.columns, "piece_ids"]
    assert pieces.with_pieces(docs.limit(0), MODEL).count() == 0


def test_masking_does_not_depend_on_the_number_of_other_texts(spark):
    # made-up texts: one name stands beside an address once and in five other texts, one only beside an address
    texts = ["write to Quillon x@example.org today"] + [f"here Quillon went {i}" for i in range(5)] + ["or Merrow at y@example.org now"]
    others = [LONG + " write to today here went or at now"]
    masked = []
    for n in (30, 3000):
        rows = spark.createDataFrame(list(enumerate(texts + others * n)), "doc_id long, text string")
        masked.append({r.doc_id: r.text for r in private_data.sanitise(rows).where("doc_id < 7").collect()})
    assert masked[0] == masked[1] and "Quillon" in masked[0][0] and "Merrow" not in masked[0][6]


def test_one_page_keeps_a_repeated_line_and_blank_lines_stay(spark):
    # made-up pages with Windows line ends
    texts = [f"own {i}\r\n\r\nshared words of the site\r\n \r\nmore {i}\r" for i in range(12)]
    rows = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    every = [r.text for r in site_lines.drop_boilerplate(rows).collect()]
    assert all("shared" not in t and t.count("\n") == 3 for t in every)
    once = [r.text for r in site_lines.drop_boilerplate(rows, keep_first=True).collect()]
    assert sum("shared" in t for t in once) == 1 and set(once) - set(texts) == {t for t in once if "shared" not in t}


def test_many_sources_and_uneven_weights_are_mixed(spark):
    # made-up sources: more than a thousand, and one that outweighs nineteen others
    many = spark.range(2500).selectExpr("id as doc_id", "string(id % 1200) as source", "string(id) as text")
    assert source_mix.mix_sources(many).select("mix_slot", "mix_place").distinct().count() == 2500
    assert source_mix.mix_sources(many.limit(0)).collect() == []
    # the first 20,000 slots, over many rounds, when no source runs out
    weights = {f"s{i:02}": 60.0 if i == 0 else 1.0 + i / 7 for i in range(20)}
    share = {s: w / sum(weights.values()) for s, w in weights.items()}
    sources = spark.createDataFrame([(s, w, int(w * 20_200) + 9) for s, w in share.items()], "source string, share double, blocks long")
    order = [r.source for r in source_mix.schedule_blocks(sources, 1000).orderBy("slot").limit(20_000).collect()]
    for source, w in share.items():
        done = np.cumsum([s == source for s in order])
        assert np.abs(done - np.arange(1, 20_001) * w).max() < 1


def test_token_files_lie_in_the_file_system_that_spark_uses(spark, docs, scratch):
    files = token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, end_id=2, length=8)
    assert all(r.uri.startswith(f"file:{scratch}/ids/") for r in files.collect())
    assert token_files.stored_documents(files).count() == len(ROWS)
