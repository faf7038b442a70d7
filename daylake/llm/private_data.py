"""Personal data in texts, and words that give it away.

Patterns find addresses and numbers. Removing them is not enough when other words point at the
same person: the corpus shows in how many surroundings a word stands beside a given address or
number and how many documents have it elsewhere. Together they estimate how likely the word points
at that entity, whatever the size of the corpus; words over a threshold are generalised, and over a
higher one removed, wherever they stand in any text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.units import slices
from daylake.llm.words import mix, split_words, word_codes
from daylake.session import stage

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# every match begins where its run of digits does, so no run is read more than once
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
NEAR_WORDS, NEAR_CHARACTERS = 6, 120
SPANS = "array<struct<kind:string,start:int,end:int>>"
PLACES = "array<struct<term:string,start:int,end:int>>"
# a filter of 8 MB: with 5 million terms, one other word in fifty passes it
FILTER_BITS = 26


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The part before each at sign reaches back to the first other character or the last match."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything the patterns find, by kind, then place."""
    found = [("email", *span) for span in _emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


class _Taken:
    """The parts of a text that spans cover."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted((start, end) for _, start, end in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The word without punctuation around it."""
    word = text[start:end]
    left = len(word) - len(word.lstrip(PUNCTUATION))
    return start + left, start + max(left, len(word.rstrip(PUNCTUATION)))


def _near(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, str]]:
    """(entity, word, surrounding) for whole words close to each span, outside of all spans."""
    taken = _Taken(spans)
    for kind, start, end in spans:
        entity = kind + ":" + (text[start:end].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:end]))
        left, right = max(0, start - NEAR_CHARACTERS), min(len(text), end + NEAR_CHARACTERS)
        before = [m.span() for m in WORD.finditer(text, left, start) if m.start() > left or left == 0][-NEAR_WORDS:]
        after = [m.span() for m in WORD.finditer(text, end, right) if m.end() < right or right == len(text)][:NEAR_WORDS]
        beside = [(a, b) for a, b in before + after if not taken.meets(a, b)]
        context = " ".join(text[a:b] for a, b in beside)
        for a, b in beside:
            a, b = _bare(text, a, b)
            if a < b:
                yield entity, text[a:b], context


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's (entity, term, context) once; ``texts`` is 1 for the first of an entity and term."""
    for batch in slices(batches, "text"):
        rows, firsts = [], []
        for text in batch["text"].to_pylist():
            spans = base_spans(text or "")
            seen = set()
            for row in dict.fromkeys(_near(text, spans) if spans else ()):
                pair = row[0], row[1].lower()
                rows.append(row)
                firsts.append(pair not in seen)
                seen.add(pair)
        entity, word, context = (pa.array([r[i] for r in rows], pa.string()) for i in range(3))
        yield pa.record_batch({"entity": entity, "term": pc.utf8_lower(word), "context": context, "texts": pa.array(firsts, pa.bool_()).cast(pa.int64())})


def _coded_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array, np.ndarray]:
    """The words of all texts, the term of each distinct word, and the text at every place."""
    words, starts = split_words(texts, lower=False)
    words = words.dictionary_encode()
    terms = pc.utf8_lower(pc.utf8_trim(words.dictionary.cast(pa.string()), PUNCTUATION))
    return words, terms, np.repeat(np.arange(len(texts)), np.diff(starts))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each term."""
    for batch in slices(batches, "text"):
        words, terms, text = _coded_terms(batch["text"])
        terms = terms.dictionary_encode()
        size = max(1, len(terms.dictionary))
        pairs = np.unique(text * size + terms.indices.to_numpy()[words.indices.to_numpy()])
        yield pa.record_batch({"term": terms.dictionary, "n": pa.array(np.bincount(pairs % size, minlength=len(terms.dictionary)), pa.int64())})


def disclosing_terms(texts: DataFrame, generalise: float, remove: float) -> DataFrame:
    """(term, kind) for every term that discloses an entity; kind is the action to take.

    A term that stands in c surroundings of an entity and in m texts away from it points at the
    entity with probability c / (c + m + 1): the one added keeps a single sighting from being proof.
    Texts that have neither do not matter.
    """
    spark = texts.sparkSession
    near = stage(spark, texts.mapInArrow(_surroundings, "entity string, term string, context string, texts long"), "private_data")
    contexts = near.groupBy("entity", "term", "context").agg(F.sum("texts").alias("texts"))
    joint = contexts.groupBy("entity", "term").agg(F.count("*").alias("together"), F.sum("texts").alias("beside"))
    counted = texts.mapInArrow(_text_counts, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    elsewhere = F.greatest(F.col("n_term") - F.col("beside"), F.lit(0))
    chance = F.col("together") / (F.col("together") + elsewhere + 1)
    rated = joint.join(counted, "term").groupBy("term").agg(F.max(chance).alias("chance")).where(F.col("chance") >= generalise)
    return rated.select("term", F.when(F.col("chance") >= remove, "removed").otherwise("generalised").alias("kind"))


def _probes(terms: pa.Array) -> np.ndarray:
    """Two places in the filter for each term."""
    codes = mix(word_codes(terms))
    return np.stack([codes >> np.uint64(64 - FILTER_BITS), codes & np.uint64(2**FILTER_BITS - 1)], 1).astype(np.int64)


def _term_filter(terms: DataFrame) -> np.ndarray:
    """Bits that are set for all ``terms`` and few others; its size does not grow with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _probes(batch["term"]).ravel()
            yield pa.record_batch({"byte": pa.array(at >> 3), "bit": pa.array(1 << (at & 7))})

    held = terms.select("term").mapInArrow(run, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    out[held["byte"].to_numpy()] = held["bits"].to_numpy()
    return out


def _places(texts: pa.Array, spans: list[list[tuple[str, int, int]]], bits: np.ndarray) -> list[list[dict]]:
    """Where each text has terms that pass the filter, outside of its spans."""
    words, terms, text = _coded_terms(texts)
    at = _probes(terms)
    passed = ((bits[at >> 3] >> (at & 7)) & 1).all(1) & (pc.binary_length(terms).to_numpy() > 0)
    term_of = dict(zip(words.dictionary.filter(pa.array(passed)).cast(pa.string()).to_pylist(), terms.filter(pa.array(passed)).to_pylist()))
    out: list[list[dict]] = [[] for _ in spans]
    for i in np.unique(text[passed[words.indices.to_numpy()]]):
        whole, taken = texts[int(i)].as_py(), _Taken(spans[i])
        for match in WORD.finditer(whole):
            if (term := term_of.get(match[0])) is not None and not taken.meets(*match.span()):
                start, end = _bare(whole, *match.span())
                out[i].append({"term": term, "start": start, "end": end})
    return out


def private_spans(
    docs: DataFrame,
    carry: list[str],
    text_col: str = "text",
    generalise: float = 0.25,
    remove: float = 0.6,
) -> DataFrame:
    """(doc, base, disclosed) per document; ``doc`` holds the ``carry`` columns.

    ``base`` lists pattern matches (kind, start, end in code points), ``disclosed`` all other words
    that disclose an entity found anywhere in ``docs``, as ``generalised`` or ``removed``: those that
    point at it with these probabilities at least. Equal surroundings of an entity count once, so
    copies of one text, repeated rows included, prove nothing more. A null text has no spans, and an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    terms = stage(spark, disclosing_terms(docs.select(F.col(text_col).alias("text")), generalise, remove), "private_data")
    bits = _term_filter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        place = pa.struct({"term": pa.string(), "start": pa.int32(), "end": pa.int32()})
        for batch in slices(batches, "text"):
            spans = [base_spans(text or "") for text in batch["text"].to_pylist()]
            listed = [[dict(zip(("kind", "start", "end"), x)) for x in s] for s in spans]
            places = _places(batch["text"], spans, bits)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc"], pa.array(listed, pa.list_(span)), pa.array(places, pa.list_(place))], names=["row", "doc", "base", "places"]
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    found = stage(spark, rows.mapInArrow(run, f"row long, doc {doc_type}, base {SPANS}, places {PLACES}"), "private_data")
    # one row for each distinct term of a document
    placed = found.select("row", F.inline("places")).groupBy("row", "term").agg(F.collect_list(F.struct("start", "end")).alias("at"))
    marked = placed.join(terms, "term").select("row", "kind", F.inline("at"))
    words = marked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("disclosed"))
    none = F.from_json(F.lit("[]"), SPANS)
    return found.join(words, "row", "left").select("doc", "base", F.coalesce("disclosed", none).alias("disclosed"))


def _masked(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out.append(text[done : span["start"]])
            out.append({"removed": "", "generalised": "[WORD]"}.get(span["kind"], f"[{span['kind'].upper()}]"))
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, text_col: str = "text", **thresholds) -> DataFrame:
    """``docs`` with personal data masked by its kind, and disclosing words generalised or removed."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"].flatten()
            at = schema.names.index(text_col)
            spans = zip(doc[at].to_pylist(), batch["base"].to_pylist(), batch["disclosed"].to_pylist())
            doc[at] = pa.array([t if t is None else _masked(t, b + d) for t, b, d in spans], pa.string())
            yield pa.RecordBatch.from_arrays(doc, names=schema.names)

    return private_spans(docs, docs.columns, text_col, **thresholds).mapInArrow(run, schema)


def document_private_data(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return private_spans(docs, ["doc_id"]).select(
        "doc.doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "disclosed")).alias("spans"),
    )
