"""From raw documents to a training corpus: filter, clean, de-duplicate, mix and tokenise.

Each stage takes the documents that the one before it kept and is stored before the next begins,
so a lost executor or a restarted job repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.pieces import with_pieces
from daylake.llm.similar_documents import keep_one_of_each
from daylake.llm.site_lines import drop_boilerplate
from daylake.llm.source_mix import in_mixed_order, mix_sources
from daylake.llm.toxicity import fit_toxicity, with_toxicity
from daylake.session import stage

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labelled ones, stays below the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that their source repeats on many pages stays on one of them.

    The near duplicates that follow then still find one document with the whole of a shared passage.
    """
    cleaned = drop_boilerplate(docs, keep_first=True)
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in an order that interleaves the sources by target weight."""
    return in_mixed_order(mix_sources(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their piece ids."""
    return with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_site_lines", drop_site_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, sf_dir), name)
    return docs
