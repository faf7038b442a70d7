"""Boilerplate lines: what a site repeats on a large share of its pages.

A navigation bar or a licence notice stands on most pages of one site and nowhere else, so the
share is taken within each site. Short lines also recur by chance; a long one does not, so a much
smaller share marks it. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.values import trim_ws
from daylake.session import stage


LONG_WORDS = 20


def _line_key(line):
    return F.xxhash64(trim_ws(line))


def _keyed(line):
    return F.struct(_line_key(line).alias("line"), (F.size(F.split(trim_ws(line), " +")) >= LONG_WORDS).alias("long"))


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, ratio: float, long_ratio: float, min_pages: int) -> DataFrame:
    """(host, lines): per host, the key and first page (by hash) of the lines that stand on more than ``ratio`` of its pages.

    For lines of ``LONG_WORDS`` words or more the share is ``long_ratio``. Equal pages count as one,
    so copies of a page do not make its text boilerplate. A host has at most its mean number of
    lines per page divided by the ratio such lines, so the lists stay short whatever the number of
    pages.
    """
    pages = docs.select(F.col(host_col).alias("host"), F.col(text_col).alias("text")).where("host is not null")
    filled = F.filter(F.split("text", "\n"), lambda line: trim_ws(line) != "")
    lines = pages.select("host", F.xxhash64("text").alias("page"), F.explode(F.array_distinct(F.transform(filled, _keyed))).alias("l"))
    once = lines.select("host", "page", "l.*").distinct()
    found = once.groupBy("host", "line").agg(F.count("*").alias("n"), F.max("long").alias("long"), F.min("page").alias("first")).where(F.col("n") >= min_pages)
    totals = pages.select("host", F.xxhash64("text").alias("page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    share = F.when(F.col("long"), long_ratio).otherwise(ratio)
    often = found.join(totals, "host").where(F.col("n") > share * F.col("pages"))
    return often.groupBy("host").agg(F.collect_set(F.struct("line", "first")).alias("lines"))


def drop_boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = 0.02, long_ratio: float = 0.005, min_pages: int = 3,
    keep_first: bool = False,
) -> DataFrame:
    """``docs`` without each site's boilerplate lines, and ``lines_dropped`` (int) as last column.

    A line is dropped from a page when more than ``ratio`` of the site's different pages (``long_ratio``
    for a long line), and ``min_pages`` at least, have it; white space around it is left aside, and a
    page counts once. With ``keep_first`` it stays on one of these pages, and on copies of that page, so
    that nothing is lost when many near copies share a passage. Every row stays, also one whose text
    becomes empty. Blank lines stay. A null text stays null with 0 lines dropped;
    pages without a host are left as they are. An own column named ``lines_dropped`` is replaced.
    """
    spark = docs.sparkSession
    # a stored table has a known size, from which Spark decides whether to broadcast it
    often = stage(spark, boilerplate_lines(docs, host_col, text_col, ratio, long_ratio, min_pages), "site_lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(host_col).alias("host"))
    text = F.col("doc")[text_col]
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: (trim_ws(line) == "") | ~F.array_contains("dropped", _line_key(line)))
    listed = F.filter("lines", lambda x: x["first"] != F.xxhash64(text)) if keep_first else F.col("lines")
    marked = rows.join(often, "host", "left").withColumn("dropped", listed["line"]).select(
        "doc", F.when(F.col("lines").isNotNull() & text.isNotNull(), kept).alias("kept"), F.size(lines).alias("before")
    )
    out = [
        F.coalesce(F.array_join("kept", "\n"), text).alias(c) if c == text_col else F.col("doc")[c].alias(c)
        for c in docs.columns
        if c != "lines_dropped"
    ]
    return marked.select(*out, F.coalesce(F.when(F.col("kept").isNotNull(), F.col("before") - F.size("kept")), F.lit(0)).alias("lines_dropped"))


def documents_without_boilerplate(spark, folder: str) -> DataFrame:
    """Every document of ``<folder>/documents.parquet`` without its source's boilerplate lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_boilerplate(docs).select("doc_id", "source", "text", "lines_dropped")
