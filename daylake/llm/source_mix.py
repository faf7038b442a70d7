"""Mixing sources in fixed proportions, as an order of all documents.

Each source is cut into blocks of documents. A source with a share w of the mix may start its
block j from slot floor(j / w) and has to have it placed before slot ceil((j + 1) / w); of the
blocks that may start, the one with the earliest deadline goes next. At every slot each source
is then less than one block away from its exact share. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daylake.session import stage

# rows that one window task numbers for one source
PART_ROWS = 10_000
# keeps whole numbers whole in floating-point products and quotients
EPSILON = 1e-9


def _shares(weights: DataFrame, slots: int) -> DataFrame:
    """``weights`` with the ``share`` of each source, all adding up to 1; two slots in ``slots`` at least.

    Where a weight is below that, the others share what is left in their own proportions.
    """
    everything = Window.partitionBy()
    exact = weights.withColumn("exact", F.col("weight") / F.sum("weight").over(everything))
    least = F.lit(2 / slots)
    small = F.col("exact") < least
    left = 1 - least * F.count_if(small).over(everything)
    rest = F.sum(F.when(~small, F.col("exact"))).over(everything)
    return exact.withColumn("share", F.when(small, least).otherwise(F.col("exact") * left / rest)).drop("exact")


def _rounds(sources: DataFrame, slots: int) -> DataFrame:
    """(start, a, n): per round its first slot, the sources with blocks in it, and the number of these blocks.

    At the start of a round each source has had its exact number of blocks, rounded: up for those
    with the largest remainders, so that the numbers add up to the slots that went by.
    """
    last = F.max(F.ceil((F.col("blocks") + 1) / (F.col("share") * slots))).over(Window.partitionBy())
    edges = sources.withColumn("last", last).withColumn("edge", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    exact, whole = F.col("edge") * slots * F.col("share"), F.col("whole")
    edges = edges.withColumn("whole", F.floor(exact + EPSILON)).withColumn("rest", exact - whole)
    at = Window.partitionBy("edge")
    up = F.row_number().over(at.orderBy(F.desc("rest"), "source")) <= F.col("edge") * slots - F.sum("whole").over(at)
    # on its own, since the windows must not see the rows that explode adds
    edges = edges.withColumn("had", F.least(whole + up.cast("int"), "blocks"))
    sides = edges.select("source", "share", "had", F.explode(F.array(F.col("edge") - 1, "edge")).alias("round"))
    spans = sides.groupBy("round", "source", "share").agg(F.min("had").alias("had"), F.max("had").alias("due"))
    return spans.where("had < due").groupBy((F.col("round") * slots).alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("source", "share", "had", "due"))).alias("a"), F.sum(F.col("due") - F.col("had")).alias("n")
    )


def schedule_blocks(sources: DataFrame, slots: int) -> DataFrame:
    """(source, b, slot): when each block of each source goes.

    ``sources`` has one row for each (source, share, blocks). Time is cut into rounds of ``slots``
    slots, which are scheduled side by side: what every source has had at the start of a round
    follows from its share alone, so no error is carried along. Within a round, of the blocks whose
    release time has come, the one with the earliest deadline goes next. Sources that have run out
    leave their slots empty.
    """
    picked = _rounds(sources, slots).select("start", "n", "a", F.expr(f"""
        aggregate(
            sequence(0L, n - 1),
            named_struct('had', transform(a, x -> x.had), 'picks', cast(array() as array<bigint>)),
            (now, k) -> transform(
                array(array_min(filter(
                    transform(a, (x, i) -> if(
                        now.had[i] < x.due,
                        named_struct(
                            'wait', greatest(floor(now.had[i] / x.share + {EPSILON}) - start - k * {slots} div n, 0L),
                            'deadline', least(ceil((now.had[i] + 1) / x.share - {EPSILON}), start + {slots}),
                            'i', i),
                        null)),
                    x -> x is not null)).i),
                next -> named_struct(
                    'had', transform(now.had, (b, i) -> if(i = next, b + 1, b)),
                    'picks', concat(now.picks, array(now.had[next] * size(a) + next))))[0],
            now -> now.picks)""").alias("picks"))
    # a pick is one number, block * sources + source, which is cheap to copy
    placed = picked.select("start", "n", "a", F.posexplode("picks").alias("k", "pick"))
    return placed.selectExpr("a[int(pick % size(a))].source AS source", "pick div size(a) AS b", f"start + k * {slots}L div n AS slot")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    power: float = 0.5,
    block: int = 16,
    slots: int = 2000,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_place`` (long): sorted by both, the rows are the mix.

    ``weights`` (source, weight) gives target weights; without it, or for a source it lacks or
    gives no positive weight, the weight is the source's number of documents to the power
    ``power``. A source stays about one block of ``block`` documents from its exact weight at
    most, however long the mix. Only weights below two blocks in ``slots`` are raised to that
    (``slots`` is four times the number of sources at least). An empty table stays empty. Every row
    gets exactly one place: when a source has no more blocks, its slots stay empty and the others go
    on in their proportions. A null source is a source of its own.
    Within a source, rows are spread by a hash of id and text; equal rows are interchangeable.
    Own columns named ``mix_slot`` or ``mix_place`` are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        # a key that is never null, so that plain equality also joins rows without a source
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(id_col, text_col).alias("h"),
    )
    counts = stage(spark, rows.groupBy("source").agg(F.count("*").alias("n")), "source_mix")
    sources = counts.count()
    if not sources:
        zero = F.lit(0).cast("long")
        return docs.select(*[F.col(f"`{c}`") for c in columns], zero.alias("mix_slot"), zero.alias("mix_place"))
    slots = max(slots, 4 * sources)
    target = counts.withColumn("weight", F.pow("n", F.lit(power)))
    if weights is not None:
        own = weights.select(
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"), F.col("weight").cast("double").alias("own")
        ).groupBy("source").agg(F.max("own").alias("own"))
        target = target.join(own, "source", "left").withColumn("weight", F.when(F.col("own") > 0, F.col("own")).otherwise(F.col("weight")))
    blocks = F.ceil(F.col("n") / block).alias("blocks")
    shares = _shares(target.select("source", "weight", blocks), slots)
    schedule = schedule_blocks(shares.select("source", "share", "blocks"), slots)
    part = F.pmod(F.col("h"), F.ceil(F.col("n") / PART_ROWS)).alias("part")
    parted = rows.join(F.broadcast(counts), "source").select("doc", "source", "h", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("source", "part").agg(F.count("*").alias("rows"))
    offsets = sizes.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    first, last = F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("rows") - 1) / block)
    # the slots of the blocks in each part, so that the rows themselves need no further shuffle
    own_blocks = offsets.select("source", "part", "before", F.explode(F.sequence(first, last)).alias("b"))
    slotted = own_blocks.join(schedule, ["source", "b"]).groupBy("source", "part", "before").agg(
        F.sort_array(F.collect_list(F.struct("b", "slot")))["slot"].alias("slots")
    )
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("h")) - 1
    numbered = parted.withColumn("within", within).join(stage(spark, slotted, "source_mix"), ["source", "part"])
    at = F.col("before") + F.col("within")
    slot = F.get("slots", (F.floor(at / block) - first).cast("int"))
    return numbered.select(*[F.col("doc")[c].alias(c) for c in columns], slot.alias("mix_slot"), (at % block).cast("long").alias("mix_place"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` in files and rows that follow the mix, without its two columns."""
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place").drop("mix_slot", "mix_place")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The place in the mix of every document of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # the order depends on the text's hash alone, so the text itself need not be moved
    return mix_sources(docs.select("doc_id", "source", F.xxhash64("text").alias("text"))).select("doc_id", "source", "mix_slot", "mix_place")
