"""The previous row of an ordered series, computed without putting a whole series in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to a single task;
one sensor holding a third of all readings would then be one task. Here each series is cut
into time segments, sized per key from its reading rate so a busy sensor gets short ones.
``lag`` runs inside each (key, segment) window, and
the first row of a segment takes its predecessor from the last row of the nearest earlier
non-empty segment, found on a small per-segment summary. The result equals a per-key lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.periods import floor_time
from daylake.session import broadcast_if_small

# Largest per-key table joined back by broadcast (about 50 bytes a row).
BROADCAST_MAX_KEYS = 2_000_000


def time_segment(ts: str | Column, seconds: int) -> Column:
    """Fixed-length segments: the start of the ``seconds``-long bucket holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return floor_time(ts, seconds)


def with_adaptive_segment(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    target_rows: int = 1_000_000,
    min_seconds: int = 1,
    max_seconds: int = 86_400,
    name: str = "__segment",
) -> DataFrame:
    """Add a segment column whose length is chosen per key from that key's row rate.

    A key with ``n`` rows over a span of ``s`` seconds gets segments of about
    ``s * target_rows / n`` seconds (clamped), so a busy sensor is cut finely and a quiet one
    coarsely, and no segment is expected to hold much more than ``target_rows`` rows. The
    per-key rates come from one partial aggregation; the resulting table has a row per key.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        ((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / 1_000_000.0).alias("__span"),
    )
    seconds = F.least(
        F.lit(max_seconds),
        F.greatest(F.lit(min_seconds), F.floor(F.col("__span") * target_rows / F.col("__n")).cast("long")),
    )
    stats = stats.select(*keys, seconds.alias("__seconds"))
    # One row per key; broadcast it when the key count is proven small, so the readings are
    # not shuffled by key (a hot key would otherwise land in one task before the window).
    stats = broadcast_if_small(df.sparkSession, stats, BROADCAST_MAX_KEYS, "segment_rates")
    j = df.join(stats, list(keys))
    micros = F.unix_micros(F.col(ts))
    step = F.col("__seconds") * F.lit(1_000_000)
    return j.withColumn(name, micros - F.pmod(micros, step)).drop("__seconds")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    segment: Column | None = None,
    prefix: str = "prev_",
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``<prefix><c>`` for each column in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``keys``; ``segment`` must be non-decreasing in that
    order (a time bucket of the first order column). Without ``segment``, each key gets
    segments sized from its own row rate (``with_adaptive_segment`` on the first order
    column, about ``target_rows`` rows each). Order columns should make rows unique within a
    key, or ties are broken arbitrarily, as with ``lag``. The first row of a key gets nulls.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    seg = "__segment"
    if segment is None:
        base = with_adaptive_segment(df, keys, order[0], target_rows, name=seg)
    else:
        base = df.withColumn(seg, segment)
    in_seg = Window.partitionBy(*keys, seg).orderBy(*order)
    lagged = base.withColumn("__pos", F.row_number().over(in_seg))
    for c in carry:
        lagged = lagged.withColumn(prefix + c, F.lag(c).over(in_seg))

    last_of_seg = base.groupBy(*keys, seg).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last")
    )
    across = Window.partitionBy(*keys).orderBy(seg)
    before = last_of_seg.select(*keys, seg, F.lag("__last").over(across).alias("__before"))

    joined = lagged.join(before, on=[*keys, seg], how="left")
    out = joined
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("__pos") == 1, F.col("__before")[c]).otherwise(F.col(prefix + c)),
        )
    return out.drop(seg, "__pos", "__before")
