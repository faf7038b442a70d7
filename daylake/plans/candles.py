"""Daily price candles: landed responses to bronze and silver, and market reports on silver.

Bronze keeps every typed record of every good response, partitioned by pair and day; a batch
replaces the (pair, day) partitions it touches. Silver keeps one candle per pair and day, the
record with the greatest (time, request_id, position). The reports read silver as a
DataFrame; a pair's daily series is small (one row per day), so per-pair windows are cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from daylake.functions.periods import week_start
from daylake.operators.merge import merge_keyed
from daylake.operators.price_payloads import (
    ERROR,
    FORMAT_ERROR,
    batch_records_of,
    candle_records_of,
    extra_keys_of,
    once_per_request,
    with_status,
)
from daylake.operators.sink import replace_partitions
from daylake.session import run_dir, stage, use_utc
from daylake.sources.stored import read_stored
from daylake.sources.tables import read_table

BRONZE_SCHEMA = StructType(
    [StructField("time", LongType())]
    + [StructField(f, DoubleType()) for f in ["close", "high", "low", "open", "volumefrom", "volumeto"]]
    + [StructField(f, StringType()) for f in ["conversionType", "conversionSymbol"]]
    + [StructField("pair", StringType()), StructField("fecha", DateType())]
)
SILVER_SCHEMA = StructType(
    [StructField("pair", StringType()), StructField("fecha", DateType())]
    + [StructField(f, DoubleType()) for f in ["precio_cierre", "maximo", "minimo", "volumen_btc"]]
)
FAILURE_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("pair", StringType()), StructField("fetched_on", DateType())]
    + [StructField(f, StringType()) for f in ["status", "message"]]
)
# Silver column names for the bronze fields they come from.
SILVER_NAMES = {"close": "precio_cierre", "high": "maximo", "low": "minimo", "volumefrom": "volumen_btc"}


# --- responses and records -----------------------------------------------------------------


def price_response_status(spark: SparkSession, root: str) -> DataFrame:
    """Each landed response once, classified as ok, empty, error or format_error."""
    landed = read_table(spark, root, "price_responses")
    s = with_status(once_per_request(landed))
    return s.select("request_id", "pair", "fetched_at", "status", "message", "records")


def candle_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed candle records of every good landed price response, one per record."""
    use_utc(spark)
    return candle_records_of(read_table(spark, root, "price_responses"))


def price_extra_keys(spark: SparkSession, root: str) -> DataFrame:
    """Record keys outside the candle fields, to watch the market API for schema drift."""
    return extra_keys_of(read_table(spark, root, "price_responses"))


def batch_candles(records: DataFrame) -> DataFrame:
    """Records that belong in bronze: those with a day."""
    return records.where(F.col("fecha").isNotNull())


def _daily_winners(records: DataFrame) -> DataFrame:
    """Per pair and day, the silver values and request id of the record with greatest (time, request_id, position)."""
    values = F.struct(*[F.col(k).alias(v) for k, v in SILVER_NAMES.items()], "request_id")
    winner = F.max_by(values, F.struct("time", "request_id", "position"))
    return batch_candles(records).groupBy("pair", "fecha").agg(winner.alias("w")).select("pair", "fecha", "w.*")


def silver_candles(records: DataFrame) -> DataFrame:
    """One candle per pair and day: the record with the greatest (time, request_id, position)."""
    return _daily_winners(records).drop("request_id")


# --- loads ---------------------------------------------------------------------------------


@dataclass
class CandleLoad:
    rows: int
    failed: DataFrame


def parsed_batch(landed: DataFrame, strict: bool = False) -> DataFrame:
    """The typed records of a landed batch, parsed once and stored for everything built from them."""
    return stage(landed.sparkSession, batch_records_of(landed, strict), "candle_batch")


def failed_responses(batch: DataFrame) -> DataFrame:
    """Responses of a parsed batch that are API errors or malformed, with their messages."""
    failed = batch.where(F.col("status").isin(ERROR, FORMAT_ERROR))
    return failed.select("request_id", "pair", F.to_date("fetched_at").alias("fetched_on"), "status", "message")


def write_bronze(batch: DataFrame, path: str) -> int:
    """Replace the (pair, day) partitions of candle bronze that a parsed batch has records for."""
    return replace_partitions(batch_candles(batch).select(*BRONZE_SCHEMA.fieldNames()), path, ["pair", "fecha"])


def write_silver(batch: DataFrame, path: str) -> int:
    """Replace the silver (pair, day) partitions that a parsed batch has records for."""
    return replace_partitions(silver_candles(batch), path, ["pair", "fecha"])


def load_candle_bronze(landed: DataFrame, bronze_path: str, strict: bool = False) -> CandleLoad:
    """Replace the (pair, day) partitions of stored candle bronze touched by a landed batch.

    Failed responses add nothing and are returned in ``failed``; with ``strict`` the first one
    fails the job before anything is written.
    """
    batch = parsed_batch(landed, strict)
    return CandleLoad(write_bronze(batch, bronze_path), failed_responses(batch))


def load_candle_silver(landed: DataFrame, silver_path: str, strict: bool = False) -> CandleLoad:
    """Replace the silver (pair, day) partitions built from the same landed batch."""
    batch = parsed_batch(landed, strict)
    return CandleLoad(write_silver(batch, silver_path), failed_responses(batch))


def load_candles(landed: DataFrame, bronze_path: str, silver_path: str, failures_path: str, strict: bool = False) -> DataFrame:
    """Write bronze, silver and the failed responses of one landed batch, which is parsed once.

    Returns a row per response: its records, how many went to bronze, how many have no day, and how
    many silver rows come from it. Failures are kept by request id, so running a batch again changes
    no table.
    """
    batch = parsed_batch(landed, strict)
    write_bronze(batch, bronze_path)
    write_silver(batch, silver_path)
    merge_keyed(landed.sparkSession, failed_responses(batch), failures_path, FAILURE_SCHEMA, ["request_id"], "fetched_on")
    dated = F.col("fecha").isNotNull()
    each = batch.groupBy("request_id", "pair", "status", "records").agg(
        F.count_if(dated).cast("int").alias("bronze_rows"), F.count_if(F.col("position").isNotNull() & ~dated).cast("int").alias("undated_rows")
    )
    won = _daily_winners(batch).groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("silver_rows"))
    return each.join(won, "request_id", "left").select(*each.columns, F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"))


def candle_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole candle ingestion on the landed batch, over stored history: what each response contributed."""
    use_utc(spark)
    base = run_dir(spark, "candle_load")
    history = read_table(spark, root, "candle_history").select(*BRONZE_SCHEMA.fieldNames())
    replace_partitions(history, f"{base}/bronze", ["pair", "fecha"])
    return load_candles(read_table(spark, root, "price_responses"), f"{base}/bronze", f"{base}/silver", f"{base}/failures")


def candle_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored candles after merging the landed batch into the stored history."""
    use_utc(spark)
    store = run_dir(spark, "candle_bronze")
    history = read_table(spark, root, "candle_history").select(*BRONZE_SCHEMA.fieldNames())
    replace_partitions(history, store, ["pair", "fecha"])
    load_candle_bronze(read_table(spark, root, "price_responses"), store)
    return read_stored(spark, store, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def candle_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily candles from the landed batch, written by (pair, day) and read back."""
    use_utc(spark)
    store = run_dir(spark, "candle_silver")
    load_candle_silver(read_table(spark, root, "price_responses"), store)
    return read_stored(spark, store, SILVER_SCHEMA).select(*SILVER_SCHEMA.fieldNames())


# --- reports on daily candles --------------------------------------------------------------


def _silver(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return silver_candles(candle_records_of(read_table(spark, root, "price_responses")))


def _day_number(c: str = "fecha"):
    return F.unix_date(F.col(c))


def daily_returns_of(silver: DataFrame) -> DataFrame:
    """Close-to-close returns between consecutive calendar days with closes."""
    w = Window.partitionBy("pair").orderBy("fecha")
    s = silver.select(
        "pair",
        "fecha",
        F.col("precio_cierre").alias("close"),
        F.lag("fecha").over(w).alias("pf"),
        F.lag("precio_cierre").over(w).alias("prev_close"),
    )
    s = s.where(
        (F.col("pf") == F.date_sub("fecha", 1))
        & F.col("close").isNotNull()
        & F.col("prev_close").isNotNull()
        & (F.col("prev_close") != 0)
    )
    ratio = F.col("close") / F.col("prev_close")
    return s.select(
        "pair",
        "fecha",
        "prev_close",
        "close",
        (ratio - 1).alias("simple_return"),
        F.when((ratio > 0) & ~F.isnan(ratio), F.ln(ratio)).alias("log_return"),
    )


def candle_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day close returns per pair from the cleaned daily candles."""
    return daily_returns_of(_silver(spark, root))


def moving_average_of(silver: DataFrame, days: int = 7) -> DataFrame:
    """Mean close over the last ``days`` calendar days per pair; missing days are skipped."""
    closes = silver.where(F.col("precio_cierre").isNotNull())
    w = Window.partitionBy("pair").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return closes.select(
        "pair",
        "fecha",
        F.count("precio_cierre").over(w).cast("int").alias("days"),
        F.avg("precio_cierre").over(w).alias(f"avg_close_{days}d"),
    )


def candle_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of the daily close per pair."""
    return moving_average_of(_silver(spark, root), 7)


def volatility_of(silver: DataFrame, days: int = 30, min_returns: int = 20) -> DataFrame:
    """Sample deviation of daily returns over ``days`` calendar days, where enough returns exist."""
    r = daily_returns_of(silver)
    w = Window.partitionBy("pair").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    out = r.select(
        "pair",
        "fecha",
        F.count("simple_return").over(w).cast("int").alias("returns"),
        F.stddev_samp("simple_return").over(w).alias("volatility"),
    )
    return out.where(F.col("returns") >= min_returns)


def candle_volatility_30d(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 30-day volatility of daily returns per pair."""
    return volatility_of(_silver(spark, root))


def weekly_summary_of(silver: DataFrame) -> DataFrame:
    """Monday-to-Sunday candles per pair: first and last close, high, low, volume."""
    has_close = F.col("precio_cierre").isNotNull()
    return silver.groupBy("pair", week_start(F.col("fecha")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min_by("precio_cierre", F.when(has_close, F.col("fecha"))).alias("first_close"),
        F.max_by("precio_cierre", F.when(has_close, F.col("fecha"))).alias("last_close"),
        F.max("maximo").alias("high"),
        F.min("minimo").alias("low"),
        F.sum("volumen_btc").alias("volume"),
    )


def candle_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly candles per pair from the cleaned daily candles."""
    return weekly_summary_of(_silver(spark, root))


def missing_days_of(silver: DataFrame) -> DataFrame:
    """Calendar days strictly inside each pair's first..last day that have no candle."""
    span = silver.groupBy("pair").agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    inside = span.where(F.datediff("hi", "lo") > 1).select(
        "pair", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("fecha")
    )
    return inside.join(silver.select("pair", "fecha"), ["pair", "fecha"], "left_anti")


def candle_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days without a candle inside each pair's landed range."""
    return missing_days_of(_silver(spark, root))


def _ok(*cols: str):
    cond = None
    for c in cols:
        x = F.col(c).isNotNull() & ~F.isnan(c)
        cond = x if cond is None else cond & x
    return cond


def integrity_rules() -> dict:
    """Validation rules over a candle record, with the condition that breaks each."""
    return {
        "low_above_high": _ok("low", "high") & (F.col("low") > F.col("high")),
        "close_outside": _ok("close", "low", "high")
        & ((F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
        "open_outside": _ok("open", "low", "high")
        & ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))),
        "negative_volume": F.coalesce(_ok("volumefrom") & (F.col("volumefrom") < 0), F.lit(False))
        | F.coalesce(_ok("volumeto") & (F.col("volumeto") < 0), F.lit(False)),
        "nan_value": F.lit(False),
    }


def integrity_violations_of(records: DataFrame) -> DataFrame:
    """One row per candle record and broken price or volume rule."""
    rules = integrity_rules()
    nan_any = None
    for c in ["close", "high", "low", "open", "volumefrom", "volumeto"]:
        x = F.coalesce(F.isnan(c), F.lit(False))
        nan_any = x if nan_any is None else nan_any | x
    rules["nan_value"] = nan_any
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    recs = batch_candles(records)
    return recs.select("request_id", "position", "pair", "fecha", F.explode(broken).alias("rule"))


def candle_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Candle records that break a price relation, have a negative volume or hold NaN."""
    use_utc(spark)
    return integrity_violations_of(candle_records_of(read_table(spark, root, "price_responses")))


def revisions_of(records: DataFrame) -> DataFrame:
    """Days whose close was reported with more than one value across responses."""
    recs = batch_candles(records)
    return (
        recs.groupBy("pair", "fecha")
        .agg(
            F.count_distinct("request_id").cast("int").alias("responses"),
            F.count_distinct("close").cast("int").alias("closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("closes") > 1)
        .withColumn("spread", F.col("max_close") - F.col("min_close"))
    )


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Days whose close the market API reported with different values."""
    use_utc(spark)
    return revisions_of(candle_records_of(read_table(spark, root, "price_responses")))


def max_drawdown_of(silver: DataFrame) -> DataFrame:
    """Greatest fall from a running peak of the daily close, with its peak and trough days."""
    closes = silver.where(
        F.col("precio_cierre").isNotNull() & ~F.isnan("precio_cierre") & (F.col("precio_cierre") > 0)
    ).select("pair", "fecha", F.col("precio_cierre").alias("close"))
    run = Window.partitionBy("pair").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    s = closes.withColumn("peak", F.max("close").over(run)).withColumn(
        "drawdown", 1 - F.col("close") / F.col("peak")
    )
    trough = s.groupBy("pair").agg(
        F.min(F.struct((-F.col("drawdown")).alias("neg"), F.col("fecha"), F.col("peak"))).alias("t")
    ).select(
        "pair",
        (-F.col("t.neg")).alias("max_drawdown"),
        F.col("t.fecha").alias("trough_date"),
        F.col("t.peak").alias("peak_close"),
    )
    peaks = s.join(trough, "pair").where(
        (F.col("fecha") <= F.col("trough_date")) & (F.col("close") == F.col("peak_close"))
    )
    peak_day = peaks.groupBy("pair").agg(F.min("fecha").alias("peak_date"))
    return trough.join(peak_day, "pair").select("pair", "max_drawdown", "peak_date", "trough_date")


def candle_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of the daily close per pair."""
    return max_drawdown_of(_silver(spark, root))


# --- correlation between every two pairs ---------------------------------------------------

CORRELATION_SCHEMA = "pair_a string, pair_b string, days int, correlation double"


def _block_correlations(min_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot(index="fecha", columns="pair", values="r")
        held = pdf.assign(r=1).pivot(index="fecha", columns="pair", values="r").notna()  # a NaN return is one too
        blocks = pdf.drop_duplicates("pair").set_index("pair")["block"]
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        left = sorted(p for p in wide.columns if blocks[p] == lo)
        right = sorted(p for p in wide.columns if blocks[p] == hi)
        out = []
        for a in left:
            xa = wide[a].to_numpy()
            for b in right:
                if lo == hi and not a < b:
                    continue
                pa, pb = (a, b) if a < b else (b, a)
                xb = wide[b].to_numpy()
                m = (held[a] & held[b]).to_numpy()
                n = int(m.sum())
                if n < min_days:
                    continue
                x, y = xa[m], xb[m]
                dx, dy = x - x.mean(), y - y.mean()
                sxx, syy = float((dx * dx).sum()), float((dy * dy).sum())
                if np.all(x == x[0]) or np.all(y == y[0]) or sxx == 0.0 or syy == 0.0:
                    corr = None
                else:
                    corr = float((dx * dy).sum() / np.sqrt(sxx * syy))
                out.append((pa, pb, n, corr))
        return pd.DataFrame(out, columns=["pair_a", "pair_b", "days", "correlation"])

    return run


def return_correlation_of(silver: DataFrame, min_days: int = 30, block_size: int = 64) -> DataFrame:
    """Pearson correlation of daily returns for every two pairs over their common days.

    Pairs are hashed into blocks of about ``block_size``; each task receives the returns of
    two blocks and correlates every pair across them on the executor. Work and output grow
    with the square of the number of pairs, which is what the report asks for, but no task
    holds more than two blocks' daily series, and no per-day join of all pairs is formed.
    """
    r = daily_returns_of(silver).where(F.col("simple_return").isNotNull())
    r = r.select("pair", F.unix_date("fecha").alias("fecha"), F.col("simple_return").alias("r"))
    pairs = r.select("pair").distinct().count()
    blocks = max(1, -(-pairs // block_size))
    r = r.withColumn("block", F.pmod(F.xxhash64("pair"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    fan = r.select("*", other)
    fan = fan.withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
    # Each row of a block lands once in every (lo, hi) group that includes its block.
    return fan.groupBy("lo", "hi").applyInPandas(_block_correlations(min_days), CORRELATION_SCHEMA)


def pair_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every two pairs over their common days."""
    return return_correlation_of(_silver(spark, root))


def history_reconciliation_of(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Days held both in stored candles and in a landed batch, with how far their closes differ.

    The batch side is the silver winner per (pair, day); the stored side may hold a partial
    and a final candle for a day, so its close range is compared. Both sides are aggregated to
    one row per (pair, day) before the join.
    """
    stored = history.where(F.col("fecha").isNotNull()).groupBy("pair", "fecha").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("close").alias("stored_min_close"),
        F.max("close").alias("stored_max_close"),
    )
    batch = silver_candles(candle_records_of(landed)).select("pair", "fecha", F.col("precio_cierre").alias("landed_close"))
    j = stored.join(batch, ["pair", "fecha"])
    diff = F.greatest(
        F.abs(F.col("landed_close") - F.col("stored_min_close")), F.abs(F.col("landed_close") - F.col("stored_max_close"))
    )
    return j.select("pair", "fecha", "stored_rows", "stored_min_close", "stored_max_close", "landed_close", diff.alias("max_abs_diff"))


def candle_history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored candle days that the landed batch also holds, with their close differences."""
    use_utc(spark)
    return history_reconciliation_of(read_table(spark, root, "candle_history"), read_table(spark, root, "price_responses"))
