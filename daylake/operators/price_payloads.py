"""Taking landed market API responses apart: status, typed candle records, unknown keys.

Each payload is parsed once into a VARIANT on the executors; fields are then read with
``try_variant_get``, which keeps JSON types (a number versus numeric text) visible, so the
coercion rules can tell ``12.7`` (truncated to 12) from ``"12.7"`` (not an integer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.values import epoch_date, json_double, json_kind, json_long, json_text, trim_ws

# Fields of a stored candle, in stored order.
CANDLE_PRICE_FIELDS = ["close", "high", "low", "open", "volumefrom", "volumeto"]
CANDLE_LABEL_FIELDS = ["conversionType", "conversionSymbol"]
CANDLE_FIELDS = ["time", *CANDLE_PRICE_FIELDS, *CANDLE_LABEL_FIELDS]

# Text view of the label fields: a JSON number keeps the digits it was written with (``1861.0``).
LABEL = "struct<" + ",".join(f"{f}:string" for f in CANDLE_LABEL_FIELDS) + ">"
LABEL_VIEW = f"struct<Data:struct<Data:array<{LABEL}>>>"

OK, EMPTY, ERROR, FORMAT_ERROR = "ok", "empty", "error", "format_error"


def once_per_request(landed: DataFrame) -> DataFrame:
    """Landed rows with the same request id are copies; keep one.

    The de-duplication shuffles on the request id into the session's shuffle partition count
    and parsing runs after it. An explicit count keeps adaptive execution from merging the
    partitions of a small but parse-heavy landing into one task.
    """
    n = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return landed.repartition(n, "request_id").dropDuplicates(["request_id"])


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def with_status(responses: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``status``, ``message``, ``records`` and the parsed ``doc`` to each response.

    ``error``: top-level ``Response`` is the text ``Error``. ``format_error``: the payload is not
    a JSON object, or ``Data`` is an object whose ``Data`` key holds anything but a list (null
    included). ``ok``: ``Data.Data`` is a non-empty list. ``empty``: everything else.
    """
    # As the only element of a list, a payload followed by anything else fails to parse or
    # makes the list longer.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    alone = trim_ws(payload).startswith("{") & _get(F.col("doc"), "$[1]").isNull()
    df = responses.withColumn("doc", listed).withColumn("doc", F.when(alone, _get(F.col("doc"), "$[0]")))
    d = F.col("doc")
    # "$.Data.Data" only resolves when Data is an object holding that key, so no large
    # sub-document is rendered to learn its type.
    df = df.withColumn("data_rows", F.try_variant_get(d, "$.Data.Data", "array<variant>")).withColumn(
        "has_inner", _get(d, "$.Data.Data").isNotNull()
    )
    response = _get(d, "$.Response")
    is_error = (json_kind(response) == "string") & (F.try_variant_get(d, "$.Response", "string") == "Error")
    n = F.coalesce(F.size("data_rows"), F.lit(0))
    status = (
        F.when(d.isNull(), FORMAT_ERROR)
        .when(is_error, ERROR)
        .when(F.col("has_inner") & F.col("data_rows").isNull(), FORMAT_ERROR)
        .when(n > 0, OK)
        .otherwise(EMPTY)
    )
    message_v = _get(d, "$.Message")
    message = F.when(
        (F.col("status") == ERROR) & (json_kind(message_v) == "string"), F.try_variant_get(d, "$.Message", "string")
    )
    return (
        df.withColumn("status", status)
        .withColumn("message", message)
        .withColumn("records", F.when(F.col("status") == OK, n).otherwise(0).cast("int"))
        .drop("has_inner")
    )


def fail_on_bad(statused: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first error or malformed response it meets."""
    bad = F.col("status").isin(ERROR, FORMAT_ERROR)
    reason = F.concat(
        F.lit("market API response "),
        F.col("request_id").cast("string"),
        F.lit(" is "),
        F.col("status"),
        F.lit(": "),
        F.coalesce(F.col("message"), F.lit("unknown error from the market API")),
    )
    return statused.withColumn("status", F.when(bad, F.raise_error(reason)).otherwise(F.col("status")))


def exploded_records(statused: DataFrame, keep: Sequence[str] = (), outer: bool = False) -> DataFrame:
    """One row per element of ``Data.Data`` of ok responses, with its 0-based position.

    Other responses explode to nothing inside the generator instead of being filtered out,
    so the optimizer has no filter to push below the parse and cannot parse twice. With
    ``outer`` they give one row with a null position. ``keep`` names columns to carry along.
    """
    # a list with anything but objects has no such view, so there each record is read on its own
    texts = F.from_json("payload", "struct<Data:struct<Data:array<string>>>")["Data"]["Data"]
    one_by_one = F.transform(texts, lambda t: F.from_json(t, LABEL))
    labels = F.coalesce(F.from_json("payload", LABEL_VIEW)["Data"]["Data"], one_by_one, F.array().cast(f"array<{LABEL}>"))
    arr = F.when(F.col("status") == OK, F.arrays_zip(F.col("data_rows").alias("rec"), labels.alias("labels")))
    explode = F.posexplode_outer if outer else F.posexplode
    rows = statused.select("request_id", "pair", "fetched_at", *keep, explode(arr).alias("position", "z"))
    return rows.select("request_id", "pair", "fetched_at", *keep, "position", F.col("z.rec").alias("rec"), F.col("z.labels").alias("labels"))


def typed_records(exploded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Coerce each loose record into the nine candle fields, never dropping a record."""
    r = F.col("rec")
    numeric = ["time", *CANDLE_PRICE_FIELDS]
    # Each field's value and JSON text get their own columns, so each is rendered once.
    parts = exploded.select(
        "request_id",
        "pair",
        *keep,
        "position",
        "labels",
        *[_get(r, f"$.{f}").alias(f"v_{f}") for f in CANDLE_FIELDS],
    ).select("*", *[F.to_json(F.col(f"v_{f}")).alias(f"j_{f}") for f in numeric])
    cols = [json_long(F.col("v_time"), F.col("j_time")).alias("time")]
    cols += [json_double(F.col(f"v_{f}"), F.col(f"j_{f}")).alias(f) for f in CANDLE_PRICE_FIELDS]
    cols += [F.coalesce(F.col("labels")[f], json_text(F.col(f"v_{f}"))).alias(f) for f in CANDLE_LABEL_FIELDS]
    out = parts.select("request_id", "pair", *keep, F.col("position").cast("int").alias("position"), *cols)
    return out.withColumn("fecha", epoch_date("time"))


def batch_records_of(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Everything a load needs from a landed batch: typed records with their response's status.

    A response without records gives one row with a null ``position``. With ``strict`` the job fails on
    the first error or malformed response.
    """
    statused = with_status(once_per_request(landed))
    if strict:
        statused = fail_on_bad(statused)
    keep = ["fetched_at", "status", "message", "records"]
    return typed_records(exploded_records(statused, keep[1:], outer=True), keep)


def candle_records_of(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Typed candle rows of every ok response, one per record, with request id and position.

    With ``strict`` the job fails on the first error or malformed response instead.
    """
    statused = with_status(once_per_request(landed))
    if strict:
        statused = fail_on_bad(statused)
    return typed_records(exploded_records(statused))


def extra_keys_of(landed: DataFrame) -> DataFrame:
    """Record keys outside the candle fields: how many records and responses carry each."""
    ex = exploded_records(with_status(once_per_request(landed)))
    keys = F.map_keys(F.try_variant_get(F.col("rec"), "$", "map<string,variant>"))
    k = ex.select("request_id", F.explode(keys).alias("key_name"))
    k = k.where(~F.col("key_name").isin(*CANDLE_FIELDS))
    return k.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("request_id").alias("responses")
    )
