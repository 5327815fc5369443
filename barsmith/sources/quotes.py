"""Decode landed quote-API responses into outcomes and bar rows.

A landed row is (response_id, ticker, requested_at, landed_at, status, body).
The body is parsed once into a VARIANT, Spark's binary JSON value, so every
check below reads the parsed value instead of re-parsing text, and no Python
runs per row. Malformed JSON parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import epoch_to_exchange_time
from barsmith.schemas import OHLCV

# Outcomes in the order they are tested; the first that matches wins.
OUTCOMES = [
    "transport_error",
    "auth_error",
    "rate_limited",
    "http_error",
    "bad_json",
    "no_results",
    "no_history",
    "empty_frame",
    "no_ohlcv",
    "bad_data",
    "ok",
]

# Error class of each failed outcome; ok has none.
ERROR_CLASS = {
    "transport_error": "general",
    "auth_error": "auth",
    "rate_limited": "general",
    "http_error": "general",
    "bad_json": "general",
    "no_results": "data",
    "no_history": "data",
    "empty_frame": "data",
    "no_ohlcv": "data",
    "bad_data": "data",
}

_OHLCV_KEYS = "array(" + ", ".join(f"'{k}'" for k in OHLCV) + ")"
# Variant types that hold a JSON number.
_NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _whole_number(v: str) -> str:
    """SQL test that the variant ``v`` holds a JSON number with no fraction that fits BIGINT."""
    return (
        f"(coalesce(schema_of_variant({v}) rlike '{_NUMERIC_VARIANT}', false) "
        f"AND try_variant_get({v}, '$', 'bigint') IS NOT NULL "
        f"AND try_variant_get({v}, '$', 'decimal(38,6)') = "
        f"floor(try_variant_get({v}, '$', 'decimal(38,6)')))"
    )


def parse_responses(df: DataFrame) -> DataFrame:
    """Add ``_json`` (the parsed body), ``_results``, ``_bars`` and ``_bar_maps``.

    ``_bars`` is ``results[0].historicalDataPrice`` as an array of variants,
    NULL when absent or not an array; ``_bar_maps`` holds each bar as a map of
    its keys, NULL for a bar that is not an object, so an absent key and a JSON
    null stay distinguishable.
    """
    return (
        df.withColumn("_json", F.expr("try_parse_json('[' || body || ']')"))
        # the parser stops after the first value; in brackets, anything after it is an error or a second element
        .withColumn("_json", F.expr("if(try_variant_get(_json, '$[1]', 'variant') IS NULL, try_variant_get(_json, '$[0]', 'variant'), NULL)"))
        .withColumn("_results", F.expr("try_variant_get(_json, '$.results', 'array<variant>')"))
        .withColumn(
            "_bars", F.expr("try_variant_get(_json, '$.results[0].historicalDataPrice', 'array<variant>')")
        )
        .withColumn("_bar_maps", F.expr("transform(_bars, b -> try_variant_get(b, '$', 'map<string,variant>'))"))
    )


def outcome_column() -> Column:
    """The outcome of a parsed response (see ``OUTCOMES``)."""
    status = F.col("status")
    has_ohlcv_key = f"exists(map_keys(m), k -> array_contains({_OHLCV_KEYS}, k))"
    return (
        F.when(status.isNull(), "transport_error")
        .when(status == 401, "auth_error")
        .when(status == 429, "rate_limited")
        .when(status >= 400, "http_error")
        .when(F.col("_json").isNull(), "bad_json")
        .when(F.coalesce(F.size("_results"), F.lit(0)) <= 0, "no_results")
        .when(F.coalesce(F.size("_bars"), F.lit(0)) <= 0, "no_history")
        .when(F.expr("forall(_bar_maps, m -> m IS NOT NULL AND size(m) = 0)"), "empty_frame")
        .when(~F.expr(f"exists(_bar_maps, m -> m IS NOT NULL AND {has_ohlcv_key})"), "no_ohlcv")
        .when(
            F.expr(
                "exists(_bar_maps, m -> m IS NULL OR NOT map_contains_key(m, 'date') OR NOT "
                + _whole_number("m['date']")
                + ")"
            ),
            "bad_data",
        )
        .otherwise("ok")
    )


def error_class_column(outcome: Column) -> Column:
    expr = None
    for name, cls in ERROR_CLASS.items():
        expr = (F.when(outcome == name, cls) if expr is None else expr.when(outcome == name, cls))
    return expr


def with_outcome(responses: DataFrame) -> DataFrame:
    """Responses, parsed, with their ``outcome``; copies of a response are not removed here.

    Bodies are never shuffled to remove copies: consumers de-duplicate their
    narrow results instead (or need not, when their merge is idempotent).
    """
    return parse_responses(responses).withColumn("outcome", outcome_column())


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every distinct response with exactly one outcome and its error class.

    A failure is a row, not an exception, so one bad ticker never stops the others.
    """
    narrow = with_outcome(responses).select(
        "response_id", "ticker", "requested_at", "outcome", error_class_column(F.col("outcome")).alias("error_class")
    )
    return narrow.dropDuplicates(["response_id"])


def bars_of_parsed(parsed: DataFrame, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Bar rows of the ``ok`` responses in a frame from ``with_outcome``.

    Only the first result is read; later results and keys other than the bar
    values are ignored. ``date`` is the exchange's wall-clock time. Rows are
    produced by a generator over the bars of ok responses rather than by a
    filter, so the optimizer cannot push the outcome test below the parse and
    evaluate the parse twice. With ``dedupe`` each (response_id, bar position)
    is kept once, which removes landed copies of a response.
    """
    keep = keep or ["response_id", "ticker", "requested_at"]
    ok_bars = F.when(F.col("outcome") == "ok", F.col("_bar_maps"))
    bars = parsed.select(*keep, F.posexplode(ok_bars).alias("_pos", "_m"))
    values = [F.expr(f"try_variant_get(_m['{k}'], '$', 'double')").alias(k) for k in OHLCV]
    epoch = F.expr("try_variant_get(_m['date'], '$', 'bigint')")
    out = bars.select(*keep, "_pos", epoch_to_exchange_time(epoch).alias("date"), *values)
    if dedupe:
        out = out.dropDuplicates(["response_id", "_pos"])
    return out.drop("_pos")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Each response with its outcome and ``bars``, an array of dated bar values that is NULL unless the outcome is ok.

    Everything that is needed of a body, so that jobs with several outputs can store
    this once instead of parsing, or keeping, the bodies for each.
    """
    values = F.transform(
        "_bar_maps",
        lambda m: F.struct(
            epoch_to_exchange_time(F.try_variant_get(m["date"], "$", "bigint")).alias("date"),
            *[F.try_variant_get(m[k], "$", "double").alias(k) for k in OHLCV],
        ),
    )
    parsed = with_outcome(responses).select("response_id", "ticker", "requested_at", "outcome", "_bar_maps")
    return parsed.withColumn("bars", F.when(F.col("outcome") == "ok", values)).drop("_bar_maps")


def decode_payloads(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Bar rows of every usable response: (response_id, ticker, requested_at, date, OHLCV).

    ``dedupe=False`` leaves bars of landed copies in place, for consumers whose
    merge is idempotent (latest-wins, distinct counts), and skips a shuffle.
    """
    return bars_of_parsed(with_outcome(responses), dedupe=dedupe)


def ohlcv_keys_present(responses: DataFrame) -> DataFrame:
    """For responses with a non-empty history: which bar values appear as keys, in OHLCV order."""
    parsed = parse_responses(responses)
    usable = F.col("_json").isNotNull() & (F.coalesce(F.size("_bars"), F.lit(0)) > 0)
    kept = F.expr(
        f"filter({_OHLCV_KEYS}, k -> exists(_bar_maps, m -> m IS NOT NULL AND map_contains_key(m, k)))"
    )
    row = F.struct(kept.alias("kept"), (F.size(kept) > 0).alias("has_ohlcv"))
    out = parsed.select("response_id", "ticker", F.inline(F.when(usable, F.array(row))))
    return out.dropDuplicates(["response_id"])


def bar_epochs(responses: DataFrame) -> DataFrame:
    """Distinct whole-number bar times (Unix seconds) in any parsed body, with exchange time."""
    parsed = parse_responses(responses)
    dates = parsed.select(F.explode("_bar_maps").alias("m")).filter(
        F.col("m").isNotNull() & F.expr("map_contains_key(m, 'date')")
    )
    whole = dates.filter(F.expr(_whole_number("m['date']"))).select(
        F.expr("try_variant_get(m['date'], '$', 'bigint')").alias("epoch_seconds")
    )
    return whole.distinct().select("epoch_seconds", epoch_to_exchange_time(F.col("epoch_seconds")).alias("local_time"))


def newest_change(decoded: DataFrame) -> DataFrame:
    """Per response of ``decode_responses``, the newest priced bar's ``date`` and its ``change`` since the bar before it.

    Bars without a close above 0 are passed over; of several with one date the largest close
    counts. ``change`` is NULL without two bars. Each response is judged by its own bars.
    """
    priced = F.transform(F.filter("bars", lambda b: b["close"] > 0), lambda b: F.struct(b["date"], b["close"]))
    bars = decoded.withColumn("_priced", F.sort_array(priced, asc=False)).withColumn("_newest", F.get("_priced", F.lit(0)))
    before = F.get(F.filter("_priced", lambda b: b["date"] < F.col("_newest.date")), F.lit(0))
    change = F.col("_newest.close") / before["close"] - 1
    return bars.select("response_id", "ticker", "requested_at", F.col("_newest.date").alias("date"), change.alias("change"))
