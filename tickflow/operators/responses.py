"""Parsing of the price service's JSON responses into prices and topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import evaluate_once
from tickflow.functions.numbers import is_finite, parse_number
from tickflow.functions.times import format_epoch

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_bodies(responses: DataFrame, price_type: str) -> DataFrame:
    """Add `is_object` (whether the body is exactly one JSON object) and `member` (its price field).

    Spark's parser ignores content after the first value. To detect it, the body is wrapped in an
    array, followed by a sentinel (its hash) that is the second item only without trailing content.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"price":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_body, f"array<struct<price: {price_type}>>", _STRICT_JSON_OPTIONS
    )

    body = F.get("items", 0)
    sentinel_item = F.get("items", 1)
    is_object = body.isNotNull() & sentinel_item["price"].try_cast("string").eqNullSafe(
        sentinel
    )
    return (
        responses.select("*", evaluate_once(items=items))
        .select("*", evaluate_once(is_object=is_object, member=body["price"]))
        .drop("items")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's `price`, setting `outcome` to "ok" or the failure reason."""
    bodies = _parse_bodies(responses, "string")
    parsed_price = F.col("number")
    outcome = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "no_body")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("member").isNull(), "no_price")
        .when(is_finite(parsed_price), "ok")
        .otherwise("bad_price")
    )
    return (
        bodies.select("*", evaluate_once(number=parse_number(F.col("member"))))
        .withColumn("outcome", outcome)
        .withColumn("price", F.when(has_price(), parsed_price))
        .select("poll_id", "polled_at", "symbol", "outcome", "price")
    )


def has_price() -> Column:
    """Return whether a parsed response has a valid price."""
    return F.col("outcome") == "ok"


def tick_messages(responses: DataFrame) -> DataFrame:
    """Convert responses to topic messages, with a null payload unless the price is a JSON string.

    The price text is passed through as is; consumers are responsible for validating it.
    """
    bodies = _parse_bodies(responses, "variant")
    has_string_price = F.col("is_object") & (F.schema_of_variant("member") == "STRING")
    line = F.concat_ws(
        ",", format_epoch("polled_at"), "symbol", F.col("member").cast("string")
    )
    return bodies.select(
        F.col("poll_id").alias("msg_id"),
        F.col("polled_at").alias("arrived_at"),
        F.col("symbol").alias("msg_key"),
        evaluate_once(payload=F.when(has_string_price, line.cast("binary"))),
    )
