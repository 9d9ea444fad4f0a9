"""From raw scoring messages to a typed, dated feature table.

A *deliveries* table has ``request_id``, ``received_at`` and ``payload``, a JSON text of the form
``{"applied_on": "yyyy-MM-dd", "product": text, "features": {name: number}}``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, when

from featurewatch.functions.columns import elements, require_columns
from featurewatch.functions.variants import json_numbers, json_text, object_schema
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.json_documents import with_json_object
from featurewatch.sources.scratch import pin

Result = TypeVar("Result")

OK = "ok"
REJECTION_REASONS = ("bad_json", "bad_date", "no_features")
# Exactly yyyy-MM-dd, from the year 1. A cast alone would also take "2025-1-5" or a trailing time.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


@dataclass(frozen=True)
class ParsedRequests:
    """Scoring requests after parsing.

    Attributes:
        rows: one row per request. ``status`` is ok, bad_json, bad_date or no_features. Only ok rows
            have their date, product and features, and only the others keep their ``payload``.
    """

    rows: DataFrame

    def pinned(self) -> ParsedRequests:
        """The same requests parsed once, now, for callers that use several views."""
        return ParsedRequests(pin(self.rows))

    def read_once(
        self, action: Callable[[DataFrame], Result]
    ) -> tuple[Result, dict[str, int]]:
        """What ``action`` makes of the accepted requests, and how many others its scan met, by reason.

        Nothing is stored. ``action`` must read the table before it returns, since the counts wait for that.
        """
        seen = Observation()
        counts = [
            count_if(col("status") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ]
        result = action(ParsedRequests(self.rows.observe(seen, *counts)).accepted())
        try:
            return result, {
                reason: count for reason, count in seen.get.items() if count
            }
        except Py4JJavaError:
            # With no request accepted, adaptive execution drops the empty stage and its counts with it.
            return result, dict(self.left_out().collect())

    def accepted(self) -> DataFrame:
        """The feature table: ``request_id``, ``applied_on``, ``product`` and the features."""
        return self.rows.filter(col("status") == OK).drop(
            "received_at", "status", "payload"
        )

    def quarantined(self) -> DataFrame:
        """The other requests, with their ``payload`` and the ``reason``."""
        return self.rows.filter(col("status") != OK).select(
            "request_id", "payload", col("status").alias("reason")
        )

    def left_out(self) -> DataFrame:
        """``n_requests`` per ``reason`` for quarantine."""
        return (
            self.quarantined().groupBy("reason").agg(F.count("*").alias("n_requests"))
        )


def parse_requests(deliveries: DataFrame, features: Sequence[str]) -> ParsedRequests:
    """Parse each request's earliest delivery; retries add nothing.

    A feature that is absent or not a JSON number is null.
    """
    require_columns(deliveries, ["request_id", "received_at", "payload"])
    earliest = first_per_key(deliveries, ["request_id"], [asc("received_at")])
    schema = object_schema(
        ["applied_on", "product"], {"features": object_schema(features)}
    )

    message = col("_message")
    day_text = json_text(message["applied_on"])
    status = (
        when(message.isNull(), "bad_json")
        .when(col("_day").isNull(), "bad_date")
        .when(message["features"].isNull(), "no_features")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    return ParsedRequests(
        with_json_object(earliest, "payload", schema, "_message")
        .withColumn(
            "_day", when(day_text.rlike(ISO_DATE_PATTERN), day_text.try_cast("date"))
        )
        .withColumn("status", status)
        .withColumn("_message", when(is_ok, message))
        .withColumn(
            "_numbers", json_numbers([message["features"][name] for name in features])
        )
        .select(
            "request_id",
            "received_at",
            "status",
            when(is_ok, col("_day")).alias("applied_on"),
            json_text(message["product"]).alias("product"),
            *elements("_numbers", features),
            when(~is_ok, col("payload")).alias("payload"),
        )
    )
