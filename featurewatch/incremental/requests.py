"""The stored feature table of scoring requests, with a quarantine for invalid messages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurewatch.incremental.base import StoredResult, filter_history_by_keys
from featurewatch.operators.joins import broadcast_if_small
from featurewatch.operators.requests import OK, parse_requests
from featurewatch.sources.store import Load

logger = logging.getLogger(__name__)


class StoredRequests(StoredResult):
    """Ingests loads of deliveries in arrival order and deduplicates requests, however late they are retried.

    Typed features are written to ``requests``, and invalid payloads with their reason to ``quarantine``.
    An out-of-order delivery, arriving in a later load than its own retry, changes neither table: it is
    logged as a warning and written to ``overtaken``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Sequence[str],
        **settings: object,
    ) -> None:
        super().__init__(spark, path, features=list(features), **settings)
        self.features = features

    def read(self) -> DataFrame:
        """Return the feature table of accepted requests."""
        return self.store.read("requests")

    def quarantine(self) -> DataFrame:
        """Return ``request_id``, ``payload`` and ``reason`` for rejected requests."""
        return self.store.read("quarantine")

    def statuses(self) -> DataFrame:
        """Return every request with its ``status``, including features for accepted requests."""
        rejected = self.quarantine().select("request_id", col("reason").alias("status"))
        accepted = self.store.read("requests").withColumn("status", lit(OK))
        return rejected.unionByName(accepted, allowMissingColumns=True)

    def _merge(self, load: Load, df: DataFrame) -> None:
        self._admit(load, df)

    def _admit(self, load: Load, deliveries: DataFrame) -> DataFrame:
        """Store new requests and return the accepted ones."""
        if self.store.has_table("arrivals"):
            deliveries = self._unseen(load, deliveries)
        parsed = parse_requests(deliveries, self.features).pinned()
        load.append(
            "arrivals",
            parsed.rows.select("request_id", col("received_at").alias("taken_at")),
            "request_id",
        )
        load.append("quarantine", parsed.quarantined())
        return load.append("requests", parsed.accepted())

    def _unseen(self, load: Load, deliveries: DataFrame) -> DataFrame:
        existing = broadcast_if_small(
            filter_history_by_keys(
                self.store.read("arrivals"), deliveries, "request_id"
            )
        )
        out_of_order = deliveries.join(existing, "request_id").filter(
            "received_at < taken_at"
        )
        if not out_of_order.isEmpty():
            n_rows = load.append("overtaken", out_of_order).count()
            logger.warning(
                "%d deliveries came after their own retries; see the table 'overtaken'",
                n_rows,
            )
        return deliveries.join(existing, "request_id", "anti")
