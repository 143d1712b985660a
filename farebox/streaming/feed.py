"""Ingest the inbound trip feed as a stream.

Each micro-batch of feed lines goes through ``ingest_feed``: batches are
decided in batch_id order, accepted ones appended to the trip store with
their summaries, rejected ones quarantined, all in one commit.  Batch ids
already committed are skipped, so a micro-batch replayed after a restart
neither loses nor repeats a batch.  No watermark: old trips are accepted
like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.ingest import ingest_feed
from farebox.sources.store import TripStore


def stream_feed(
    feed_stream: DataFrame,
    store: TripStore,
    dimensions: Mapping[str, DataFrame],
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that ingests every micro-batch of
    ``feed_stream`` into ``store``."""

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        ingest_feed(store, batch, dimensions)

    writer = feed_stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
