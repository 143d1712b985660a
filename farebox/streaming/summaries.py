"""Keep rider-month and route summaries current while trips arrive.

Each micro-batch is merged into the trip store by ``foreachBatch``:
repeated rows are collapsed, trips already in the store are dropped (so a
trip arriving twice, or a micro-batch replayed after a restart, counts
once), the new trips are appended and their aggregates merged into the
summaries, all in one store commit.  No watermark is used: a late trip
updates its own old month.  Progress is kept in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.quality import stored_trip_ids
from farebox.plans.merge import ROUTES, RIDER_MONTHS, append_and_merge
from farebox.sources.store import MONTHLY_TABLES, TripStore



def unseen_trips(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct trips of ``batch`` whose trip_id is not yet stored.

    The stored side is only scanned for the batch's ids (see
    ``stored_trip_ids``), so the store is never shuffled for a small batch.
    Copies meet by trip_id, where stored ids are looked up as well."""
    fresh = batch.repartition("trip_id").distinct()
    known = stored_trip_ids(stored, batch.select(F.col("trip_id").alias("_id")))
    return fresh.join(known, fresh["trip_id"] == known["_id"], "left_anti")


def merge_trip_batch(
    store: TripStore,
    batch: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    keep: Sequence[str] = (RIDER_MONTHS, ROUTES),
    now=None,
    info: dict | None = None,
) -> int:
    """Append the unseen trips of ``batch`` to the store and merge them into
    the chosen summaries in one commit.  A copy of a trip has the same trip
    date, so only the stored months the batch falls in are checked for
    trips already seen.  Returns the number of new trips."""
    store.begin()
    key = MONTHLY_TABLES["trips"]()
    months = [r[0] for r in batch.select(key.alias("k")).distinct().collect()]
    new = unseen_trips(batch, store.read_months("trips", months))
    # Spark merges the partitions of a small batch, so each month gets few files without another shuffle.
    changes, count = append_and_merge(store, new, routes, modes, keep, now, gather=False)
    if count == 0:
        return 0
    store.commit(changes.get("tables"), {"job": "stream", **(info or {})}, month_updates=changes.get("month_updates"))
    return count


def maintain_summaries(
    trip_stream: DataFrame,
    store: TripStore,
    routes: DataFrame,
    modes: DataFrame,
    checkpoint: str,
    keep: Sequence[str] = (RIDER_MONTHS, ROUTES),
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges every micro-batch of
    ``trip_stream`` into ``store``.  With ``available_now`` it processes
    what has arrived and stops; otherwise it keeps running."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_trip_batch(store, batch, routes, modes, keep, info={"epoch": int(epoch_id)})

    writer = trip_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
