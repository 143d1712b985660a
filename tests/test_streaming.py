"""Streaming maintenance: equal to batch results, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import summaries
from farebox.plans import ingest, maintenance
from farebox.sources import streams
from farebox.sources.store import TripStore
from farebox.sources.tables import read_tables
from farebox.streaming.feed import stream_feed
from farebox.streaming.summaries import maintain_summaries, merge_trip_batch

from compare import normalized


def _split(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, as successive loads would arrive."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, src_dir, dest, name):
    """Move one written file into the watched folder under ``name``."""
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    data = open(os.path.join(src_dir, files[0]), "rb").read()
    with open(os.path.join(dest, name), "wb") as out:
        out.write(data)


def _empty_store(spark):
    store = TripStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.commit({}, {"job": "create"})
    return store


def test_rider_month_stream_survives_restart_and_copies(spark, sf0001):
    t = read_tables(spark, sf0001)
    scratch = tempfile.mkdtemp(prefix="stream-in-")
    parts = _split(t.trips, [F.col("created_at").asc_nulls_last(), "trip_id"], 4, scratch)
    watched = tempfile.mkdtemp(prefix="watched-")
    store = _empty_store(spark)
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    _arrive(spark, parts[0], watched, "trips-1.parquet")
    _arrive(spark, parts[1], watched, "trips-2.parquet")
    stream = streams.table_stream(spark, watched, "trips", max_files_per_trigger=1)
    maintain_summaries(stream, store, t.transit_routes, t.travel_modes, ckpt).awaitTermination()
    # later loads arrive, one of them a second copy of an earlier file
    _arrive(spark, parts[2], watched, "trips-3.parquet")
    _arrive(spark, parts[1], watched, "trips-2-again.parquet")
    _arrive(spark, parts[3], watched, "trips-4.parquet")
    stream = streams.table_stream(spark, watched, "trips", max_files_per_trigger=1)
    maintain_summaries(stream, store, t.transit_routes, t.travel_modes, ckpt).awaitTermination()

    trips = read_tables(spark, sf0001).trips
    want = summaries.monthly_summary_build(trips, t.transit_routes, t.travel_modes).drop("last_updated")
    got = store.read("rider_months").drop("last_updated")
    assert normalized(got.collect()) == normalized(want.collect())
    want_routes = summaries.route_summary_build(trips).drop("last_updated")
    got_routes = store.read("route_state").select(*want_routes.columns)
    assert normalized(got_routes.collect()) == normalized(want_routes.collect())


def test_replayed_micro_batch_counts_once(spark, sf0001):
    t = read_tables(spark, sf0001)
    store = _empty_store(spark)
    batch = t.trips.where(F.col("trip_date") < F.lit("2024-01-01"))
    first = merge_trip_batch(store, batch, t.transit_routes, t.travel_modes)
    again = merge_trip_batch(store, batch, t.transit_routes, t.travel_modes)
    assert first == batch.select("trip_id").distinct().count()
    assert again == 0
    want = summaries.monthly_summary_build(batch, t.transit_routes, t.travel_modes).drop("last_updated")
    got = store.read("rider_months").drop("last_updated")
    assert normalized(got.collect()) == normalized(want.collect())


def test_feed_stream_equals_batch_ingest_across_restart(spark, sf0001):
    t = read_tables(spark, sf0001)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    batch_store = maintenance.create_store(
        spark, tempfile.mkdtemp(prefix="batch-") + "/s",
        t.trips, t.transit_routes, t.travel_modes,
    )
    want = ingest.ingest_feed(batch_store, t.trip_feed, dims).select("batch_id", "accepted", "trips_written")

    scratch = tempfile.mkdtemp(prefix="feed-in-")
    # a feed batch is one inbound file, so files split the feed between batches
    ids = t.trip_feed.select("batch_id").distinct()
    ids = ids.withColumn("_part", F.ntile(3).over(Window.orderBy("batch_id")))
    parts = []
    for i in range(1, 4):
        path = os.path.join(scratch, f"part-{i}")
        t.trip_feed.join(ids.where(F.col("_part") == i), "batch_id", "left_semi").coalesce(1).write.parquet(path)
        parts.append(path)
    watched = tempfile.mkdtemp(prefix="watched-feed-")
    store = maintenance.create_store(
        spark, tempfile.mkdtemp(prefix="stream-") + "/s",
        t.trips, t.transit_routes, t.travel_modes,
    )
    ckpt = tempfile.mkdtemp(prefix="ckpt-feed-")
    _arrive(spark, parts[0], watched, "trip_feed-1.parquet")
    stream_feed(streams.table_stream(spark, watched, "trip_feed", max_files_per_trigger=1), store, dims, ckpt).awaitTermination()
    _arrive(spark, parts[1], watched, "trip_feed-2.parquet")
    _arrive(spark, parts[2], watched, "trip_feed-3.parquet")
    stream_feed(streams.table_stream(spark, watched, "trip_feed", max_files_per_trigger=1), store, dims, ckpt).awaitTermination()
    got = store.read("batches").select("batch_id", "accepted", "trips_written")
    assert normalized(got.collect()) == normalized(want.collect())
    assert store.read("trips").count() == batch_store.read("trips").count()
