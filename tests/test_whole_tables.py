"""Tables of several files, late feed lines, competing writers and values that end in a line break."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox import catalog
from farebox.functions import text
from farebox.plans import ingest
from farebox.sources.store import TripStore
from farebox.sources.tables import read_tables

from compare import normalized


@pytest.fixture(scope="module")
def in_parts(spark, data_root):
    """The smallest tables, each stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name, table in read_tables(spark, f"{data_root}/sf0.001").as_dict().items():
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_many_files(spark, sf0001, in_parts):
    monthly = catalog.monthly_summary_build(spark, sf0001)
    streamed = catalog.rider_month_stream(spark, in_parts)
    assert normalized(streamed.collect()) == normalized(monthly.select(*streamed.columns).collect())
    routes = catalog.route_totals_stream(spark, in_parts)
    assert normalized(routes.collect()) == normalized(catalog.route_totals_stream(spark, sf0001).collect()) != []
    fed = catalog.feed_stream_ingest(spark, in_parts)
    assert normalized(fed.collect()) == normalized(catalog.trip_feed_ingest(spark, sf0001).select(*fed.columns).collect()) != []


def test_late_lines_are_quarantined(spark, sf0001):
    store, t = catalog._new_store(spark, sf0001)
    dimensions = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    accepted = ingest.ingest_feed(catalog._new_store(spark, sf0001)[0], t.trip_feed, dimensions).where("accepted").first()["batch_id"]
    lines = t.trip_feed.where(F.col("batch_id") == accepted)
    early, late = lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1")
    before = store.read("trips").count()
    ingest.ingest_feed(store, early, dimensions)
    for _ in range(2):  # a replay changes nothing
        ingest.ingest_feed(store, late, dimensions)
    assert store.read("trips").count() - before + store.read("quarantine").count() == lines.count()


def test_late_lines_with_a_known_trip_id_or_line_number_are_quarantined(spark, sf0001):
    store, t = catalog._new_store(spark, sf0001)
    dimensions = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    accepted = ingest.ingest_feed(store, t.trip_feed, dimensions).where("accepted").first()["batch_id"]
    line = t.trip_feed.where(F.col("batch_id") == accepted).orderBy("line_no").limit(1)
    stored = str(t.trips.first()["trip_id"])
    # made up for the test: a further line that reuses a stored trip's id, and another line of a known number
    late = line.withColumns({"line_no": F.lit(100_000), "trip_id": F.lit(stored)}).union(line.withColumn("fare_paid", F.lit("0.01")))
    before = store.read("quarantine").count()
    for _ in range(2):  # a replay changes nothing
        ingest.ingest_feed(store, t.trip_feed.union(late), dimensions)
        assert store.read("quarantine").count() == before + 2


def test_second_of_two_writers_fails(spark, sf0001):
    store, _ = catalog._new_store(spark, sf0001)
    one, two = TripStore(spark, store.root), TripStore(spark, store.root)
    paths = one.paths("trips"), two.paths("trips")
    assert paths[0] == paths[1]
    one.commit(info={"job": "one"})
    with pytest.raises(RuntimeError, match="run this one again"):
        two.commit(info={"job": "two"})
    two.begin()
    two.commit(info={"job": "two"})


def test_line_breaks_are_not_part_of_values(spark):
    made = spark.createDataFrame([("7\n", "2024-01-02\n"), ("7\r", "2024-01-02\r\n"), (" 7 ", "2024-01-02")], "n string, d string")
    rows = made.select(text.feed_id(F.col("n")), text.feed_decimal(F.col("n")).cast("int"), text.feed_date(F.col("d")).cast("string")).collect()
    assert [tuple(r) for r in rows] == [(None,) * 3, (None,) * 3, (7, 7, "2024-01-02")]
