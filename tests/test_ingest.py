"""Feed ingestion against a sequential batch-by-batch model of the rules."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import reference_sql, summaries
from farebox.operators.feed import feed_violations, typed_feed_lines
from farebox.operators.quality import feed_unique_violations
from farebox.plans import ingest, maintenance
from farebox.session import work_dir
from farebox.sources.store import TripStore
from farebox.sources.tables import read_tables

from compare import duck, normalized


def sequential_decisions(folder: str) -> list[tuple]:
    """Walk the batches in id order as a single-threaded loader would."""
    con = duck(folder)
    bad = set(con.sql(reference_sql.load("feed_violations")).select("batch_id, line_no").fetchall())
    rows = con.sql(
        "SELECT batch_id, line_no, source_file, "
        "CASE WHEN regexp_full_match(trim(trip_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_id) AS BIGINT) END "
        "FROM trip_feed ORDER BY batch_id, line_no"
    ).fetchall()
    batches: dict[int, list] = {}
    for b, line, src, tid in rows:
        batches.setdefault(b, []).append((line, src, tid))
    seen: set[int] = set()
    out = []
    for b in sorted(batches):
        lines = batches[b]
        bad_lines = {line for line, _, tid in lines if (b, line) in bad or (tid is not None and tid in seen)}
        accepted = not bad_lines
        if accepted:
            seen.update(tid for _, _, tid in lines)
        src = max(s for _, s, _ in lines)
        out.append((b, src, len(lines), len(bad_lines), accepted, len(lines) if accepted else 0))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sequential_model(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = read_tables(spark, folder)
    root = os.path.join(work_dir(spark), f"ingest-{scale}")
    store = maintenance.create_store(spark, root, t.trips, t.transit_routes, t.travel_modes)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    got = ingest.ingest_feed(store, t.trip_feed, dims)
    want = sequential_decisions(folder)
    assert normalized(got.collect()) == normalized(want)

    # the store holds the original trips plus every accepted line, once
    accepted = got.where("accepted").select("batch_id")
    added = typed_feed_lines(t.trip_feed.join(accepted, "batch_id", "left_semi")).drop("batch_id", "line_no")
    expected = t.trips.unionByName(added)
    stored = store.read("trips")
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0

    # summaries equal a rebuild over the stored trips
    rebuilt = summaries.monthly_summary_build(stored, t.transit_routes, t.travel_modes).drop("last_updated")
    kept = store.read("rider_months").drop("last_updated")
    assert kept.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(kept).count() == 0
    routes = summaries.route_summary_build(stored).drop("last_updated")
    kept_routes = store.read("route_state").select(*routes.columns)
    assert kept_routes.exceptAll(routes).count() == 0 and routes.exceptAll(kept_routes).count() == 0

    # a rerun commits nothing and reports the same decisions
    versions = store.versions()
    again = ingest.ingest_feed(store, t.trip_feed, dims)
    assert store.versions() == versions
    assert normalized(again.collect()) == normalized(want)

    # rejected batches are quarantined with their lines
    rejected = got.where(~F.col("accepted")).agg(F.sum("lines")).first()[0] or 0
    assert store.read("quarantine").count() == rejected


def test_replayed_batch_lines_are_quarantined_as_repeats(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = read_tables(spark, folder)
    root = os.path.join(work_dir(spark), "ingest-repeats")
    store = maintenance.create_store(spark, root, t.trips, t.transit_routes, t.travel_modes)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    decisions = ingest.ingest_feed(store, t.trip_feed, dims)
    quarantine = store.read("quarantine")
    # every line counted bad in a rejected batch carries at least one rule
    bad = decisions.where(~F.col("accepted")).agg(F.sum("bad_lines")).first()[0] or 0
    assert quarantine.where(F.size("rules") > 0).count() == bad


def test_one_trip_id_written_in_two_ways(spark, sf0001):
    """'07' and '7' differ as texts, which is all the unique check asks, but would store one trip id twice."""
    t = read_tables(spark, sf0001)
    bad = feed_violations(t.as_dict()).select("batch_id", "line_no")
    line = t.trip_feed.join(bad, ["batch_id", "line_no"], "left_anti").orderBy("batch_id", "line_no").limit(1)
    numbered = ((1, "777777777"), (2, "0777777777"))
    feed = reduce(DataFrame.unionByName, (line.withColumns({"line_no": F.lit(n), "trip_id": F.lit(i)}) for n, i in numbered))
    assert feed_unique_violations(feed, t.trips).count() == 0
    store = maintenance.create_store(spark, os.path.join(work_dir(spark), "ingest-two-ways"), t.trips.limit(5), t.transit_routes, t.travel_modes)
    decided = ingest.ingest_feed(store, feed, t.as_dict())
    assert [(r["bad_lines"], r["accepted"]) for r in decided.collect()] == [(2, False)]
    assert {tuple(r["rules"]) for r in store.read("quarantine").collect()} == {("unique:trip_id",)}


@pytest.fixture(scope="module")
def plans(spark, sf0001, tmp_path_factory) -> dict[str, str]:
    """How Spark makes the rows of each table that an ingest into a new store writes."""
    t = read_tables(spark, sf0001)
    root = str(tmp_path_factory.mktemp("ingest") / "store")
    store = maintenance.create_store(spark, root, t.trips, t.transit_routes, t.travel_modes)
    found, write, keep = {}, store.write, store.keep

    def noted(name, rows, then):
        found[name] = rows._jdf.queryExecution().executedPlan().toString()
        return then(name, rows)

    store.write = lambda name, rows: noted(name, rows, write)
    store.keep = lambda name, rows: noted(name, rows, keep)
    ingest.ingest_feed(store, t.trip_feed, {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")})
    return found


def test_whole_lines_are_sorted_out_without_a_shuffle(plans):
    assert "Exchange hashpartitioning" not in plans["accepted_lines"]
    assert "Exchange hashpartitioning" not in plans["pending_lines"]


def test_new_trips_are_added_up_by_route_once(plans):
    assert "start_time" in plans["route_hour_parts"]
    assert "start_time" not in plans["route_hours"] + plans["route_state"]


def test_nothing_is_shuffled_to_join_an_empty_table(spark, tmp_path):
    decided = TripStore(spark, str(tmp_path / "store")).read("batches").select("batch_id")
    lines = spark.range(10).select(F.col("id").alias("batch_id"))
    waiting = lines.join(decided, "batch_id", "left_anti")
    assert waiting.count() == 10 and "Join" not in waiting._jdf.queryExecution().optimizedPlan().toString()
