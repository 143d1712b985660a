"""Ingest the inbound trip feed into the trip store, batch by batch.

A batch (one inbound file) is accepted only when none of its lines is bad:
a line is bad when it breaks a rule (see ``feed_violations``) or when its
trip id already appeared in an earlier accepted batch.  Acceptance is
therefore decided in batch order.  Most batches share no trip id with any
other and are decided at once; the few that do are resolved in rounds
over their (trip id, batch) rows, each round deciding at least the
earliest open batch, so no batch waits for the whole feed and no trip id
is compared pairwise.

Accepted lines are typed and defaulted, appended to the store's trips and
merged into the rider-month and route summaries; rejected batches go to
the quarantine table with the rules each line breaks.  Decisions are
stored with the batch ids, so a rerun skips every committed batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.text import feed_id
from farebox.operators import feed as feed_ops
from farebox.plans.merge import append_and_merge
from farebox.session import work_dir
from farebox.sources.schemas import FEED_TRIP_FIELDS
from farebox.sources.store import TripStore

LINE_KEY = ["batch_id", "line_no"]
DECISION_COLUMNS = ["batch_id", "source_file", "lines", "bad_lines", "accepted", "trips_written"]


def _resolve_conflicts(conflicts: DataFrame) -> DataFrame:
    """Accept or reject batches that share trip ids with other candidate batches.

    ``conflicts`` holds (``_tid``, ``batch_id``) for candidate batches (no
    bad line of their own) whose trip id occurs in more than one of them.
    A batch is rejected when an earlier accepted batch shares one of its
    trip ids and accepted when every earlier batch sharing an id is
    rejected.  Returns (batch_id, accepted)."""
    spark = conflicts.sparkSession
    if conflicts.limit(1).count() == 0:
        return spark.createDataFrame([], "batch_id bigint, accepted boolean")
    work_dir(spark)
    status = conflicts.select("batch_id").distinct().withColumn("state", F.lit(None).cast("string")).checkpoint()
    earlier = Window.partitionBy("_tid").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        rows = conflicts.join(status, "batch_id")
        rows = rows.withColumn("_acc", F.max((F.col("state") == "accepted").cast("int")).over(earlier)).withColumn(
            "_open", F.max(F.col("state").isNull().cast("int")).over(earlier)
        )
        per_batch = rows.groupBy("batch_id", "state").agg(
            F.coalesce(F.max("_acc"), F.lit(0)).alias("_acc"), F.coalesce(F.max("_open"), F.lit(0)).alias("_open")
        )
        status = per_batch.select(
            "batch_id",
            F.when(F.col("state").isNotNull(), F.col("state"))
            .when(F.col("_acc") == 1, F.lit("rejected"))
            .when(F.col("_open") == 0, F.lit("accepted"))
            .alias("state"),
        ).checkpoint()
        if status.where(F.col("state").isNull()).limit(1).count() == 0:
            break
    return status.select("batch_id", (F.col("state") == "accepted").alias("accepted"))


def batch_decisions(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per feed batch: lines, distinct bad lines, whether it is
    accepted and how many trips it writes."""
    return _decide(feed, violations)[0]


def _decide(feed: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch decisions, and the (batch_id, line_no) of lines whose trip id
    repeats one of an earlier accepted batch."""
    lines = feed.select(*LINE_KEY, "source_file", feed_id(F.col("trip_id")).alias("_tid"))
    bad = violations.select(*LINE_KEY).distinct().withColumn("_bad", F.lit(True))
    flagged = lines.join(bad, LINE_KEY, "left").withColumn("_bad", F.coalesce(F.col("_bad"), F.lit(False)))
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("source_file").alias("source_file"),
        F.max(F.col("_bad").cast("int")).alias("_any_bad"),
    )
    candidates = per_batch.where(F.col("_any_bad") == 0).select("batch_id")
    candidate_lines = flagged.join(candidates, "batch_id", "left_semi").select("_tid", "batch_id")
    shared_ids = (
        candidate_lines.groupBy("_tid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_tid")
    )
    conflicts = candidate_lines.join(shared_ids, "_tid", "left_semi")
    contested = _resolve_conflicts(conflicts)
    accepted = (
        candidates.join(contested, "batch_id", "left")
        .where(F.coalesce(F.col("accepted"), F.lit(True)))
        .select("batch_id")
    )
    first_accepted = (
        flagged.join(accepted, "batch_id", "left_semi").groupBy("_tid").agg(F.min("batch_id").alias("_first"))
    )
    final = flagged.join(first_accepted, "_tid", "left").withColumn(
        "_bad", F.col("_bad") | F.coalesce(F.col("_first") < F.col("batch_id"), F.lit(False))
    )
    repeats = final.where(F.coalesce(F.col("_first") < F.col("batch_id"), F.lit(False))).select(*LINE_KEY)
    bad_lines = final.groupBy("batch_id").agg(F.count_distinct(F.when(F.col("_bad"), F.col("line_no"))).alias("bad_lines"))
    out = (
        per_batch.join(bad_lines, "batch_id")
        .join(accepted.withColumn("accepted", F.lit(True)), "batch_id", "left")
        .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    )
    decisions = out.select(
        "batch_id",
        "source_file",
        "lines",
        "bad_lines",
        "accepted",
        F.when(F.col("accepted"), F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("trips_written"),
    )
    return decisions, repeats


def _same_ids(feed: DataFrame) -> DataFrame:
    """Violations of lines whose trip ids are one number in one batch, however it is written."""
    lines = feed.select(*LINE_KEY, feed_id(F.col("trip_id")).alias("_tid")).where("_tid is not null")
    shared = lines.groupBy("batch_id", "_tid").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = lines.join(shared, ["batch_id", "_tid"], "left_semi")
    return found.select(*LINE_KEY, F.lit("unique").alias("rule"), F.lit("trip_id").alias("column_name"))


def _with_content(lines: DataFrame) -> DataFrame:
    """Add a hash of the trip fields as they stand, so that a line is told from another one of its number."""
    return lines.withColumn("content", F.xxhash64(F.to_json(F.struct(*FEED_TRIP_FIELDS))))


def _late_lines(store: TripStore, feed: DataFrame) -> DataFrame:
    """Lines of decided batches that were neither accepted with their batch nor quarantined."""
    lines = _with_content(feed.join(store.read("batches").select("batch_id"), "batch_id", "left_semi"))
    first, last = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    at_hand = F.col("batch_id").between(first, last)  # skips the files of other batches
    seen = _with_content(store.read("quarantine").where(at_hand)).select(*LINE_KEY, "content")
    known = store.read("accepted_lines").where(at_hand).unionByName(seen)
    same = [lines[c].eqNullSafe(known[c]) for c in (*LINE_KEY, "content")]
    return lines.join(known, same, "left_anti").drop("content").withColumn("rules", F.array(F.lit("late:batch_id")))


def ingest_feed(
    store: TripStore,
    feed: DataFrame,
    dimensions: Mapping[str, DataFrame],
    now=None,
) -> DataFrame:
    """Validate and ingest every feed batch not yet committed to ``store``.

    ``dimensions`` holds riders, transit_routes, transit_stations and
    travel_modes.  One commit publishes the appended trips, merged
    summaries, quarantined lines and batch decisions together.  Returns
    the decisions of every batch the store has seen.

    A batch is decided once.  Lines of it that arrive later are kept in the
    quarantine under the rule ``late:batch_id``, so none is lost."""
    store.begin()
    late = _late_lines(store, feed)
    if late.limit(1).count():
        store.commit({"quarantine": store.paths("quarantine") + [store.write("quarantine", late)]}, {"job": "late lines"})
        store.begin()
    done = store.read("batches").select("batch_id")
    pending = feed.join(done, "batch_id", "left_anti")
    if pending.limit(1).count() == 0:
        return store.read("batches").select(*DECISION_COLUMNS)
    pending = store.keep("pending_lines", pending)
    # New ids are mostly beyond the stored ones, so their range skips most files of the store.
    low, high = pending.select(feed_id(F.col("trip_id")).alias("_id")).agg(F.min("_id"), F.max("_id")).first()
    trips = store.read("trips").where(F.col("trip_id").between(low, high))
    tables = {**dimensions, "trip_feed": pending, "trips": trips}
    violations = feed_ops.feed_violations(tables)
    violations = store.keep("violations", violations.unionByName(_same_ids(pending).select(*violations.columns)).distinct())
    decisions, repeats = _decide(pending, violations)
    # Read back, decisions are known to be few, so lines are sorted out by them without a shuffle.
    decided = [store.write("batches", decisions)]
    decisions = store.read_written("batches", decided)
    accepted_ids = decisions.where("accepted").select("batch_id")
    accepted = pending.join(accepted_ids, "batch_id", "left_semi")
    new_trips = feed_ops.typed_feed_lines(accepted).drop(*LINE_KEY)
    rejected = pending.join(decisions.where(~F.col("accepted")).select("batch_id"), "batch_id", "left_semi")
    # a line repeating an accepted trip id breaks the unique rule as well
    repeated = repeats.select(*LINE_KEY, F.lit("unique").alias("rule"), F.lit("trip_id").alias("column_name"))
    rules = violations.unionByName(repeated).groupBy(*LINE_KEY).agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules")
    )
    quarantined = rejected.join(rules, LINE_KEY, "left").withColumn(
        "rules", F.coalesce(F.col("rules"), F.array().cast("array<string>"))
    )

    routes, modes = dimensions["transit_routes"], dimensions["travel_modes"]
    changes, _ = append_and_merge(store, new_trips, routes, modes, now=now)
    tables = dict(changes.get("tables", {}))
    tables["quarantine"] = store.paths("quarantine") + [store.write("quarantine", quarantined)]
    tables["accepted_lines"] = store.paths("accepted_lines") + [store.write("accepted_lines", _with_content(accepted))]
    tables["batches"] = store.paths("batches") + decided
    store.commit(tables, {"job": "ingest"}, month_updates=changes.get("month_updates"))
    return store.read("batches").select(*DECISION_COLUMNS)
