"""Validation, typing and quarantine of inbound trip feed lines.

A feed line carries the trip fields as text.  Its violations are found in
one pass for the rules a line can break alone (type, length, required
values, allowed statuses) plus two anti/semi joins for the rules that need
other rows (unique trip ids, references).  Lines without violations are
typed and given the schema defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.text import (
    clean,
    feed_date,
    feed_decimal,
    feed_decimal_valid,
    feed_id,
    feed_id_valid,
    feed_timestamp,
    present,
)
from farebox.operators.quality import feed_reference_violations, feed_unique_violations
from farebox.sources.schemas import (
    DOMAINS,
    FEED_TRIP_FIELDS,
    LENGTH_LIMITS,
    REQUIRED,
    TRIP_DEFAULT_PAYMENT_METHOD,
    TRIP_DEFAULT_STATUS,
    TRIPS,
)

ID_FIELDS = ["trip_id", "user_id", "route_id", "start_station_id", "end_station_id"]
DECIMAL_FIELDS = ["fare_paid", "distance_traveled"]
TIMESTAMP_FIELDS = ["start_time", "end_time"]
LINE_KEY = ["batch_id", "line_no"]
LINE_VIOLATION_COLUMNS = ["batch_id", "line_no", "rule", "column_name"]


def _local_checks() -> list[tuple[str, str, Column]]:
    """(rule, column, failing condition) for the rules a line breaks on its own."""
    checks: list[tuple[str, str, Column]] = []
    for c in ID_FIELDS:
        checks.append(("type", c, present(F.col(c)) & ~feed_id_valid(F.col(c))))
    for c in DECIMAL_FIELDS:
        checks.append(("type", c, present(F.col(c)) & ~feed_decimal_valid(F.col(c))))
    checks.append(("type", "trip_date", present(F.col("trip_date")) & feed_date(F.col("trip_date")).isNull()))
    for c in TIMESTAMP_FIELDS:
        checks.append(("type", c, present(F.col(c)) & feed_timestamp(F.col(c)).isNull()))
    for c, limit in LENGTH_LIMITS["trip_feed"].items():
        checks.append(("length", c, F.length(clean(F.col(c))) > limit))
    for c in REQUIRED["trip_feed"]:
        checks.append(("not_null", c, ~present(F.col(c))))
    for c, allowed in DOMAINS["trip_feed"].items():
        value = clean(F.col(c))
        checks.append(("domain", c, value.isNotNull() & ~value.isin(allowed)))
    return checks


def line_local_violations(feed: DataFrame, rules: Sequence[str] | None = None) -> DataFrame:
    """(batch_id, line_no, rule, column_name) for every row-local rule a
    line breaks, from one pass over the feed."""
    checks = [c for c in _local_checks() if rules is None or c[0] in rules]
    failing = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, cond in checks])
    )
    exploded = feed.select(*LINE_KEY, F.explode(failing).alias("v"))
    return exploded.select(*LINE_KEY, "v.rule", "v.column_name")


def _as_check_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit("trip_feed").alias("table_name"),
        "rule",
        "column_name",
        F.concat_ws(":", F.col("batch_id").cast("string"), F.col("line_no").cast("string")).alias("row_key"),
    )


def feed_type_check(feed: DataFrame) -> DataFrame:
    """Present feed values that do not parse as their declared type, or
    text longer than its limit, as check rows."""
    return _as_check_rows(line_local_violations(feed, ["type", "length"])).distinct()


def _split_row_key(checks: DataFrame) -> DataFrame:
    parts = F.split(F.col("row_key"), ":")
    return checks.select(
        parts[0].cast("bigint").alias("batch_id"), parts[1].cast("int").alias("line_no"), "rule", "column_name"
    )


def feed_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule each feed line breaks: types, lengths, required values,
    statuses, unique trip ids and references.  A line without rows here is
    valid."""
    feed = tables["trip_feed"]
    local = line_local_violations(feed)
    unique = _split_row_key(feed_unique_violations(feed, tables["trips"]))
    refs = _split_row_key(feed_reference_violations(feed, tables))
    return local.unionByName(unique).unionByName(refs).distinct()


def feed_quarantine(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Bad feed lines as received, with their broken rules as sorted
    'rule:column' strings."""
    rules = violations.groupBy(*LINE_KEY).agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules")
    )
    return feed.join(rules, LINE_KEY, "inner").select(*LINE_KEY, "source_file", "rules", *FEED_TRIP_FIELDS)


def typed_feed_lines(lines: DataFrame) -> DataFrame:
    """Feed lines typed as trips, with omitted values set to their column
    defaults: payment 'card', status 'completed', start time and load time
    the line's received_at, trip date the date of received_at.  Present
    values are never replaced."""
    received = F.col("received_at")
    typed = {c: feed_id(F.col(c)) for c in ID_FIELDS}
    typed["trip_date"] = F.coalesce(feed_date(F.col("trip_date")), F.to_date(received))
    typed["start_time"] = F.coalesce(feed_timestamp(F.col("start_time")), received)
    typed["end_time"] = feed_timestamp(F.col("end_time"))
    typed["fare_paid"] = feed_decimal(F.col("fare_paid")).cast("decimal(6,2)")
    typed["distance_traveled"] = feed_decimal(F.col("distance_traveled")).cast("decimal(6,2)")
    typed["payment_method"] = F.coalesce(clean(F.col("payment_method")), F.lit(TRIP_DEFAULT_PAYMENT_METHOD))
    typed["trip_status"] = F.coalesce(clean(F.col("trip_status")), F.lit(TRIP_DEFAULT_STATUS))
    typed["created_at"] = received
    return lines.select(*LINE_KEY, *[typed[f].cast(TRIPS[f].dataType).alias(f) for f in TRIPS.fieldNames()])


def feed_defaults(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Valid feed lines (no violations) typed and defaulted."""
    valid = feed.join(violations.select(*LINE_KEY).distinct(), LINE_KEY, "left_anti")
    return typed_feed_lines(valid)


def write_quarantine(feed: DataFrame, violations: DataFrame, path: str) -> DataFrame:
    """Write the bad feed lines, as received and with their rules, to
    ``path`` (a folder apart from the trip store) and return them as read back."""
    feed_quarantine(feed, violations).write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.parquet(path)
