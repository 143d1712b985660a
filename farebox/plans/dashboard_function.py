"""The rider dashboard as a SQL table function."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from farebox.functions.calendar import as_date
from farebox.operators.reports import month_bounds

FUNCTION_NAME = "get_user_dashboard_data"

#: One pass over the rider's trips: totals by route, then the totals of all and the most ridden known route.
BODY = """
SELECT
  SUM(month_trips) AS current_month_trips,
  CAST(SUM(month_spent) AS DECIMAL(18,2)) AS current_month_spending,
  MIN_BY(r.route_name, STRUCT(-p.trips, p.route_id)) FILTER (WHERE r.route_id IS NOT NULL) AS favorite_route,
  SUM(p.trips) AS total_lifetime_trips,
  CAST(SUM(p.spent) AS DECIMAL(18,2)) AS total_lifetime_spending
FROM (
  SELECT
    route_id,
    COUNT(*) AS trips,
    SUM(fare_paid) AS spent,
    COUNT_IF(trip_date BETWEEN DATE'{first}' AND DATE'{last}') AS month_trips,
    SUM(fare_paid) FILTER (WHERE trip_date BETWEEN DATE'{first}' AND DATE'{last}') AS month_spent
  FROM (SELECT DISTINCT trip_id, route_id, trip_date, fare_paid FROM {trips} WHERE user_id = {function}.rider_id)
  GROUP BY route_id
) p
LEFT JOIN {routes} r ON r.route_id = p.route_id
HAVING SUM(month_trips) > 0 AND COUNT(r.route_id) > 0
"""


def publish_dashboard_function(spark: SparkSession, trips: str, routes: str, as_of: dt.date | str | None = None) -> str:
    """Register ``get_user_dashboard_data(rider_id)`` for SQL clients of this session and return its name.

    ``trips`` and ``routes`` are relations as SQL names them: a table, a view
    or a folder such as ``parquet.`/data/trips.parquet```.  Each call looks
    the relation up anew, so it sees the files or rows stored by then.  The
    result is the row of ``rider_dashboard_lookup`` for the rider and the
    month of ``as_of``, or none.  Publishing again replaces the function."""
    first, last = month_bounds(as_date(as_of))
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(rider_id BIGINT)
        RETURNS TABLE (current_month_trips BIGINT, current_month_spending DECIMAL(18,2), favorite_route STRING,
                       total_lifetime_trips BIGINT, total_lifetime_spending DECIMAL(18,2))
        RETURN {BODY.format(first=first, last=last, trips=trips, routes=routes, function=FUNCTION_NAME)}"""
    )
    return FUNCTION_NAME
