"""Join and de-duplication building blocks.

* ``dealt_by`` shuffles rows by key into many partitions that each fit in
  memory, however well the rows pack.
* ``ranged_by`` does so by ranges of the key, so that rows of one month lie
  in few partitions and can be written by month as they are.
* ``distinct_trips`` collapses repeated trip rows (copies are exact) on a
  narrow projection, so the one shuffle it costs is keyed on the trip and
  cannot be skewed by a hot rider or route.
* ``join_small`` joins with a side that is expected to be small.  Spark
  broadcasts it when its measured bytes allow and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into all shuffle partitions that the session asks for.

    Left to itself, Spark merges partitions up to a size on disk.  Ids and
    dates pack into a few bytes there, so the rows of one merged partition
    can take a gigabyte once a task holds them."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ranged_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ranges of ``keys`` into as many partitions as ``dealt_by`` makes."""
    return rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip_id with the requested columns.

    Rows sharing a trip_id are exact copies, so ``distinct`` over a
    projection that includes trip_id keeps exactly one row per trip.
    The shuffle is keyed on the trip, so no rider or route can skew it,
    and a trip's copies take the room of one row."""
    wanted = ["trip_id"] + [c for c in columns if c != "trip_id"]
    return dealt_by(trips.select(*wanted), "trip_id").distinct()


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str] | object, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small`` and leave the choice of join to Spark."""
    return big.join(small, on, how)
