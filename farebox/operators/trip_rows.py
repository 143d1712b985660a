"""Row-level trip operations: collapsing copies, dense trip numbers and
reproducible uniform samples."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# First declared trip number.
TRIP_NUMBER_START = 1_000_000
# Most rows wanted in a numbering bucket; one bucket is numbered by one task.
ROWS_PER_BUCKET = 2_000_000


def trip_dedup(trips: DataFrame) -> DataFrame:
    """One row per trip_id.  Copies are exact, so ``distinct`` keeps every
    column as stored; the shuffle is keyed on the whole row, so no key
    value can skew it."""
    return trips.distinct()


def assign_dense_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: int = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + the number of rows with a smaller
    ``order_col`` (which must be unique and not NULL).

    A global ``row_number`` would run in one task.  Instead rows are cut
    into value ranges at approximate quantiles, each range is numbered by
    its own task, and each range is offset by the row counts of the
    ranges before it.  The ids do not depend on partitioning or file
    order, because any monotone cut gives the same numbers."""
    buckets = max(2, df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_bucket))
    probabilities = [i / buckets for i in range(1, buckets)]
    # An empty table has no quantiles; any cut does for it.
    splits = sorted(set(df.approxQuantile(order_col, probabilities, 0.25 / buckets))) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *[float(s) for s in splits], math.inf], inputCol="_key", outputCol="_bucket"
    )
    cut = bucketizer.transform(df.withColumn("_key", F.col(order_col).cast("double"))).drop("_key")
    sizes = cut.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = sizes.select("_bucket", before.alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    numbered = cut.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + within - 1).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def trip_numbers(trips: DataFrame, start: int = TRIP_NUMBER_START) -> DataFrame:
    """Dense trip numbers from ``start`` in trip_id order, one per distinct trip_id."""
    ids = trips.select("trip_id").distinct()
    return assign_dense_ids(ids, "trip_id", "trip_number", start).select("trip_id", "trip_number")


def _hash_key(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col("trip_id"))


def trip_sample(trips: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``min(n, distinct trips)`` complete trip rows drawn uniformly without
    replacement: the trips with the ``n`` smallest seeded hashes of
    trip_id (ties by trip_id).  The hash depends only on the trip, so the
    sample is the same for any partitioning, copies do not raise a trip's
    chance, and a larger ``n`` returns a superset.

    Only rows whose hash falls below a threshold are shuffled; the
    threshold starts just above what ``n`` rows need and widens until at
    least ``n`` distinct trips pass it (or everything does)."""
    rows = trips.count()
    if n <= 0 or rows == 0:
        return trips.limit(0)
    fraction = min(1.0, 4.0 * n / rows + 1e-6)
    while True:
        if fraction >= 1.0:
            candidates = trips
        else:
            threshold = int(-(2**63) + fraction * 2**64)
            candidates = trips.where(_hash_key(seed) < F.lit(threshold))
        candidates = candidates.distinct()
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 4)
    keyed = candidates.withColumn("_h", _hash_key(seed))
    return keyed.orderBy("_h", "trip_id").limit(n).drop("_h")
