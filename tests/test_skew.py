"""Hot keys: one rider with a third of all trips and one trip copied many
times must give the same results as the reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox import catalog
from farebox.operators import reference_sql
from farebox.sources.schemas import SCHEMAS
from farebox.sources.tables import read_tables

from compare import assert_same_rows, duck, normalized


@pytest.fixture(scope="module")
def skewed_folder(spark, data_root):
    """A copy of the smallest data set where rider 1 takes every third trip
    and trip 1 is repeated 3000 times (made up for the test)."""
    src = read_tables(spark, os.path.join(data_root, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="skewed-")
    for name in SCHEMAS:
        if name != "trips":
            getattr(src, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    trips = src.trips.withColumn(
        "user_id", F.when(F.col("trip_id") % 3 == 0, F.lit(1)).otherwise(F.col("user_id"))
    )
    first = trips.where(F.col("trip_id") == trips.agg(F.min("trip_id")).first()[0])
    copy_numbers = spark.range(3000).withColumn("trip_id", F.lit(first.first()["trip_id"]))
    repeated = copy_numbers.join(first, "trip_id").drop("id")
    trips.unionByName(repeated).repartition(4).write.parquet(os.path.join(folder, "trips.parquet"))
    return folder


@pytest.mark.parametrize(
    "name",
    ["mode_comparison", "monthly_summary_build", "user_dashboard", "favorite_route", "route_summary_build",
     "unique_check", "foreign_key_check", "top_spenders_monthly", "rider_retention_cohorts"],
)
def test_hot_rider_and_hot_copies(spark, skewed_folder, name):
    con = duck(skewed_folder)
    assert_same_rows(getattr(catalog, name)(spark, skewed_folder), con, reference_sql.load(name))


def test_trip_fact_of_trips_that_the_skew_left_alone(spark, skewed_folder, sf0001):
    skewed = catalog.trip_master(spark, skewed_folder)
    assert skewed.count() == skewed.select("trip_id").distinct().count()
    same = F.col("trip_id") % 3 != 0
    assert normalized(skewed.where(same).collect()) == normalized(catalog.trip_master(spark, sf0001).where(same).collect())
