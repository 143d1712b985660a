"""Readers for the transit tables stored as Parquet."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class TransitTables:
    """The seven tables of one data set.  A table is opened the first time
    it is used, so a job lists only the files it reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _open(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def travel_modes(self) -> DataFrame:
        return self._open("travel_modes")

    @cached_property
    def transit_routes(self) -> DataFrame:
        return self._open("transit_routes")

    @cached_property
    def transit_stations(self) -> DataFrame:
        return self._open("transit_stations")

    @cached_property
    def route_stops(self) -> DataFrame:
        return self._open("route_stops")

    @cached_property
    def riders(self) -> DataFrame:
        return self._open("riders")

    @cached_property
    def trips(self) -> DataFrame:
        return self._open("trips")

    @cached_property
    def trip_feed(self) -> DataFrame:
        return self._open("trip_feed")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}


def read_tables(spark: SparkSession, folder: str) -> TransitTables:
    """The tables of a data set folder; each is read lazily on first use."""
    return TransitTables(spark, folder)
