"""The trip store: trips and their maintained summaries in one folder.

Each table is a list of Parquet folders; trips and the rider-month state
keep one list per calendar month.  A commit writes new folders first and
then publishes a numbered manifest naming the folders of every table;
readers use the highest manifest.  Until the manifest is written
nothing a job wrote is visible, so a job that fails part way leaves the
previous store as it was, and several tables change together or not at
all.  Files go through the Hadoop FileSystem of the session, so the store
may live on any shared file system the cluster uses.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.schemas import RIDERS, TRIPS, USER_MONTHLY_SUMMARIES

RIDER_MONTH_MODES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("mode_name", T.StringType()),
        T.StructField("trips", T.LongType()),
    ]
)

ROUTE_STATE = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("first_trip_date", T.DateType()),
        T.StructField("last_trip_date", T.DateType()),
        T.StructField("avg_trips_per_day", T.DecimalType(18, 2)),
        T.StructField("peak_usage_hour", T.IntegerType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

ROUTE_HOURS = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("first_trip_date", T.DateType()),
        T.StructField("last_trip_date", T.DateType()),
    ]
)

BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("trips_written", T.LongType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(f, T.StringType()) for f in TRIPS.fieldNames() if f != "created_at"]
)

# Lines of accepted batches; ``content`` is a hash of the line's trip fields.
ACCEPTED_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("content", T.LongType()),
    ]
)

STORE_SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIPS,
    "rider_months": USER_MONTHLY_SUMMARIES,
    "rider_month_modes": RIDER_MONTH_MODES,
    "route_state": ROUTE_STATE,
    "route_hours": ROUTE_HOURS,
    "batches": BATCHES,
    "quarantine": QUARANTINE,
    "accepted_lines": ACCEPTED_LINES,
    "riders": RIDERS,
}


# Tables kept as one list of folders per calendar month ("YYYY-MM"), so a
# job reads and rewrites only the months it touches and retention drops
# whole months.  The expression gives a row's month key.
MONTHLY_TABLES = {
    "trips": lambda: F.coalesce(F.date_format(F.col("trip_date"), "yyyy-MM"), F.lit("none")),
    "rider_months": lambda: F.format_string("%04d-%02d", F.col("year"), F.col("month")),
    "rider_month_modes": lambda: F.format_string("%04d-%02d", F.col("year"), F.col("month")),
}

MONTH_COLUMN = "_month"


def month_key(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


class TripStore:
    """Versioned trip store rooted at ``root``.

    List tables (route state, batches, quarantine, accepted lines, merged riders) are a list of folders.
    Monthly tables (trips and rider-month state) map each month key to a
    list of folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: int | None = None
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- manifest -----------------------------------------------------------

    def _versions_dir(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> list[int]:
        path = self._Path(self._versions_dir())
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v") and name.endswith(".json"):
                out.append(int(name[1:-5]))
        return sorted(out)

    def begin(self) -> None:
        """Start a job on the newest version; its commit fails if another one was published since."""
        self._seen = None
        self.manifest()

    def manifest(self) -> dict | None:
        versions = self.versions()
        if self._seen is None:
            self._seen = versions[-1] if versions else 0
        if not versions:
            return None
        path = f"{self._versions_dir()}/v{versions[-1]:08d}.json"
        text = self.spark.read.text(path, wholetext=True).first()[0]
        return json.loads(text)

    def exists(self) -> bool:
        return bool(self.versions())

    def _entry(self, name: str):
        m = self.manifest() or {"tables": {}}
        default: dict | list = {} if name in MONTHLY_TABLES else []
        return m["tables"].get(name, default)

    # -- reading ------------------------------------------------------------

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            # The limit tells Spark that there are no rows, so it shuffles nothing to join them.
            return self.spark.createDataFrame([], STORE_SCHEMAS[name]).limit(0)
        return self.spark.read.schema(STORE_SCHEMAS[name]).parquet(*folders)

    def paths(self, name: str) -> list[str]:
        """Every folder of table ``name``."""
        entry = self._entry(name)
        if isinstance(entry, dict):
            return [f for key in sorted(entry) for f in entry[key]]
        return list(entry)

    def month_keys(self, name: str) -> list[str]:
        return sorted(self._entry(name))

    def month_paths(self, name: str) -> dict[str, list[str]]:
        return {k: list(v) for k, v in self._entry(name).items()}

    def read(self, name: str) -> DataFrame:
        """The committed content of table ``name`` (empty if it has none)."""
        return self._read_folders(name, self.paths(name))

    def read_written(self, name: str, written: Mapping[str, list[str]] | list[str]) -> DataFrame:
        """Rows of table ``name`` in folders that are written, but not yet
        committed; those of a monthly table are given by month."""
        folders = [f for k in sorted(written) for f in written[k]] if isinstance(written, Mapping) else written
        return self._read_folders(name, folders)

    def read_months(self, name: str, keys) -> DataFrame:
        """Only the given months of a monthly table; other months' files are not listed."""
        entry = self._entry(name)
        return self._read_folders(name, [f for k in sorted(set(keys)) for f in entry.get(k, [])])

    # -- writing ------------------------------------------------------------

    def new_folder(self, name: str) -> str:
        """A fresh folder for new files of table ``name``; invisible until committed."""
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` into a fresh folder of list table ``name`` and return it."""
        folder = self.new_folder(name)
        df.select(*STORE_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(folder)
        return folder

    def write_months(self, name: str, df: DataFrame, gather: bool = True) -> dict[str, list[str]]:
        """Write ``df`` into a fresh folder of monthly table ``name``, one
        sub-folder per month, and return the sub-folder of each month.

        ``gather`` shuffles the rows of a month together first, so that a
        small ``df`` gives few files.  A whole table goes without: each task
        has enough rows of every month."""
        folder = self.new_folder(name)
        keyed = df.select(*STORE_SCHEMAS[name].fieldNames(), MONTHLY_TABLES[name]().alias(MONTH_COLUMN))
        if gather:
            # Rows of a month meet in as few tasks as their size allows, so files are few and of even size.
            keyed = keyed.hint("rebalance", MONTH_COLUMN)
        keyed.write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(folder)
        return self._month_folders(folder)

    def write_month_parts(self, name: str, df: DataFrame, part: str) -> dict[str, dict[str, list[str]]]:
        """Write ``df`` in one pass as ``write_months`` does, but each value
        of column ``part`` apart; returns the months of each value."""
        folder = self.new_folder(name)
        keyed = df.select(*STORE_SCHEMAS[name].fieldNames(), part, MONTHLY_TABLES[name]().alias(MONTH_COLUMN))
        return self._write_parts(keyed, part, folder)

    def write_rider_months(self, df: DataFrame) -> dict[str, dict[str, list[str]]]:
        """Write the tables ``rider_months`` and ``rider_month_modes`` in one pass.

        ``df`` has the columns of the first and the list ``modes`` with
        ``mode_name`` and ``trips``, in order of months, so that files are
        few.  Where ``total_trips`` is NULL, only the modes are written.
        Returns the months of each table."""
        key = ["user_id", "year", "month"]
        fields = [f for name in ("rider_months", "rider_month_modes") for f in STORE_SCHEMAS[name] if f.name not in key]

        def row(table: str, values: dict):
            columns = (values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields)
            return F.struct(F.lit(table).alias("_table"), *columns)

        summary = row("rider_months", {c: F.col(c) for c in df.columns if c != "modes"})
        counts = F.transform("modes", lambda m: row("rider_month_modes", {"mode_name": m["mode_name"], "trips": m["trips"]}))
        rows = df.select(*key, F.inline(F.concat(F.array(summary), counts))).where("_table != 'rider_months' or total_trips is not null")
        keyed = rows.withColumn(MONTH_COLUMN, MONTHLY_TABLES["rider_months"]())
        parts = self._write_parts(keyed, "_table", self.new_folder("rider_months"))
        return {name: parts.get(name, {}) for name in ("rider_months", "rider_month_modes")}

    def _write_parts(self, keyed: DataFrame, part: str, folder: str) -> dict[str, dict[str, list[str]]]:
        keyed.write.mode("errorifexists").partitionBy(part, MONTH_COLUMN).parquet(folder)
        parts = [status.getPath().getName() for status in self._fs.listStatus(self._Path(folder)) if status.isDirectory()]
        return {p.split("=", 1)[1]: self._month_folders(f"{folder}/{p}") for p in parts if p.startswith(part + "=")}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` beside the tables and read it back.

        It is then worked out once, and Spark knows its true size when it
        chooses how to join it."""
        folder = self.new_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _month_folders(self, folder: str) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        root = self._Path(folder)
        if self._fs.exists(root):
            for status in self._fs.listStatus(root):
                child = status.getPath().getName()
                if status.isDirectory() and child.startswith(MONTH_COLUMN + "="):
                    out[child.split("=", 1)[1]] = [f"{folder}/{child}"]
        return out

    def commit(
        self,
        tables: Mapping[str, list[str] | dict[str, list[str]]] | None = None,
        info: Mapping | None = None,
        month_updates: Mapping[str, dict[str, list[str]]] | None = None,
        month_drops: Mapping[str, list[str]] | None = None,
    ) -> int:
        """Publish a new version.  ``tables`` replaces whole tables;
        ``month_updates`` replaces the listed months of monthly tables and
        ``month_drops`` removes months.  Everything else is kept.

        What a job wrote rests on what it read.  So the commit fails, and
        the store stays as it is, if another version was published since
        the job began or first read the store."""
        current = self.manifest() or {"version": 0, "tables": {}}
        began, self._seen = self._seen, None
        if int(current["version"]) != began:
            raise RuntimeError(f"another job changed {self.root} since version {began}; run this one again")
        version = int(current["version"]) + 1
        content_tables = dict(current["tables"])
        for name, value in (tables or {}).items():
            content_tables[name] = value
        for name, updates in (month_updates or {}).items():
            merged = dict(content_tables.get(name, {}))
            merged.update({k: list(v) for k, v in updates.items()})
            content_tables[name] = merged
        for name, keys in (month_drops or {}).items():
            content_tables[name] = {k: v for k, v in content_tables.get(name, {}).items() if k not in set(keys)}
        content = {
            "version": version,
            "tables": content_tables,
            "info": {**current.get("info", {}), **dict(info or {})},
        }
        final = self._Path(f"{self._versions_dir()}/v{version:08d}.json")
        temp = self._Path(f"{self._versions_dir()}/.v{version:08d}.{uuid.uuid4().hex}.tmp")
        self._fs.mkdirs(self._Path(self._versions_dir()))
        out = self._fs.create(temp, False)
        out.write(bytearray(json.dumps(content, sort_keys=True).encode("utf-8")))
        out.close()
        if self._fs.exists(final) or not self._fs.rename(temp, final):
            self._fs.delete(temp, False)
            raise RuntimeError(f"another writer committed version {version} of {self.root}")
        return version
