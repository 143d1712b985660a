"""Streaming readers: trip and feed files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.schemas import SCHEMAS
from farebox.sources.tables import table_path


# Files of a stored table that one micro-batch takes.
FILES_PER_TRIGGER = 200


def stored_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The whole table ``name`` of ``folder``, one file or many, read as a
    stream of at most ``max_files`` files at a time (all at once if None)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A stream takes a single file only by a pattern; this one matches just the table, file or folder.
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of table ``name`` arriving in ``folder``, read as a
    stream with the table's declared schema.  ``file_glob`` picks the files
    (default ``<name>.parquet`` and ``<name>-*.parquet``); files are taken
    in arrival order, ``max_files_per_trigger`` at a time."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", file_glob or f"{name}*.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
