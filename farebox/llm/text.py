"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import work_dir
from farebox.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of `folder`, with the columns its files have."""
    return spark.read.parquet(table_path(folder, table))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it as Parquet under the cluster's shared checkpoint folder.

    Later reads survive lost executors, do not repeat the work before this point and take only the
    columns they need.  Spark knows the size of the files, so it joins small tables without a shuffle.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/stored-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
