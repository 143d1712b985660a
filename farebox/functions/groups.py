"""Groups of items that links join, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """For each item of ``links`` (item, other), the smallest item of its group: item and group_id.

    Each round hangs every item under its smallest neighbour, follows these
    to their ends and shrinks what hangs together to one item.  What is left
    to link at least halves each time, so a chain takes about as many rounds
    as its length has binary digits, and no group is gathered in one task.
    Intermediate results are checkpointed."""
    work_dir(links.sparkSession)
    found = links.select(F.explode(F.array("item", "other")).alias("item")).distinct().withColumn("group_id", F.col("item")).checkpoint()
    while True:
        open_links = links.select(F.greatest("item", "other").alias("item"), F.least("item", "other").alias("other")).where("item != other")
        under = open_links.groupBy("item").agg(F.min("other").alias("top")).checkpoint()
        if under.isEmpty():
            return found
        while True:
            further = under.select(F.col("item").alias("top"), F.col("top").alias("further"))
            if under.join(further, "top", "left_semi").isEmpty():
                break
            under = under.join(further, "top", "left").select("item", F.coalesce("further", "top").alias("top")).checkpoint()
        found = found.join(under.withColumnRenamed("item", "group_id"), "group_id", "left").select("item", F.coalesce("top", "group_id").alias("group_id")).checkpoint()
        for side in ("item", "other"):
            links = links.join(under.withColumnRenamed("item", side), side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
        links = links.where("item != other").distinct().checkpoint()
