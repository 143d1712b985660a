"""Exact duplicates by a tree-merge of sorted digest runs.

Every text is reduced to a digest.  Rows are spread over runs by their id, each run is sorted by
digest and keeps one entry per text, and rounds of merges combine `FAN_IN` neighbouring runs until
one entry per text is left.  A text copied in a third of all rows therefore never meets in one
task: each run sends on one entry for it.  The way back is the same tree, from the top down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import lower_ascii, shuffle_partitions, stored

FAN_IN = 16
#: A second hash and the length confirm that equal digests come from equal texts.
KEY = ["digest", "check", "size"]


def _merge(runs: DataFrame) -> DataFrame:
    """One entry per text and run: the smallest and largest id and the number of rows."""
    return (
        runs.repartition("run", *KEY)
        .sortWithinPartitions("run", *KEY)
        .groupBy("run", *KEY)
        .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n"))
    )


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For each row of `docs` (doc_id, text), the row of the same text that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    `keep` says whether the `largest` or the `smallest` doc_id of equal texts stays.  Returns
    doc_id, keep_id, group_size, kept and text_sha256, one row for each input row.  Rows that
    repeat a doc_id are counted each and share its fate.  A row without doc_id stays only if no
    row of its text has one.  Other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    text = lower_ascii(F.coalesce("text", F.lit("")))
    levels = 1
    while FAN_IN**levels < shuffle_partitions(docs.sparkSession):
        levels += 1
    hashed = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("check"),
        F.length("text").alias("size"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(FAN_IN**levels)).alias("run"),
    )
    rows = stored(hashed)
    runs = [_merge(rows.select("run", *KEY, F.col("doc_id").alias("least"), F.col("doc_id").alias("most"), F.lit(1).alias("n")))]
    for _ in range(levels):
        above = runs[-1].withColumn("run", F.floor(F.col("run") / FAN_IN))
        runs.append(_merge(above))

    def hand_down(found: DataFrame, level: DataFrame) -> DataFrame:
        below = level.select(F.col("run").alias("own_run"), F.floor(F.col("run") / FAN_IN).alias("run"), *KEY)
        return below.join(found, ["run", *KEY]).select(F.col("own_run").alias("run"), *KEY, "keep_id", "group_size")

    kept = F.col("most" if keep == "largest" else "least").alias("keep_id")
    top = runs[-1].select("run", *KEY, kept, F.col("n").alias("group_size"))
    found = reduce(hand_down, reversed(runs[:-1]), top)
    return rows.join(found, ["run", *KEY]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The rows of `docs`, with all their columns, whose text no other row to be kept repeats.

    Rows are dropped by doc_id, so all rows of a dropped id go; rows without doc_id stay.
    """
    copies = exact_duplicates(docs, keep).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
