"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import stored


def _to_least(edges: DataFrame, join_self: bool) -> DataFrame:
    """Link the neighbours `b` of each node `a` to the least node among them and `a`."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    linked = edges.join(least, "a").select(F.col("b").alias("node"), "root", "a")
    if join_self:
        return linked.select("node", "root").union(least.select("a", "root")).where("node != root").distinct()
    return linked.where("node > a").select("node", "root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (a, b) but the least of its component, that least node: node and root.

    Rounds alternate between linking the larger neighbours of every node, and then its smaller
    ones, to the least node in sight, until nothing changes.  Each round only groups and joins, so
    no component is ever gathered in one place; the number of rounds grows with the logarithm of
    its width.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    state = None
    while True:
        new = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if new == state:
            return current
        state = new
        both = current.select(F.col("node").alias("a"), F.col("root").alias("b"))
        both = both.union(both.select("b", "a"))
        large = _to_least(both, join_self=False)
        current = stored(_to_least(large.select(F.col("node").alias("a"), F.col("root").alias("b")), join_self=True))
