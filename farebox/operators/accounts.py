"""Rider accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.groups import linked_groups


def account_links(riders: DataFrame) -> DataFrame:
    """Link each account to the lowest one that spells its email or its username alike (item, other).

    Spellings are alike when only surrounding spaces and the case of letters
    differ.  A spelling shared by n accounts gives n - 1 links."""
    spellings = F.array(*(F.struct(F.lit(c).alias("field"), F.upper(F.trim(c)).alias("spelling")) for c in ("email", "username")))
    keys = riders.select("user_id", F.explode(spellings).alias("k")).select("user_id", "k.*").where("spelling != ''")
    lowest = keys.groupBy("field", "spelling").agg(F.min("user_id").alias("other"), F.max("user_id").alias("most")).where("other != most")
    return keys.join(lowest.drop("most"), ["field", "spelling"]).where("user_id != other").select(F.col("user_id").alias("item"), "other").distinct()


def duplicate_accounts(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Accounts in groups of two or more that share emails or usernames but for their spelling.

    Links carry on from account to account.  Returns each account with the
    lowest user_id of its group, the number of accounts in it and the
    account's own trips."""
    grouped = linked_groups(account_links(riders))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    # Only the few accounts found are looked up among the trips, before these are counted.
    own = trips.select("user_id", "trip_id").join(grouped.select(F.col("item").alias("user_id")), "user_id", "left_semi").distinct()
    counts = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_trips"))
    return grouped.withColumnRenamed("item", "user_id").join(sizes, "group_id").join(counts, "user_id", "left").select(
        "user_id", "group_id", "accounts", F.coalesce("total_trips", F.lit(0)).alias("total_trips")
    )
