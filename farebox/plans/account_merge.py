"""Merge the accounts of one rider into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.groups import linked_groups
from farebox.operators.accounts import account_links
from farebox.plans.corrections import replace_trips
from farebox.session import work_dir
from farebox.sources.schemas import RIDERS, TRIPS
from farebox.sources.store import MONTHLY_TABLES, TripStore


def merge_accounts(store: TripStore, riders: DataFrame, routes: DataFrame, modes: DataFrame, now=None) -> DataFrame:
    """Merge accounts that share an email or username but for its spelling, with their trips and monthly summaries.

    The lowest user_id of a group stays.  It keeps its values, and takes
    those it lacks from the next account that has them.  The store's table
    ``riders`` then holds all accounts that are left; it, the trips and the
    summaries change in one commit.  Returns one row per group: the account
    that stays, how many were merged into it and the trips it took over."""
    store.begin()
    work_dir(store.spark)
    groups = linked_groups(account_links(riders)).select(F.col("item").alias("user_id"), "group_id")
    values = [c for c in RIDERS.fieldNames() if c != "user_id"]
    first_known = (F.min_by(c, F.when(F.col(c).isNotNull(), F.col("user_id"))).alias(c) for c in values)
    merged = riders.join(groups, "user_id").groupBy("group_id").agg((F.count(F.lit(1)) - 1).alias("merged_accounts"), *first_known)
    merged = merged.withColumnRenamed("group_id", "user_id").checkpoint()
    left = riders.join(groups, "user_id", "left_anti").select(*RIDERS.fieldNames()).unionByName(merged.drop("merged_accounts"))

    # Few accounts are given up as a rule; kept apart, their size lets Spark leave the trips where they are.
    given_up = store.keep("given_up_accounts", groups.where("user_id != group_id"))
    month = MONTHLY_TABLES["trips"]().alias("month")
    months = [r["month"] for r in store.read("trips").join(given_up, "user_id", "left_semi").select(month).distinct().collect()]
    old, taken_over = F.struct(*TRIPS.fieldNames()), F.col("group_id").isNotNull()
    trips = store.read_months("trips", months).join(given_up, "user_id", "left").select(
        old.alias("old"), taken_over.alias("changed"), old.withField("user_id", F.col("group_id")).alias("new")
    )
    changes, _, new = replace_trips(store, trips, months, routes, modes, now)
    changes["tables"]["riders"] = [store.write("riders", left)]
    store.commit(info={"job": "account merge"}, **changes)

    moved = new.groupBy("user_id").agg(F.count_distinct("trip_id").alias("moved_trips"))
    return merged.join(moved, "user_id", "left").select("user_id", "merged_accounts", *values, F.coalesce("moved_trips", F.lit(0)).alias("moved_trips"))
