"""Chat formatting of logged conversations.

A chat service that logs the whole conversation after every turn leaves a trail of snapshots, each
the beginning of the next.  Rolling hashes over the turns identify every beginning; a conversation
whose own hash is the beginning of a longer one is dropped before the rest is rendered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around each turn; `{role}` stands for the turn's role.
TURN_START = "<|im_start|>{role}\n"
TURN_END = "<|im_end|>\n"


def _turns(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).distinct()


def snapshot_hashes(conversations: DataFrame) -> DataFrame:
    """For each conversation (conv_id) the rolling hashes of its beginnings, the whole one last."""
    turns = _turns(conversations).select("conv_id", "turn", "role", F.unhex(F.sha2(F.concat_ws("\x1f", "role", "text"), 256)).alias("digest"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "digest")))

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            for digests in batch["digests"]:
                rolling, found = hashlib.sha256(), []
                for digest in digests:
                    rolling.update(digest.as_py())
                    found.append(rolling.digest())
                prefixes.append(found)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(prefixes, pa.list_(pa.binary()))], ["conv_id", "prefixes"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    digests = turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.col("turns.digest").alias("digests"))
    return digests.mapInArrow(roll, f"conv_id {kind}, prefixes array<binary>")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conv_id and n_turns of conversations that no longer one begins with; of equal ones the smallest conv_id."""
    hashed = snapshot_hashes(conversations)
    whole = hashed.select("conv_id", F.element_at("prefixes", -1).alias("whole"), F.size("prefixes").cast("long").alias("n_turns"))
    longest = whole.groupBy("whole", "n_turns").agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("whole")).distinct()
    return longest.join(beginnings, "whole", "left_anti").select("conv_id", "n_turns")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render the maximal conversations of `conversations` (conv_id, turn, role, text).

    Returns conv_id, n_turns and rendered, the turns in order between their marks.  Repeated rows
    count once; different rows of one turn follow each other by role and text.  A null role or text
    counts as empty, a null turn comes first, and rows without conv_id form one conversation.  An
    empty table gives no rows; other columns are ignored.
    """
    kept = maximal_conversations(conversations).withColumnRenamed("conv_id", "kept_id")
    turns = _turns(conversations)
    start, _, after = TURN_START.partition("{role}")
    turn = F.concat(F.lit(start), "role", F.lit(after), "text", F.lit(TURN_END))
    shown = F.array_sort(F.collect_list(F.struct("turn", "role", "text", turn.alias("shown"))))
    return (
        turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns")
        .agg(F.array_join(shown["shown"], "").alias("rendered"))
    )
