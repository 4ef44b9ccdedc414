"""Readable transcripts of all conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.columns import label_of
from quarry.operators.joins import small_side
from quarry.operators.sequence import positions_in_groups
from quarry.plans import messages as M
from quarry.sources.tables import read_table, write_table

RECALLED_TYPE = 5


def conversation_of(route, source_id, target_id):
    """``g/<group>`` for group messages, else ``p/<id>/<id>`` with the smaller id first, for both directions."""
    low, high = F.least(source_id, target_id).cast("string"), F.greatest(source_id, target_id).cast("string")
    return F.when(route == "group", F.concat(F.lit("g/"), target_id.cast("string"))).otherwise(F.concat(F.lit("p/"), low, F.lit("/"), high))


def transcripts(messages: DataFrame, recalls: DataFrame, principals: DataFrame) -> DataFrame:
    """One row a message, sorted by conversation and position; recalled ones keep their place without their text.

    ``recalls`` are the outcomes of recall requests.
    """
    gone = recalls.where(F.col("outcome") == "cancelled").select(F.col("message_req_id").alias("_gone")).distinct()
    people = small_side(principals.select(F.col("id").alias("_id"), label_of(F.col("fullname"), F.col("name")).alias("sender")))
    recalled = F.col("_gone").isNotNull()
    text = F.when(~recalled & (F.col("content_type") == M.TEXT), M.text_of(F.col("content")))
    rows = messages.join(gone, F.col("req_id") == F.col("_gone"), "left").join(people, F.col("source_id") == F.col("_id"), "left").select(
        "req_id", conversation_of(F.col("route"), F.col("source_id"), F.col("target_id")).alias("conversation"), "sender",
        F.col("created_at").alias("sent_at"), F.when(recalled, RECALLED_TYPE).otherwise(F.col("content_type")).alias("content_type"),
        text.alias("text"), recalled.alias("recalled"),
    )
    placed = positions_in_groups(rows, "conversation", ["sent_at", "req_id"])
    return placed.select("req_id", "conversation", "seq", "sender", "sent_at", "content_type", "text", "recalled")


def conversation_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of all stored messages.

    Each file holds a range of conversations in order, so a reader of one conversation skips
    all other files and row groups by their statistics.
    """
    messages = M.stored_messages(spark, tables_dir)
    requests = M.parse_requests(read_table(spark, tables_dir, "msg_requests", M.REQUEST_COLUMNS))
    recalls = M.cancel_outcomes(requests, messages)
    return write_table(transcripts(messages, recalls, read_table(spark, tables_dir, "principals", M.PRINCIPAL_COLUMNS)), session.scratch_path(spark, "archive"))
