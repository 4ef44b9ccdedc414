"""Who knows whom: contacts from chats, suggestions of colleagues and search in one's own conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.text import search_tokens
from quarry.operators.joins import small_side
from quarry.plans import messages as M
from quarry.plans.delivery import LEFT_GROUP
from quarry.plans.outreach import active_users
from quarry.plans.search import analyze_query
from quarry.sources.tables import read_table

TOP = 10
# Contacts of one person are met in parts of about this many.
PART = 256


def contact_pairs(chats: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, contact_id) in both directions for users with a chat between them in either."""
    a, b = F.col("source_id"), F.col("target_id")
    ids = users.select("user_id")
    pairs = chats.where(a != b).select(F.least(a, b).alias("user_id"), F.greatest(a, b).alias("contact_id")).distinct()
    pairs = pairs.join(small_side(ids), "user_id", "left_semi").join(small_side(ids.withColumnRenamed("user_id", "contact_id")), "contact_id", "left_semi")
    both = F.explode(F.array(F.struct("user_id", "contact_id"), F.struct(F.col("contact_id").alias("user_id"), F.col("user_id").alias("contact_id"))))
    return pairs.select(both.alias("p")).select("p.*")


def suggestions(chats: DataFrame, principals: DataFrame, top: int = TOP) -> DataFrame:
    """Per user the ``top`` colleagues who share most contacts with them and aren't contacts yet.

    Colleagues meet at a shared contact. One who knows very many people is cut into parts that
    different tasks take.
    """
    users = active_users(principals).select(F.col("id").alias("user_id"), "tenant_id")
    contacts = contact_pairs(chats, users)
    known = contacts.join(small_side(users), "user_id")
    parts = known.groupBy("contact_id", "tenant_id").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    known = known.join(parts, ["contact_id", "tenant_id"])
    here = known.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    there = known.select("contact_id", "tenant_id", F.col("user_id").alias("suggested_id"), F.pmod(F.xxhash64("user_id"), "parts").alias("part"))
    shared = here.join(there, ["contact_id", "tenant_id", "part"]).where("user_id <> suggested_id").groupBy("user_id", "suggested_id").agg(
        F.count(F.lit(1)).alias("shared"))
    new = shared.join(contacts.withColumnRenamed("contact_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("shared"), "suggested_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "suggested_id", "shared")


def contact_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten colleagues for every user to get in touch with."""
    session.prepare(spark)
    principals = read_table(spark, tables_dir, "principals", ["id", "tenant_id", "type", "status"])
    return suggestions(read_table(spark, tables_dir, "chats", ["source_id", "target_id"]), principals)


def visible_hits(messages: DataFrame, recalls: DataFrame, chats: DataFrame, principals: DataFrame, terms: list[str], top: int = TOP) -> DataFrame:
    """Per user the ``top`` newest messages of their own conversations that hold all ``terms``, and how many do.

    Hits of a group are counted and cut to the newest before they meet its members, so a busy
    group costs each member ``top`` rows at most. ``recalls`` are the outcomes of recall requests.
    """
    gone = recalls.where(F.col("outcome") == "cancelled").select(F.col("message_req_id").alias("req_id"))
    found = messages.where(F.col("content_type") == M.TEXT).withColumn("text", M.text_of(F.col("content")))
    holds = F.size(F.array_intersect(search_tokens(F.col("text")), F.array(*map(F.lit, terms)).cast("array<string>"))) == len(set(terms))
    found = found.where(holds & F.lit(bool(terms))).join(gone, "req_id", "left_anti")
    grouped = F.col("route") == "group"
    places = F.when(grouped | (F.col("route") == "single"), F.array("target_id")).otherwise(F.array().cast("array<bigint>"))
    places = F.when(grouped, places).otherwise(F.array_distinct(F.concat(F.array("source_id"), places)))
    hits = found.select(grouped.alias("grouped"), F.explode(places).alias("place"), "req_id", "created_at", "text")

    newest = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("created_at"), F.desc("req_id")))
    first = hits.withColumn("rank", newest("grouped", "place")).where(F.col("rank") <= top).drop("rank")
    totals = hits.groupBy("grouped", "place").agg(F.count(F.lit(1)).alias("total_hits"))

    users = active_users(principals).select(F.col("id").alias("user_id"))
    members = chats.where(~F.col("status").eqNullSafe(LEFT_GROUP)).select(F.lit(True).alias("grouped"), F.col("target_id").alias("place"), F.col("source_id").alias("user_id"))
    viewers = members.distinct().unionByName(users.select(F.lit(False).alias("grouped"), F.col("user_id").alias("place"), "user_id"))
    viewers = viewers.join(small_side(users), "user_id", "left_semi")
    seen = viewers.join(totals, ["grouped", "place"]).groupBy("user_id").agg(F.sum("total_hits").alias("total_hits"))
    listed = viewers.join(first, ["grouped", "place"]).withColumn("rank", newest("user_id")).where(F.col("rank") <= top)
    return listed.join(seen, "user_id").select("user_id", "rank", "req_id", "created_at", "text", "total_hits")


def message_search(spark: SparkSession, tables_dir: str, query: str = "Zeaket tigraix") -> DataFrame:
    """Every user's newest hits for a query in what they wrote, received or can read in their groups."""
    messages = M.stored_messages(spark, tables_dir)
    recalls = M.cancel_outcomes(M.parse_requests(read_table(spark, tables_dir, "msg_requests", M.REQUEST_COLUMNS)), messages)
    chats = read_table(spark, tables_dir, "chats", ["source_id", "target_id", "status"])
    principals = read_table(spark, tables_dir, "principals", ["id", "type", "status"])
    return visible_hits(messages, recalls, chats, principals, analyze_query(spark, query))
