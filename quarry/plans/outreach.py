"""What a company's helper sends to its users: weekly briefs, announcements and reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.columns import label_of, topic_for
from quarry.operators.joins import small_side
from quarry.operators.sequence import dense_sequence
from quarry.plans import messages as M
from quarry.plans.delivery import LEFT_GROUP
from quarry.sources.tables import path_exists, read_table, write_table
from quarry.streaming.staging import drain, replay_batches, replayed_batches

USER, HELPER, ACTIVE = 2, 7, 0
WAVE = 1000
TOP = 3


def active_users(principals: DataFrame) -> DataFrame:
    return principals.where((F.col("type") == USER) & (F.col("status") == ACTIVE))


def company_briefs(messages: DataFrame, instances: DataFrame, principals: DataFrame) -> DataFrame:
    """Per company and week (from Monday): messages, senders, approvals and the busiest senders.

    Messages are first added up by sender, so a busy week is never in one task.
    """
    week = lambda c: F.date_trunc("week", c).cast("date").alias("week_start")
    senders = small_side(principals.select(F.col("id").alias("source_id"), "tenant_id", label_of(F.col("fullname"), F.col("name")).alias("label")))
    keys = ["tenant_id", "week_start"]
    by_sender = messages.groupBy("source_id", week("created_at")).agg(F.count(F.lit(1)).alias("n")).join(senders, "source_id")
    totals = by_sender.groupBy(*keys).agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("senders"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "source_id"))
    best = by_sender.withColumn("place", place).where(F.col("place") <= TOP)
    line = F.concat("label", F.lit(" ("), F.col("n").cast("string"), F.lit(")"))
    best = best.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("best"))
    approvals = instances.groupBy("tenant_id", week("start_time")).agg(F.count(F.lit(1)).alias("approvals"), F.sum("amount").alias("amount"))
    recipients = active_users(principals).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("recipients"))
    numbers = lambda *names: [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names]
    return totals.join(best, keys).join(approvals, keys, "full_outer").join(recipients, "tenant_id", "left").select(
        *keys, *numbers("messages", "senders", "approvals", "amount"),
        F.coalesce("best.line", F.array().cast("array<string>")).alias("top_senders"), *numbers("recipients"),
    )


def weekly_company_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brief of every company and week; each is published to the company's active users."""
    messages = M.stored_messages(spark, tables_dir)
    principals = read_table(spark, tables_dir, "principals", ["id", "tenant_id", "type", "status", "name", "fullname"])
    instances = read_table(spark, tables_dir, "wf_instances", ["tenant_id", "start_time", "amount"])
    folder = session.scratch_path(spark, "briefs")
    briefs = write_table(company_briefs(messages, instances, principals), f"{folder}/briefs")
    users = active_users(principals).select("tenant_id", topic_for(F.col("id")).alias("topic"))
    payload = F.to_json(F.struct(*[c for c in briefs.columns if c != "recipients"])).alias("payload")
    write_table(users.join(small_side(briefs), "tenant_id").select("topic", payload), f"{folder}/outbox")
    return briefs


def announcement_waves(principals: DataFrame, size: int = WAVE) -> DataFrame:
    """The active users of companies that have a helper, by ascending id in waves of ``size``."""
    helpers = principals.where(F.col("type") == HELPER).groupBy("tenant_id").agg(F.min("id").alias("helper_id"))
    users = active_users(principals).select(F.col("id").alias("user_id"), "tenant_id").join(small_side(helpers), "tenant_id")
    placed = dense_sequence(users, ["user_id"], out="wave", start=0).withColumn("wave", F.expr(f"wave div {size} + 1"))
    return placed.select("user_id", "tenant_id", "helper_id", topic_for(F.col("user_id")).alias("topic"), "wave")


def publish_waves(waves: DataFrame, text: str, folder: str, seconds: int = 0) -> DataFrame:
    """Publish an announcement to one wave after the other, ``seconds`` apart, and return what was published.

    Waves are laid down once. A run with the ``folder`` of a stopped one publishes those that are left.
    """
    spark = waves.sparkSession
    if path_exists(spark, f"{folder}/waves/_ORDERED"):
        stream = replayed_batches(spark, f"{folder}/waves", waves.schema)
    else:
        stream = replay_batches(waves, f"{folder}/waves", "wave")
    writer = stream.withColumn("text", F.lit(text)).writeStream.format("parquet").option("path", f"{folder}/outbox").option("checkpointLocation", f"{folder}/checkpoint")
    if seconds:
        query = writer.trigger(processingTime=f"{seconds} seconds").start()
        query.processAllAvailable()
        query.stop()
    else:
        drain(writer.trigger(availableNow=True).start())
    return spark.read.schema(waves.schema).parquet(f"{folder}/outbox")


def helper_broadcast(spark: SparkSession, tables_dir: str, text: str = "The service has been updated.", folder: str | None = None) -> DataFrame:
    """One announcement from each company's helper to its active users, published in waves of 1,000."""
    session.prepare(spark)
    principals = read_table(spark, tables_dir, "principals", ["id", "tenant_id", "type", "status"])
    return publish_waves(announcement_waves(principals), text, folder or session.scratch_path(spark, "broadcast"))


def silent_users(messages: DataFrame, chats: DataFrame, principals: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Active users with unread helper messages whose last stored message is older than ``days``, or who never wrote."""
    unread = chats.where((F.col("target_type") == HELPER) & (F.col("status") != LEFT_GROUP)).groupBy(F.col("source_id").alias("user_id")).agg(F.sum("unread").alias("unread"))
    last = messages.groupBy(F.col("source_id").alias("user_id")).agg(F.max("created_at").alias("last_sent_at"))
    users = active_users(principals).select(F.col("id").alias("user_id"), "tenant_id", F.col("name").alias("username"))
    since = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    return users.join(unread.where("unread > 0"), "user_id").join(last, "user_id", "left").where(F.col("last_sent_at").isNull() | (F.col("last_sent_at") < since)).select(
        "user_id", "tenant_id", "username", F.col("unread").cast("long").alias("unread"), "last_sent_at"
    )


def inactive_user_reminders(spark: SparkSession, tables_dir: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Whom to remind to log in, as of a time in UTC."""
    messages = M.stored_messages(spark, tables_dir)
    chats = read_table(spark, tables_dir, "chats", ["source_id", "target_type", "status", "unread"])
    return silent_users(messages, chats, read_table(spark, tables_dir, "principals", ["id", "tenant_id", "type", "status", "name"]), as_of)
