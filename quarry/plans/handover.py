"""A complete copy of each company's data, as when it moves to another system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side
from quarry.plans import messages as M
from quarry.sources.tables import read_table


def with_owner(df: DataFrame, key: str, owners: DataFrame, owner_key: str, owner: str = "tenant_id") -> DataFrame:
    """Add ``company``, the owner of the row that ``key`` names; null if there is none. No row is repeated."""
    one = owners.groupBy(F.col(owner_key).alias("_key")).agg(F.min(owner).alias("company"))
    return df.join(small_side(one), F.col(key) == F.col("_key"), "left").drop("_key")


def owned_tables(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """The tables to hand over with the ``company`` of every row, and a column to spread a company's rows by."""
    table = lambda name, columns=None: read_table(spark, tables_dir, name, columns)
    own = {"principals": "id", "chats": "source_id", "org_paths": "ref", "wf_instances": "inst_id"}
    tables = {name: (table(name).withColumn("company", F.col("tenant_id")), key) for name, key in own.items()}
    instances, tasks = table("wf_instances", ["inst_id", "tenant_id"]), table("wf_tasks", ["task_id", "inst_id"])
    tables["wf_tasks"] = with_owner(table("wf_tasks"), "inst_id", instances, "inst_id"), "task_id"
    owned_tasks = with_owner(tasks, "inst_id", instances, "inst_id")
    tables["task_actions"] = with_owner(table("task_actions"), "task_id", owned_tasks, "task_id", "company"), "action_id"
    stored = M.stored_messages(spark, tables_dir)
    recalls = M.cancel_outcomes(M.parse_requests(table("msg_requests", M.REQUEST_COLUMNS)), stored)
    messages, _ = M.apply_cancels(stored, M.attachments(stored), recalls)
    tables["messages"] = with_owner(messages, "source_id", table("principals", ["id", "tenant_id"]), "id"), "req_id"
    return tables


def hand_over(tables: dict[str, tuple[DataFrame, str]], folder: str) -> DataFrame:
    """Write ``company=<id>/table_name=<name>/`` below ``folder`` and count what lies there.

    A company's folder holds all its tables and nothing else. Rows without an owner are in the
    folder that Spark names for null. Rows are sorted by company over all tasks, so a large
    company is written by several and small ones get one file a table.
    """
    for name, (rows, spread) in tables.items():
        placed = rows.withColumn("table_name", F.lit(name)).repartitionByRange("company", spread)
        placed.write.mode("append").partitionBy("company", "table_name").parquet(folder)
    spark = placed.sparkSession
    written = spark.read.schema("company long, table_name string").parquet(folder)
    return written.groupBy(F.col("company").alias("tenant_id"), "table_name").agg(F.count(F.lit(1)).alias("rows"))


def company_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all companies, and account for every row by company and table."""
    session.prepare(spark)
    return hand_over(owned_tables(spark, tables_dir), session.scratch_path(spark, "handover"))
