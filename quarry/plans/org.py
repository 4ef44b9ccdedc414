"""Department tree queries over materialized paths like ``/<tenant>/<dept>/<dept>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side
from quarry.sources.tables import read_table, write_table

DEPT, PERSON = 11, 2


def path_prefixes(path):
    """Every prefix of a path that ends at a '/', the whole path included."""
    parts = F.split(F.regexp_replace(path, "^/|/$", ""), "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )


def subtree_members(paths: DataFrame) -> DataFrame:
    """People and departments beneath each department at any depth.

    Instead of a prefix (theta) join, every row lists its own ancestor paths
    and joins department paths on equality; the work is one row per
    (row, ancestor), linear in the table and the tree depth.
    """
    depts = paths.filter(F.col("security_type") == DEPT).select(F.col("path").alias("dpath"), F.col("ref").alias("dept_id")).distinct()
    rows = paths.filter(F.col("security_type").isin(DEPT, PERSON)).select(
        "path", "ref", "security_type", F.explode(path_prefixes(F.col("path"))).alias("anc")
    )
    j = rows.join(depts, F.col("anc") == F.col("dpath"), "inner")
    own = (F.col("security_type") == DEPT) & (F.col("ref") == F.col("dept_id")) & (F.col("path") == F.col("dpath"))
    kind = F.when(F.col("security_type") == PERSON, F.lit("person")).otherwise(F.lit("dept"))
    return j.filter(~own).select("dept_id", F.col("ref").alias("member_id"), kind.alias("kind")).distinct()


def dept_subtree_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All people and sub-departments beneath every department."""
    session.prepare(spark)
    return subtree_members(read_table(spark, tables_dir, "org_paths", ["path", "security_type", "ref"]))


def memberships(paths: DataFrame) -> DataFrame:
    """Per person and tenant: sorted distinct department paths and the primary one."""
    p = paths.filter(F.col("security_type") == PERSON)
    return p.groupBy(F.col("ref").alias("person_id"), "tenant_id").agg(
        F.array_sort(F.collect_set("path")).alias("dept_paths"),
        F.min(F.when(F.col("path_source") == 0, F.col("path"))).alias("primary_path"),
    ).withColumn("n_depts", F.size("dept_paths"))


def person_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's tenant, department paths and primary path."""
    session.prepare(spark)
    return memberships(read_table(spark, tables_dir, "org_paths", ["path", "security_type", "ref", "path_source", "tenant_id"]))


def direct_members(paths: DataFrame, path_source: int | None = None) -> DataFrame:
    """(path, person_id) of people whose row sits exactly at the path."""
    p = paths.filter(F.col("security_type") == PERSON)
    if path_source is not None:
        p = p.filter(F.col("path_source") == path_source)
    return p.select("path", F.col("ref").alias("person_id")).distinct()


def member_diff(old: DataFrame, new: DataFrame, dept_paths: DataFrame) -> DataFrame:
    """kept / added / removed per (department path, person) from two member lists."""
    o = old.distinct().withColumn("_o", F.lit(True))
    n = new.distinct().withColumn("_n", F.lit(True))
    j = o.join(n, ["path", "person_id"], "full_outer").join(dept_paths.distinct(), "path", "left_semi")
    state = F.when(F.col("_o") & F.col("_n"), F.lit("kept")).when(F.col("_n"), F.lit("added")).otherwise(F.lit("removed"))
    return j.select("path", "person_id", state.alias("state"))


def department_paths(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("security_type") == DEPT).select("path").distinct()


def move_departments(paths: DataFrame, moves: DataFrame) -> DataFrame:
    """Every row with its path after the moves; ``moves`` has ``tenant_id``, ``source`` and ``parent`` paths, one a tenant.

    The department at ``source`` comes to stand under ``parent``, with all that is beneath it.
    """
    m = small_side(moves.select(F.col("tenant_id").alias("_tenant"), "source", "parent"))
    j = paths.join(m, F.col("tenant_id") == F.col("_tenant"), "left")
    moved = F.coalesce(F.startswith("path", F.col("source")), F.lit(False))
    own_name = F.concat(F.substring_index(F.rtrim("source", F.lit("/")), "/", -1), F.lit("/"))
    new_path = F.concat("parent", own_name, F.expr("substring(path, length(source) + 1)"))
    return j.select(
        F.when(moved, new_path).otherwise(F.col("path")).alias("path"), F.col("path").alias("old_path"),
        *[c for c in paths.columns if c != "path"], moved.alias("moved"),
    )


def usual_moves(paths: DataFrame) -> DataFrame:
    """One move per tenant: its second department path in order goes under the last that isn't beneath it."""
    depts = paths.filter(F.col("security_type") == DEPT).select("tenant_id", "path")
    first = small_side(depts.groupBy("tenant_id").agg(F.min("path").alias("_first")))
    source = depts.join(first, "tenant_id").where("path > _first").groupBy("tenant_id").agg(F.min("path").alias("source"))
    others = depts.join(small_side(source), "tenant_id").where(~F.startswith("path", F.col("source")))
    return others.groupBy("tenant_id", "source").agg(F.max("path").alias("parent"))


def department_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paths table after one department of each tenant has moved, written as a new snapshot."""
    session.prepare(spark)
    paths = read_table(spark, tables_dir, "org_paths", ["path", "security_type", "ref", "path_source", "tenant_id"])
    return write_table(move_departments(paths, usual_moves(paths)), session.scratch_path(spark, "org-paths"))


SUBTREE_SQL = """
WITH d AS (SELECT DISTINCT path AS dpath, ref AS dept_id FROM org_paths WHERE security_type = 11)
SELECT DISTINCT d.dept_id, o.ref AS member_id, CASE WHEN o.security_type = 2 THEN 'person' ELSE 'dept' END AS kind
FROM d JOIN org_paths o ON starts_with(o.path, d.dpath)
WHERE o.security_type IN (2, 11) AND NOT (o.security_type = 11 AND o.ref = d.dept_id AND o.path = d.dpath)
"""

PERSON_MEMBERSHIPS_SQL = """
SELECT ref AS person_id, tenant_id, list_sort(list_distinct(list(path))) AS dept_paths,
       min(path) FILTER (WHERE path_source = 0) AS primary_path,
       CAST(len(list_distinct(list(path))) AS INTEGER) AS n_depts
FROM org_paths WHERE security_type = 2 GROUP BY ref, tenant_id
"""


def spending(paths: DataFrame, instances: DataFrame) -> DataFrame:
    """People, approvals and money of every department, all departments beneath it included.

    Approvals are added up by who started them, so each counts once in a department, however
    many places its starter has there.
    """
    amount, kept = F.coalesce("amount", F.lit(0)), F.col("delete_reason").isNull()
    started = instances.groupBy(F.col("starter_id").alias("ref")).agg(
        F.count(F.lit(1)).alias("approvals"),
        F.sum(F.when(kept & F.col("end_time").isNotNull(), amount)).alias("spent"),
        F.sum(F.when(kept & F.col("end_time").isNull(), amount)).alias("pending"),
    )
    places = paths.where(F.col("security_type") == PERSON).select("path", "ref").distinct()
    people = places.select(F.explode(path_prefixes(F.col("path"))).alias("path"), "ref").distinct()
    sums = people.join(started, "ref", "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("people"), *[F.sum(c).alias(c) for c in ("approvals", "spent", "pending")]
    )
    departments = paths.where(F.col("security_type") == DEPT).select(F.col("ref").alias("dept_id"), "path").distinct()
    return departments.join(sums, "path", "left").select(
        "dept_id", "path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("people", "approvals", "spent", "pending")]
    )


def department_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each department spends on approvals."""
    session.prepare(spark)
    paths = read_table(spark, tables_dir, "org_paths", ["path", "security_type", "ref"])
    return spending(paths, read_table(spark, tables_dir, "wf_instances", ["starter_id", "amount", "end_time", "delete_reason"]))


# DuckDB statement of the departments' spending.
DEPARTMENT_SPENDING_SQL = """
WITH d AS (SELECT DISTINCT ref AS dept_id, path FROM org_paths WHERE security_type = 11),
     m AS (SELECT DISTINCT d.dept_id, d.path, p.ref FROM d JOIN org_paths p ON p.security_type = 2 AND starts_with(p.path, d.path))
SELECT d.dept_id, d.path, count(DISTINCT m.ref) AS people, count(i.inst_id) AS approvals,
       CAST(coalesce(sum(i.amount) FILTER (i.delete_reason IS NULL AND i.end_time IS NOT NULL), 0) AS BIGINT) AS spent,
       CAST(coalesce(sum(i.amount) FILTER (i.delete_reason IS NULL AND i.end_time IS NULL), 0) AS BIGINT) AS pending
FROM d LEFT JOIN m ON m.dept_id = d.dept_id AND m.path = d.path LEFT JOIN wf_instances i ON i.starter_id = m.ref
GROUP BY d.dept_id, d.path
"""
