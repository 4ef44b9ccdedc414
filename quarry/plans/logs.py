"""Web access and application log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.logparse import ACCESS_LOG_PATTERN, parse_access_log
from quarry.sources.tables import read_table, write_table


def parse_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per line with its parsed fields and a ``parsed`` flag."""
    p = parse_access_log(F.col(line_col))
    return lines.select(F.col(id_col), p.alias("p")).select(id_col, "p.*")


def log_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests and bytes per (ip, user, request).

    User '-' and unparsed lines share the all-null key; unparsed lines add 0
    bytes and '-' byte counts add 0. The aggregation is partial per partition
    before the shuffle, so a hot address only ships one partial row per task.
    """
    p = parse_access_log(F.col(line_col))
    keyed = lines.select(p.alias("p")).select(
        F.when(F.col("p.parsed") & (F.col("p.user") != "-"), F.col("p.ip")).alias("ip"),
        F.when(F.col("p.parsed") & (F.col("p.user") != "-"), F.col("p.user")).alias("user"),
        F.when(F.col("p.parsed") & (F.col("p.user") != "-"), F.col("p.request")).alias("request"),
        F.coalesce(F.col("p.bytes"), F.lit(0)).alias("nbytes"),
    )
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nbytes").cast("long").alias("bytes")
    )


def line_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Frequencies of identical whole values of ``col``."""
    return df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias(out))


def access_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report of requests and bytes per client address, user and request line, and return it."""
    session.prepare(spark)
    lines = read_table(spark, tables_dir, "access_lines", ["line"])
    return write_table(log_stats(lines), session.scratch_path(spark, "access-report"))


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line split into typed fields, unparsable lines flagged."""
    session.prepare(spark)
    return parse_lines(read_table(spark, tables_dir, "access_lines", ["line_id", "line"]))


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact access line occurs."""
    session.prepare(spark)
    return line_counts(read_table(spark, tables_dir, "access_lines", ["line"]), "line")


# DuckDB statement of the access-line statistics.
ACCESS_LOG_STATS_SQL = f"""
WITH p AS (
  SELECT regexp_extract(line, '{ACCESS_LOG_PATTERN}', 1) AS ip,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 3) AS usr,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 5) AS request,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 7) AS b
  FROM access_lines
), k AS (
  SELECT CASE WHEN ip <> '' AND usr <> '-' THEN ip END AS ip,
         CASE WHEN ip <> '' AND usr <> '-' THEN usr END AS "user",
         CASE WHEN ip <> '' AND usr <> '-' THEN request END AS request,
         CASE WHEN ip <> '' AND b <> '-' THEN CAST(b AS BIGINT) ELSE 0 END AS nbytes
  FROM p
)
SELECT ip, "user", request, count(*) AS n, CAST(sum(nbytes) AS BIGINT) AS bytes
FROM k GROUP BY ip, "user", request
"""

# DuckDB statement of the exact-line frequencies.
LINE_FREQUENCY_SQL = "SELECT line, count(*) AS n FROM access_lines GROUP BY line"


def shipped_logs(events: DataFrame) -> DataFrame:
    """Application log events as compact records, keyed by the service that wrote them."""

    def part(name: str, unknown: str):
        c = F.col(name)
        return F.when(c.isNull() | (c == ""), unknown).otherwise(F.translate(c, " -_", "..."))

    parts = part("service_group", "unKnowGroup"), part("service_artifact", "unKnowArtifact"), part("service_version", "unKnowVersion")
    rows = events.select(
        "log_id",
        F.concat_ws("_", *parts).alias("key"),
        F.translate("message", "/ \t\n", "-").alias("message"),
        "level",
        F.coalesce("host", F.lit("unKnow")).alias("host"),
    )
    return rows.withColumn("payload", F.to_json(F.struct("message", F.col("key").alias("type"), "level", "host")))


def app_log_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all application log events to a folder and return what it holds."""
    path = session.scratch_path(spark, "shipped_logs")
    shipped_logs(read_table(spark, tables_dir, "app_logs")).write.parquet(path)
    return spark.read.parquet(path)


VISIT_PAUSE_SECONDS = 30 * 60


def visits(parsed: DataFrame, pause: int = VISIT_PAUSE_SECONDS) -> DataFrame:
    """Visits of each (ip, agent): a line more than ``pause`` seconds after the one before starts a new one.

    Lines within one slot of ``pause`` seconds are always of the same visit, so they are added up
    before anything is put in order. However busy a visitor is, the window sees one row a slot.
    Lines without a time are left out.
    """
    visitor, order = ["ip", "agent"], F.struct("ts", "line_id", "request")
    slots = parsed.where("ts is not null").groupBy(*visitor, F.floor(F.unix_micros("ts") / (pause * 1_000_000)).alias("slot")).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
    )
    in_time = Window.partitionBy(*visitor).orderBy("slot")
    waited = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(in_time))
    begins = F.when(waited <= pause * 1_000_000, 0).otherwise(1)
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_time))
    return numbered.groupBy(*visitor, "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")],
    ).select(
        *visitor, "visit", F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"),
        "requests", "errors", "bytes", F.col("first.request").alias("entry"), F.col("last.request").alias("exit"),
    )


def web_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who came to the web site, for how long, what they asked for first and last, and what failed."""
    return visits(access_log_parse(spark, tables_dir))
