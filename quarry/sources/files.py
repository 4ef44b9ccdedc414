"""Text-format readers built on ``spark.read.text`` and native column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def parse_libsvm(line, num_features: int):
    """(label, array of ``num_features`` doubles) from 'label i:v ...' with 1-based indexes."""
    parts = F.split(F.trim(line), " +", -1)
    entries = F.filter(F.slice(parts, 2, F.size(parts)), lambda p: p != "")
    m = F.map_from_entries(F.transform(entries, lambda kv: F.struct(
        F.substring_index(kv, ":", 1).cast("int").alias("k"), F.substring_index(kv, ":", -1).cast("double").alias("v"))))
    feats = F.transform(F.sequence(F.lit(1), F.lit(num_features)), lambda i: F.coalesce(m[i], F.lit(0.0)))
    return F.element_at(parts, 1).cast("double"), feats


def parse_dense(line, labelled: bool = True):
    """(label, doubles) from 'label,v0 v1 ...' or from space-separated doubles alone."""
    if labelled:
        label = F.substring_index(line, ",", 1).cast("double")
        body = F.substring_index(line, ",", -1)
    else:
        label, body = F.lit(None).cast("double"), line
    vals = F.transform(F.filter(F.split(F.trim(body), " +", -1), lambda p: p != ""), lambda p: p.cast("double"))
    return label, vals


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str, trim_cols: list[str] = ()) -> DataFrame:
    """Split lines on a literal separator and cast to ``schema``; only ``trim_cols`` are trimmed."""
    import re

    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = parts[i]
        if f.name in trim_cols:
            raw = F.trim(raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.when(raw == "", None).otherwise(raw.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def read_arff(spark: SparkSession, path: str) -> tuple[DataFrame, str, dict]:
    """An attribute-relation file typed from its header; returns the table, the class attribute (the last)
    and the declared values of each nominal attribute.

    Only the '@' header lines reach the driver; data lines are read and cast by Spark.
    """
    lines = spark.read.text(path)
    header = [r["value"].strip() for r in lines.filter(F.col("value").startswith("@")).collect()]
    attrs = []
    for line in header:
        if line.lower().startswith("@attribute"):
            _, name, kind = line.split(None, 2)
            nominal = kind.strip().startswith("{")
            values = [v.strip() for v in kind.strip()[1:-1].split(",")] if nominal else None
            attrs.append((name, "nominal" if nominal else kind.strip().lower(), values))
    body = lines.filter(~F.col("value").startswith("@") & (F.trim("value") != "") & ~F.col("value").startswith("%"))
    parts = F.split(F.col("value"), ",", -1)
    cols = []
    for i, (name, kind, _) in enumerate(attrs):
        raw = F.trim(parts[i])
        raw = F.when(raw == "?", None).otherwise(raw)
        cols.append((raw.try_cast("double") if kind in ("numeric", "real", "integer") else raw).alias(name))
    return body.select(*cols), attrs[-1][0], {a[0]: a[2] for a in attrs}
