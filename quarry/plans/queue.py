"""Queue envelope jobs: lenient decoding, path extraction, exchange routing, subscriptions, polling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session
from quarry.functions.columns import digits_to_int, digits_to_long
from quarry.operators.sequence import dense_sequence
from quarry.sources.tables import child_names, path_exists, read_table, write_table

# Parser options that accept the dirty bodies queue producers write.
LENIENT_JSON = {
    "allowComments": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowUnquotedControlChars": "true",
    "columnNameOfCorruptRecord": "_corrupt",
}

BODY_FIELDS = ["id", "tenantId", "createTime", "status", "costTime", "type", "formId", "triggerId", "syncType", "viewId",
               "errorMsg", "params", "name"]
BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BODY_FIELDS] + [T.StructField("_corrupt", T.StringType())])


def parse_body(content):
    """Lenient parse of a body into text fields; ``_corrupt`` is set when it is not an object."""
    return F.from_json(content, BODY_SCHEMA, LENIENT_JSON)


def body_ok(parsed):
    return parsed.isNotNull() & parsed["_corrupt"].isNull()


def decode(envelopes: DataFrame) -> DataFrame:
    """Typed fields of every envelope body; all null with ok false when the body is unreadable."""
    p = envelopes.select("env_id", parse_body(F.col("content")).alias("b"))
    ok = body_ok(F.col("b"))

    def g(name):
        return F.when(ok, F.col(f"b.{name}"))

    return p.select(
        "env_id", ok.alias("ok"),
        g("id").alias("body_id"), g("tenantId").alias("tenant_id"),
        F.timestamp_millis(digits_to_long(g("createTime"))).alias("create_time"),
        digits_to_int(g("status")).alias("status"), digits_to_int(g("costTime")).alias("cost_time"),
        digits_to_int(g("type")).alias("type"), g("formId").alias("form_id"), g("triggerId").alias("trigger_id"),
        digits_to_int(g("syncType")).alias("sync_type"), digits_to_long(g("viewId")).alias("view_id"),
        g("errorMsg").alias("error_msg"),
    )


def unreadable(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose body cannot be read, for the quarantine log."""
    p = envelopes.select("env_id", "content", parse_body(F.col("content")).alias("b"))
    return p.filter(~body_ok(F.col("b"))).select("env_id", "content")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leniently decoded envelope bodies; those that cannot be read are also set aside in a table."""
    session.prepare(spark)
    envelopes = read_table(spark, tables_dir, "mq_envelopes", ["env_id", "content"])
    write_table(unreadable(envelopes), session.scratch_path(spark, "unreadable-envelopes"))
    return decode(envelopes)


PARAM_SCHEMA = T.StructType([T.StructField("amount", T.StringType()), T.StructField("note", T.StringType())])
EXTRACT_PATHS = ["tenantId", "params.amount", "params.note", "viewId", "name"]


def extract_paths(envelopes: DataFrame, paths: list[str] = EXTRACT_PATHS) -> DataFrame:
    """Value text at each dotted path, null when unreadable, missing or JSON null."""
    p = envelopes.select("env_id", parse_body(F.col("content")).alias("b"))
    ok = body_ok(F.col("b"))
    params = F.from_json(F.col("b.params"), PARAM_SCHEMA, LENIENT_JSON)
    values = []
    for path in paths:
        head, _, rest = path.partition(".")
        if not rest:
            v = F.col(f"b.{head}")
        elif head == "params":
            v = params[rest]
        else:
            v = F.get_json_object(F.col(f"b.{head}"), f"$.{rest}")
        values.append(F.struct(F.lit(path).alias("path"), F.when(ok, v).alias("value")))
    return p.select("env_id", F.explode(F.array(*values)).alias("kv")).select("env_id", "kv.path", "kv.value")


def envelope_path_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values at dotted paths of every envelope body."""
    session.prepare(spark)
    return extract_paths(read_table(spark, tables_dir, "mq_envelopes", ["env_id", "content"]))


# Exchange bindings: (exchange, kind, queue, pattern).
DEFAULT_BINDINGS = [
    ("logs", "fanout", "q_a", None),
    ("logs", "fanout", "q_b", None),
    ("direct", "direct", "q_create", "form.create"),
    ("direct", "direct", "q_create", "task.create"),
    ("events", "topic", "q_form", "form.*"),
    ("events", "topic", "q_ack", "*.ack"),
    ("events", "topic", "q_sync", "sync.#"),
    ("events", "topic", "q_all", "#"),
]


def topic_regex(pattern: str) -> str:
    """Regular expression of a topic binding: '*' one word, '#' zero or more words."""
    words: list[str] = []
    for w in pattern.split("."):
        if not (w == "#" and words and words[-1] == "#"):
            words.append(w)
    if words == ["#"]:
        return "^.*$"
    out = ""
    for i, w in enumerate(words):
        if w == "#":
            out += r"(?:[^.]*\.)*" if i == 0 else r"(?:\.[^.]*)*"
            continue
        if i > 0 and not (i == 1 and words[0] == "#"):
            out += r"\."
        out += "[^.]*" if w == "*" else re.escape(w)
    return "^" + out + "$"


def route_bindings(envelopes: DataFrame, bindings=DEFAULT_BINDINGS, key_col: str = "routing_key") -> DataFrame:
    """One row per distinct (message, exchange, queue) its routing key reaches.

    The binding list is configuration held on the driver, so it becomes one
    array expression per row instead of a join: each message is read once.
    """
    key = F.col(key_col)
    hits = []
    for exchange, kind, queue, pattern in bindings:
        if kind == "fanout":
            cond = F.lit(True)
        elif kind == "direct":
            cond = key == F.lit(pattern)
        else:
            cond = key.rlike(topic_regex(pattern))
        hits.append(F.when(cond, F.struct(F.lit(exchange).alias("exchange"), F.lit(queue).alias("queue"))))
    matched = F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull()))
    return envelopes.select("env_id", F.explode(matched).alias("h")).select("env_id", "h.exchange", "h.queue")


def binding_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue routing of every envelope through fanout, direct and topic exchanges."""
    session.prepare(spark)
    return route_bindings(read_table(spark, tables_dir, "mq_envelopes", ["env_id", "routing_key"]))


def subscribe(envelopes: DataFrame, topic: str, tags: list[str]) -> DataFrame:
    return envelopes.filter((F.col("topic") == topic) & F.col("tag").isin(*tags)).select("env_id", "tag", "msg_key")


def topic_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of topic form_trigger with tag create or update."""
    session.prepare(spark)
    return subscribe(read_table(spark, tables_dir, "mq_envelopes", ["env_id", "topic", "tag", "msg_key"]), "form_trigger", ["create", "update"])


def poll_and_mark_rows(envelopes: DataFrame) -> DataFrame:
    """Process NEW rows in (sent_at, env_id) order; every row leaves marked DONE.

    Rows already DONE are not processed again, so re-running on the written
    result processes nothing twice.
    """
    new = envelopes.filter(F.col("state") == "NEW")
    seq = dense_sequence(new.select("env_id", "sent_at"), ["sent_at", "env_id"], out="processed_seq")
    dec = decode(new.select("env_id", "content")).select("env_id", F.col("ok").alias("decoded_ok"))
    processed = seq.join(dec, "env_id").select("env_id", "processed_seq", "decoded_ok")
    out = envelopes.select("env_id").join(processed, "env_id", "left")
    return out.select("env_id", F.lit("DONE").alias("state"), "processed_seq", "decoded_ok")


def poll_and_mark(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The envelope table after one polling run, written with every row marked.

    A run with the ``folder`` of an earlier one starts from the table which that left there, so
    it only processes envelopes that have come since.
    """
    session.prepare(spark)
    envelopes = read_table(spark, tables_dir, "mq_envelopes", ["env_id", "sent_at", "state", "content"])
    folder = folder or session.scratch_path(spark, "envelopes")
    runs = [int(name) for name in child_names(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    if runs:
        marked = spark.read.parquet(f"{folder}/{max(runs)}").select("env_id", F.col("state").alias("_marked"))
        state = F.coalesce("_marked", "state").alias("state")
        envelopes = envelopes.join(marked, "env_id", "left").select("env_id", "sent_at", state, "content")
    return write_table(poll_and_mark_rows(envelopes), f"{folder}/{max(runs, default=0) + 1}")


TOPIC_SUBSCRIBE_SQL = """
SELECT env_id, tag, msg_key FROM mq_envelopes WHERE topic = 'form_trigger' AND tag IN ('create', 'update')
"""
