"""Chat message intake and the jobs over stored messages.

Raw requests arrive as JSON bodies. Intake parses them with a declared schema,
validates sender and target against the principals table, routes by target
type, drops re-sends of a uuid within a day of its last stored copy, and
quarantines everything else with a reason code.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session
from quarry.functions.columns import digits_to_int, digits_to_long, format_millis_text, topic_for
from quarry.operators.dedup import mark_repeats
from quarry.operators.joins import small_side
from quarry.operators.sequence import dense_sequence
from quarry.sources.stored import built_once
from quarry.sources.tables import path_exists, read_table, table_path, write_table

CONTENT_FIELDS = ["uuid", "tenantId", "sourceId", "sourceType", "targetId", "contentType", "content", "createdAt"]

# Every body field is read as text: JSON numbers come back as their spelling,
# so quoted and unquoted ids are handled alike by the digit casts.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("content", T.StructType([T.StructField(f, T.StringType()) for f in CONTENT_FIELDS])),
        T.StructField("_corrupt", T.StringType()),
    ]
)

SEND = "message/send"
CANCEL = "message/cancel"
HELPER_TYPE = 7
TEXT = 0
ROUTES = {1: "group", 11: "group", 2: "single", 13: "single", 7: "assistant"}
RESEND_HORIZON_SECONDS = 24 * 3600

REQUEST_COLUMNS = ["req_id", "recv_at", "topic", "body"]
PRINCIPAL_COLUMNS = ["id", "tenant_id", "type", "name", "fullname"]

MESSAGE_COLUMNS = [
    "message_id", "req_id", "uuid", "tenant_id", "source_id", "source_type", "target_id", "target_type",
    "route", "content_type", "content", "client_at", "created_at",
]


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed request fields; ``is_object`` tells whether the body is a JSON object."""
    j = F.from_json(F.col("body"), REQUEST_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    p = raw.select("req_id", "recv_at", j.alias("j"))
    c = F.col("j.content")
    return p.select(
        "req_id",
        "recv_at",
        (F.col("j").isNotNull() & F.col("j._corrupt").isNull()).alias("is_object"),
        F.col("j.action").alias("action"),
        c.isNotNull().alias("has_content"),
        c["uuid"].alias("uuid"),
        digits_to_long(c["tenantId"]).alias("tenant_id"),
        digits_to_long(c["sourceId"]).alias("source_id"),
        digits_to_int(c["sourceType"]).alias("source_type"),
        digits_to_long(c["targetId"]).alias("target_id"),
        digits_to_int(c["contentType"]).alias("content_type"),
        c["content"].alias("content"),
        F.timestamp_millis(digits_to_long(c["createdAt"])).alias("client_at"),
    )


def _route(target_type):
    expr = None
    for t, r in ROUTES.items():
        expr = F.when(target_type == t, F.lit(r)) if expr is None else expr.when(target_type == t, F.lit(r))
    return expr


def admit(parsed: DataFrame, principals: DataFrame) -> DataFrame:
    """Send requests with a ``reject`` reason (null when admitted), target type and route."""
    sender = small_side(principals.select(F.col("id").alias("_sid"), F.col("type").alias("sender_type")))
    target = small_side(principals.select(F.col("id").alias("_tid"), F.col("type").alias("target_type")))
    sends = parsed.filter(~F.col("is_object") | (F.col("action") == SEND))
    j = sends.join(sender, F.col("source_id") == F.col("_sid"), "left").join(
        target, F.col("target_id") == F.col("_tid"), "left"
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json_object"))
        .when(~F.col("has_content"), F.lit("no_content"))
        .when(F.col("_sid").isNull(), F.lit("unknown_sender"))
        .when(F.col("sender_type") == HELPER_TYPE, F.lit("helper_sender"))
        .when(F.col("_tid").isNull(), F.lit("unknown_target"))
        .when(~F.col("target_type").isin(*ROUTES), F.lit("unroutable_target"))
    )
    return j.withColumn("reject", reason).withColumn("route", _route(F.col("target_type"))).drop("_sid", "_tid")


@dataclass
class IntakeResult:
    """Stored messages, re-sends (admitted but not stored) and quarantined requests."""

    messages: DataFrame
    resends: DataFrame
    quarantine: DataFrame


def judge_requests(raw: DataFrame, principals: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every send request with its ``outcome``: stored, resend or rejected.

    ``earlier`` has ``uuid``, ``recv_at`` and ``req_id`` of messages stored before these requests came.
    """
    admitted = admit(parse_requests(raw), principals).withColumn("_key", F.when(F.col("reject").isNull(), F.col("uuid")))
    if earlier is not None:
        # Only the last stored message of a uuid tells whether a later request repeats it.
        last = earlier.groupBy(F.col("uuid").alias("_key")).agg(F.max(F.struct("recv_at", "req_id")).alias("m"))
        known = last.join(admitted.select("_key").distinct(), "_key", "left_semi").select("_key", "m.recv_at", "m.req_id", F.lit(True).alias("_known"))
        admitted = admitted.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    marked = mark_repeats(admitted, "_key", "recv_at", "req_id", RESEND_HORIZON_SECONDS, out="is_resend")
    if earlier is not None:
        marked = marked.where(~F.col("_known")).drop("_known")
    outcome = F.when(F.col("reject").isNotNull(), "rejected").when(F.col("is_resend"), "resend").otherwise("stored")
    return marked.withColumn("outcome", outcome).drop("_key", "is_resend")


def by_outcome(judged: DataFrame) -> IntakeResult:
    """Split judged requests; messages take the id and time of the request that brought them."""
    stored = judged.filter(F.col("outcome") == "stored").select(
        F.col("req_id").alias("message_id"),
        "req_id", "uuid", "tenant_id", "source_id", "source_type", "target_id", "target_type", "route",
        "content_type", "content", "client_at", F.col("recv_at").alias("created_at"),
    )
    rejected = judged.filter(F.col("outcome") == "rejected").select("req_id", "recv_at", F.col("reject").alias("reason"))
    return IntakeResult(stored, judged.filter(F.col("outcome") == "resend"), rejected)


def store_intake(raw: DataFrame, principals: DataFrame, folder: str) -> IntakeResult:
    """Take in requests once and keep them in ``folder`` with their outcome; a re-run replaces them.

    Later jobs read the stored messages and never parse a request again.
    """
    return by_outcome(write_table(judge_requests(raw, principals), folder))


def read_intake(spark: SparkSession, tables_dir: str) -> IntakeResult:
    """The requests of the service's tables, taken in and stored when first asked for."""
    session.prepare(spark)
    raw = read_table(spark, tables_dir, "msg_requests", REQUEST_COLUMNS)
    principals = read_table(spark, tables_dir, "principals", PRINCIPAL_COLUMNS)
    inputs = [table_path(tables_dir, "msg_requests"), table_path(tables_dir, "principals")]
    folder = built_once(spark, "messages", inputs, lambda folder: store_intake(raw, principals, folder))
    return by_outcome(spark.read.parquet(folder))


def stored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_intake(spark, tables_dir).messages


# ---------------------------------------------------------------- jobs


def message_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages: parsed, validated, routed and without re-sends."""
    return stored_messages(spark, tables_dir)


def enrich_senders(parsed: DataFrame, principals: DataFrame) -> DataFrame:
    """Send requests joined to their sender's principal row; unknown senders drop out."""
    sends = parsed.filter(F.col("is_object") & (F.col("action") == SEND) & F.col("source_id").isNotNull())
    p = small_side(principals.select(F.col("id"), F.col("type"), F.col("name"), F.col("tenant_id").alias("_pt")))
    j = sends.join(p, sends["source_id"] == p["id"], "inner")
    return j.select(
        "req_id", "source_id", F.col("type").alias("sender_type"), F.col("name").alias("sender_name"),
        F.col("_pt").alias("sender_tenant"),
    )


def sender_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every send request with its sender's type, name and tenant."""
    session.prepare(spark)
    raw = read_table(spark, tables_dir, "msg_requests", REQUEST_COLUMNS)
    principals = read_table(spark, tables_dir, "principals", PRINCIPAL_COLUMNS)
    return enrich_senders(parse_requests(raw), principals)


def acks(result: IntakeResult) -> DataFrame:
    """One acknowledgement per admitted send: stored ones and re-sends."""
    new = result.messages.select(
        "req_id", "source_id", F.lit("new").alias("kind"), F.col("message_id").alias("ack_id"),
        F.col("uuid").alias("ack_uuid"), F.col("created_at").alias("ack_created_at"),
    )
    dup = result.resends.select(
        "req_id", "source_id", F.lit("duplicate").alias("kind"), F.lit(None).cast("long").alias("ack_id"),
        F.col("uuid").alias("ack_uuid"), F.col("client_at").alias("ack_created_at"),
    )
    both = new.unionByName(dup)
    payload = F.to_json(
        F.struct(
            F.lit("messages/ack").alias("action"),
            F.struct(
                F.col("ack_id").alias("id"), F.col("ack_uuid").alias("uuid"),
                F.unix_millis(F.col("ack_created_at")).alias("createdAt"),
            ).alias("content"),
        )
    )
    return both.select(
        "req_id", topic_for(F.col("source_id")).alias("topic"), "kind", "ack_id", "ack_uuid", "ack_created_at",
        payload.alias("payload"),
    )


def message_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acks to each sender's topic for new and re-sent messages, published to the outbox."""
    return write_table(acks(read_intake(spark, tables_dir)), session.scratch_path(spark, "outbox-acks"))


def attachments(messages: DataFrame) -> DataFrame:
    """One attachment row per stored file message, the storage time spliced into its metadata."""
    files = messages.filter((F.col("content_type") == 4) & F.col("content").isNotNull() & (F.length("content") > 0))
    meta = F.concat(
        F.expr("substring(content, 1, length(content) - 1)"),
        F.lit(',"createdAt":"'),
        F.unix_millis(F.col("created_at")).cast("string"),
        F.lit('"}'),
    )
    return files.select(
        "req_id", F.col("message_id").alias("carrier_id"), F.lit(0).alias("carrier_type"), F.lit(0).alias("status"),
        "tenant_id", "source_id", "source_type", "target_id", "target_type", meta.alias("file_meta_data"),
    )


def attachment_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attachments table: a record of every stored file message."""
    return write_table(attachments(stored_messages(spark, tables_dir)), session.scratch_path(spark, "attachments"))


def text_of(content: Column) -> Column:
    """The string in field ``text`` of a message's JSON content; null if there is none."""
    said = F.try_variant_get(F.try_parse_json(content), "$.text", "variant")
    return F.when(F.schema_of_variant(said) == "STRING", F.try_variant_get(said, "$", "string"))


def message_events(messages: DataFrame) -> DataFrame:
    """The messages/add event per message: numbers as strings, nulls left out."""
    return messages.select("req_id", event_payload().alias("payload"))


def event_payload() -> Column:
    """The event's JSON from the columns of a stored message."""
    def s(c: str):
        return F.col(c).cast("string")

    content = F.struct(
        s("message_id").alias("id"), F.col("uuid").alias("uuid"), s("tenant_id").alias("tenantId"),
        s("source_id").alias("sourceId"), s("source_type").alias("sourceType"), s("target_id").alias("targetId"),
        s("target_type").alias("targetType"), s("content_type").alias("contentType"), F.col("content").alias("content"),
        F.unix_millis(F.col("created_at")).cast("string").alias("createdAt"),
    )
    return F.to_json(F.struct(F.lit("messages/add").alias("action"), content.alias("content")))


def message_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-facing JSON event of every stored message."""
    return message_events(stored_messages(spark, tables_dir))


def page(messages: DataFrame, offset: int = 100, limit: int = 50) -> DataFrame:
    """Rows offset+1..offset+limit in (created_at, req_id) order with the total count.

    The page is a top-(offset+limit) per partition merged on the driver side of
    the plan, so no full sort runs; the total is one aggregate.
    """
    total = messages.count()
    top = messages.orderBy("created_at", "req_id").offset(offset).limit(limit)
    numbered = top.withColumn(
        "position",
        (F.lit(offset) + F.row_number().over(Window.orderBy("created_at", "req_id"))).cast("long"),
    )
    return numbered.select("req_id", "position", "source_id", "target_id", "content_type", "created_at",
                           F.lit(total).cast("long").alias("total"))


def message_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of stored messages in a stable order, with the total."""
    return page(stored_messages(spark, tables_dir))


def message_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense gap-free sequence numbers in arrival order, starting at 1."""
    m = stored_messages(spark, tables_dir).select("req_id", "created_at")
    return dense_sequence(m, ["created_at", "req_id"], out="seq", start=1).select("req_id", "seq")


def partition_key(route, source_id, target_id):
    """Conversation key: the group for group messages, else the unordered pair of ids."""
    lo, hi = F.least(source_id, target_id), F.greatest(source_id, target_id)
    return F.when(route == "group", F.concat(F.lit("g:"), target_id.cast("string"))).otherwise(
        F.concat(F.lit("p:"), lo.cast("string"), F.lit(":"), hi.cast("string"))
    )


def assign_queues(messages: DataFrame, n: int = 16) -> DataFrame:
    """Queue per conversation by a stable hash, and the order within each queue."""
    keyed = messages.select(
        "req_id", "created_at",
        F.pmod(F.xxhash64(partition_key(F.col("route"), F.col("source_id"), F.col("target_id"))), F.lit(n)).cast("int").alias("queue"),
    )
    return dense_sequence(keyed, ["created_at", "req_id"], out="seq", start=1, group_col="queue").select("req_id", "queue", "seq")


def message_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue assignment that keeps each conversation in one queue, in send order."""
    return assign_queues(stored_messages(spark, tables_dir))


def export_rows(messages: DataFrame) -> DataFrame:
    return messages.select("req_id", "source_id", "target_id", "content_type", "content",
                           format_millis_text(F.col("created_at")).alias("created_text"))


def message_db_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages as appended to a relational table, timestamps as millisecond text."""
    return export_rows(stored_messages(spark, tables_dir))


def assistant_feedback(messages: DataFrame) -> DataFrame:
    """Helper messages echoed to their sender and recorded as feedback of type 2."""
    a = messages.filter(F.col("route") == "assistant")
    return a.select(
        "req_id", topic_for(F.col("source_id")).alias("topic"), "tenant_id", F.col("source_id").alias("created_by_id"),
        "content", F.lit(2).alias("type"), "created_at",
    )


def assistant_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback table: helper messages and the topic on which each is echoed."""
    return write_table(assistant_feedback(stored_messages(spark, tables_dir)), session.scratch_path(spark, "feedback"))


# DuckDB statement of the sender enrichment.
SENDER_ENRICH_SQL = """
WITH r AS (
  SELECT req_id,
         json_extract_string(body, '$.action') AS action,
         json_extract_string(body, '$.content.sourceId') AS sid
  FROM msg_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT r.req_id, p.id AS source_id, p.type AS sender_type, p.name AS sender_name, p.tenant_id AS sender_tenant
FROM r JOIN principals p ON p.id = CAST(trim(r.sid) AS BIGINT)
WHERE r.action = 'message/send' AND regexp_matches(trim(r.sid), '^-?[0-9]+$')
"""


CANCEL_WINDOW_SECONDS = 300


def cancel_outcomes(parsed: DataFrame, messages: DataFrame) -> DataFrame:
    """Outcome of every readable recall request against the latest stored message of its uuid."""
    cancels = parsed.filter(F.col("is_object") & (F.col("action") == CANCEL)).select(
        "req_id", "recv_at", "uuid", F.col("source_id").alias("_req_sender")
    )
    latest = (
        messages.filter(F.col("uuid").isNotNull())
        .groupBy(F.col("uuid").alias("_u"))
        .agg(F.max(F.struct("created_at", "req_id", "source_id")).alias("_m"))
    )
    j = cancels.join(latest, F.col("uuid") == F.col("_u"), "left")
    late = (F.unix_micros("recv_at") - F.unix_micros(F.col("_m.created_at"))) > CANCEL_WINDOW_SECONDS * 1_000_000
    outcome = (
        F.when(F.col("_u").isNull(), F.lit("not_found"))
        .when(~F.col("_req_sender").eqNullSafe(F.col("_m.source_id")), F.lit("not_sender"))
        .when(late, F.lit("too_late"))
        .otherwise(F.lit("cancelled"))
    )
    return j.select("req_id", "uuid", outcome.alias("outcome"), F.col("_m.req_id").alias("message_req_id"))


def apply_cancels(messages: DataFrame, attachment_rows: DataFrame, outcomes: DataFrame):
    """Blank cancelled messages (content type 5, null content) and retire their attachments."""
    done = outcomes.filter(F.col("outcome") == "cancelled").select(F.col("message_req_id").alias("_c")).distinct()
    m = messages.join(done, F.col("req_id") == F.col("_c"), "left")
    hit = F.col("_c").isNotNull()
    new_messages = m.select(
        *[
            F.when(hit, F.lit(5)).otherwise(F.col(c)).alias(c) if c == "content_type"
            else F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "content"
            else F.col(c)
            for c in messages.columns
        ]
    )
    a = attachment_rows.join(done, F.col("req_id") == F.col("_c"), "left")
    new_attachments = a.select(
        *[F.when(F.col("_c").isNotNull(), F.lit(1)).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
          for c in attachment_rows.columns]
    )
    return new_messages, new_attachments


def message_cancel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each recall request; messages and attachments are written anew without what was recalled."""
    messages = stored_messages(spark, tables_dir)
    requests = parse_requests(read_table(spark, tables_dir, "msg_requests", REQUEST_COLUMNS))
    folder = session.scratch_path(spark, "recalls")
    outcomes = write_table(cancel_outcomes(requests, messages), f"{folder}/outcomes")
    left, files = apply_cancels(messages, attachments(messages), outcomes)
    write_table(left, f"{folder}/messages")
    write_table(files, f"{folder}/attachments")
    return outcomes


KEY_BYTES = 32


@F.pandas_udf(T.StringType())
def random_key(ix: pd.Series) -> pd.Series:
    """One fresh random 256-bit key per input row, Base64."""
    return pd.Series([base64.b64encode(os.urandom(KEY_BYTES)).decode("ascii") for _ in range(len(ix))])


def _new_secret_keys(ids: DataFrame) -> DataFrame:
    return ids.select(
        F.col("key_index"), F.lit("message").alias("action"), random_key(F.col("key_index")).alias("secret_key"),
        F.current_timestamp().alias("created_at"),
    )


def ensure_keys(senders: DataFrame, keys_path: str) -> DataFrame:
    """Create keys for senders that have none yet, append them, and return the full key table.

    Existing keys are never re-created: new ones are only made for ids absent
    from the table, and the table is re-read after the append so every job
    encrypts with exactly the stored keys.
    """
    spark = senders.sparkSession
    wanted = senders.select(F.col("source_id").alias("key_index")).distinct()
    missing = wanted
    if path_exists(spark, keys_path):
        missing = wanted.join(spark.read.parquet(keys_path).select("key_index"), "key_index", "left_anti")
    _new_secret_keys(missing).write.mode("append").parquet(keys_path)
    return spark.read.parquet(keys_path)


def encrypt_with_keys(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """AES-GCM encryption of content per sender key, Base64 ciphertext, and its decryption."""
    k = keys.select(F.col("key_index"), F.unbase64("secret_key").alias("_key"))
    j = messages.join(k, messages["source_id"] == k["key_index"], "inner")
    cipher = F.aes_encrypt(F.col("content").cast("binary"), F.col("_key"), F.lit("GCM"))
    enc = j.select("req_id", "key_index", "_key", F.when(F.col("content").isNotNull(), F.base64(cipher)).alias("ciphertext"))
    plain = F.aes_decrypt(F.unbase64("ciphertext"), F.col("_key"), F.lit("GCM")).cast("string")
    return enc.select("req_id", "key_index", "ciphertext", plain.alias("decrypted"))


def message_encrypt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sender encryption of stored messages, and the round trip; all runs share one key table."""
    messages = stored_messages(spark, tables_dir)
    keys = ensure_keys(messages.select("source_id"), f"{session.checkpoint_root(spark)}/sender-keys")
    return encrypt_with_keys(messages, keys)
