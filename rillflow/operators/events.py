"""Decoding of event messages as a topic consumer receives them.

Two message shapes arrive:

* the *envelope* topic: a JSON object whose ``data`` member is a string
  holding the event JSON, so the text is parsed twice;
* the *lines* topic: one or more bare events, one per line.

An event is ``{"timestamp": epoch ms, "sender", "name", "data": {...}}``.
Decoding never drops a message silently: every message (or line) either
decodes or is returned as a reject with the first reason that applies.
Rows repeated at one topic position are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import json as J
from rillflow.operators.common import spread

ENVELOPE_TOPIC = "app.events"
LINES_TOPIC = "app.events.lines"

POSITION = ["msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["topic", *POSITION, "arrival_time", "value"]

# Timestamps count microseconds in 64 bits, which bounds the milliseconds they hold.
_MAX_EPOCH_MS = (2 ** 63 - 1) // 1000


def topic_messages(messages: DataFrame, topic: str, dedup: bool = True) -> DataFrame:
    """Messages of one topic, one row per (partition, offset).

    Rows sharing a position are whole copies, so a distinct over the message
    columns keeps one of each; it runs as a hash aggregate with map-side
    combining.  With ``dedup=False`` the caller removes copies itself, after
    decoding (:func:`decode_slim`) or under a watermark (a stream).
    """
    msgs = messages.where(F.col("topic") == topic).select(*MESSAGE_COLUMNS)
    return msgs.distinct() if dedup else msgs


def _computed_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Add ``fields``, and hand them on through a one-row generator.

    Filters on the new columns then stay above the generator instead of being pushed
    down, where they would evaluate every JSON parse that they depend on again.  The
    generator only packs finished columns: Spark shares common subexpressions in a
    projection, but not in a generator.
    """
    ready = df.select(*keep, *[c.alias(n) for n, c in fields.items()])
    return ready.select(*keep, F.inline(F.array(F.struct(*fields))))


def _event_time(ms: Column) -> Column:
    in_range = ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    return F.when(in_range, F.timestamp_millis(F.when(in_range, ms)))


def _with_members(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add the members of ``_event``, each copied out of it once however often it is read.

    ``_not_object`` tells whether an event with a member missing isn't an object at all.
    """
    event = F.col("_event")
    found = df.select(*keep, "_event", *[J.get(event, m).alias(n) for n, m in (
        ("ts_v", "timestamp"), ("sender_v", "sender"), ("name_v", "name"), ("data_v", "data"))])
    some_missing = J.is_null_value(F.col("ts_v"))
    for c in ("sender_v", "name_v", "data_v"):
        some_missing = some_missing | J.is_null_value(F.col(c))
    not_object = event.isNull() | (some_missing & ~J.is_object(event))
    return (found.select(*keep, "ts_v", "sender_v", "name_v", "data_v", not_object.alias("_not_object"),
                         J.integral_value(F.col("ts_v")).alias("_ms"))
            .withColumn("event_ts", _event_time(F.col("_ms"))).drop("_ms"))


def _decoded_columns() -> dict[str, Column]:
    return {
        "event_ts": F.col("event_ts"),
        "sender": J.as_string(F.col("sender_v")),
        "name": J.as_string(F.col("name_v")),
        "data_v": F.col("data_v"),
    }


def _with_payload(decoded: DataFrame) -> DataFrame:
    """Add the payload as a member map and as JSON text, computed only where used."""
    data = F.col("data_v")
    return decoded.withColumn("payload_obj", J.as_object(data)).withColumn(
        "payload", J.json_text(data)).drop("data_v")


def envelope_decode(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Envelope-topic messages with decoded event columns and an ``error``.

    ``error`` is NULL for decoded messages.  ``payload_obj`` is the event's
    ``data`` object as ``map<string, variant>`` for typed member lookup.
    Each JSON text is parsed exactly once.
    """
    msgs = topic_messages(messages, ENVELOPE_TOPIC, dedup)
    return _with_payload(_decode_envelopes(msgs))


def _decode_envelopes(msgs: DataFrame) -> DataFrame:
    """Decode envelopes; members are read by path, and object checks (which
    walk a whole value) run only on the rare rows whose members are missing."""
    keep = ["topic", *POSITION, "arrival_time"]
    outer = msgs.select(*keep, F.col("value").isNull().alias("_no_value"),
                        J.parse(F.col("value")).alias("_outer"))
    opened = outer.select(*keep, "_no_value", "_outer", J.get(F.col("_outer"), "data").alias("_data"))
    text = F.when(J.is_string(F.col("_data")), J.as_string(F.col("_data")))
    bad_outer = F.col("_outer").isNull() | (text.isNull() & ~J.is_object(F.col("_outer")))
    inner = opened.select(*keep, "_no_value", bad_outer.alias("_bad_outer"),
                          text.alias("_inner_text"))
    flags = ["_no_value", "_bad_outer", "_no_text"]
    event = _with_members(inner.select(*keep, "_no_value", "_bad_outer",
                                       F.col("_inner_text").isNull().alias("_no_text"),
                                       J.parse(F.col("_inner_text")).alias("_event")), [*keep, *flags])
    ts, sender, name, data = (F.col(c) for c in ("ts_v", "sender_v", "name_v", "data_v"))
    missing = J.is_null_value(ts) | J.is_null_value(sender) | J.is_null_value(name) | J.is_null_value(data)
    bad_type = ~J.is_string(sender) | ~J.is_string(name) | ~J.is_object(data) | F.col("event_ts").isNull()
    error = (F.when(F.col("_no_value"), F.lit("null_value"))
              .when(F.col("_bad_outer"), F.lit("bad_outer_json"))
              .when(F.col("_no_text"), F.lit("data_not_string"))
              .when(F.col("_not_object"), F.lit("bad_inner_json"))
              .when(missing, F.lit("missing_member"))
              .when(bad_type, F.lit("bad_type")))
    out = _computed_once(event, keep, {"line_no": F.lit(0), "error": error, **_decoded_columns()})
    return out.withColumn("event_minute", F.date_trunc("minute", F.col("event_ts")))


def split_lines(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Lines of lines-topic messages: ``msg_partition, msg_offset, line_no, line``.

    The value splits on ``\\n`` only; empty lines at the end of a message are
    dropped, empty lines between others are kept, and a NULL value gives no
    line.  Line text is not trimmed.
    """
    msgs = topic_messages(messages, LINES_TOPIC, dedup).where(F.col("value").isNotNull())
    body = F.regexp_replace(F.col("value"), r"\n+\z", "")
    return (msgs
            .select("topic", *POSITION, "arrival_time", body.alias("_body"))
            .where(F.col("_body") != "")
            .select("topic", *POSITION, "arrival_time",
                    F.posexplode(F.split(F.col("_body"), "\n", -1)).alias("line_no", "line")))


def lines_decode(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Lines-topic lines with decoded event columns and an ``error``."""
    keep = ["topic", *POSITION, "arrival_time", "line_no"]
    lines = split_lines(messages, dedup).select(
        "topic", *POSITION, "arrival_time", F.col("line_no").cast("int").alias("line_no"),
        J.parse(F.col("line")).alias("_event"))
    sender, name, data = (F.col(c) for c in ("sender_v", "name_v", "data_v"))
    missing = J.is_null_value(sender) | J.is_null_value(name) | J.is_null_value(data)
    bad_type = ~J.is_string(sender) | ~J.is_string(name) | ~J.is_object(data)
    error = (F.when(F.col("_not_object"), F.lit("bad_inner_json"))
              .when(missing, F.lit("missing_member"))
              .when(bad_type, F.lit("bad_type")))
    out = _computed_once(_with_members(lines, keep), keep, {"error": error, **_decoded_columns()})
    return _with_payload(out.withColumn("event_minute", F.date_trunc("minute", F.col("event_ts"))))


def decode_enveloped(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded envelope events, keeping the typed payload for later steps."""
    return envelope_decode(messages, dedup).where(F.col("error").isNull()).drop("error", "line_no")


def decode_slim(messages: DataFrame, members: list[str], splits: int = 0) -> DataFrame:
    """Envelope messages decoded with an ``error``, keeping only the payload
    members rules read, one row per position.

    Decoding is per row, so it runs before the removal of repeated
    deliveries; the shuffle that removes them then moves a few small columns
    per message instead of the whole message text.  ``payload_obj`` holds
    just ``members`` (an absent member maps to NULL, which reads as absent).
    ``splits``: see :func:`rillflow.operators.common.spread`.
    """
    msgs = spread(topic_messages(messages, ENVELOPE_TOPIC, dedup=False), splits)
    decoded = _decode_envelopes(msgs)
    data = F.col("data_v")
    pairs = []
    for m in sorted(set(members)):
        pairs += [F.lit(m), J.get(data, m)]
    pruned = (F.create_map(*pairs) if pairs
              else F.create_map().cast("map<string,variant>"))
    slim = decoded.select("topic", *POSITION, "arrival_time", "line_no", "error", "event_ts",
                          "event_minute", "sender", "name",
                          F.when(F.col("error").isNull(), pruned).alias("payload_obj"))
    return slim.dropDuplicates(["topic", *POSITION])


def decode_for_metrics(messages: DataFrame, members: list[str], splits: int = 0) -> DataFrame:
    """Decoded events of :func:`decode_slim` (rejects left out)."""
    return decode_slim(messages, members, splits).where(F.col("error").isNull()).drop("error", "line_no")


def decode_bare(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded lines-topic events, keeping the typed payload for later steps."""
    return lines_decode(messages, dedup).where(F.col("error").isNull()).drop("error")


def envelope_errors(messages: DataFrame) -> DataFrame:
    """``topic, position, arrival_time, line_no, error`` of every envelope message.

    Messages are decoded where they are read and only these few columns are
    shuffled to remove repeated deliveries.
    """
    msgs = topic_messages(messages, ENVELOPE_TOPIC, dedup=False)
    cols = ["topic", *POSITION, "arrival_time", "line_no", "error"]
    return _decode_envelopes(msgs).select(*cols).dropDuplicates(["topic", *POSITION])


def event_rejects(messages: DataFrame) -> DataFrame:
    """Every message or line that fails to decode, with its reason.

    Copies of a message decode alike, so rejects are found where messages
    are read and only the rejected rows are shuffled to remove copies.
    """
    cols = ["topic", *POSITION, "line_no", "error"]
    env = (_decode_envelopes(topic_messages(messages, ENVELOPE_TOPIC, dedup=False))
           .where(F.col("error").isNotNull()).select(*cols))
    lines = lines_decode(messages, dedup=False).where(F.col("error").isNotNull()).select(*cols)
    return env.unionByName(lines).dropDuplicates(["topic", *POSITION, "line_no"])
