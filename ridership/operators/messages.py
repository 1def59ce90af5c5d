"""Routed report messages: addressing, subscription, fan-out and parsing.

A message is a row ``(exchange, routing_key, body)``. Direct-exchange semantics are joins:
a binding receives a message when exchange and key are equal, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ridership.functions.text import report_json
from ridership.operators.reports import slot_report_columns, with_report_keys
from ridership.schemas import GENDER_REPORT_BODY
from ridership.specs import ReportSpec

EXCHANGE_TYPE = "direct"


def to_messages(
    report: DataFrame,
    spec: ReportSpec,
    with_batch: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One message per report row: the spec's exchange and key, the row as compact JSON.

    ``with_batch`` adds ``batch_id``, under which the outbox files the message: the report
    hour (``2025-03-20T10``). ``keep`` carries further report columns in front.
    """
    cols = [*[F.col(c) for c in keep],
        F.lit(spec.exchange).alias("exchange"),
        F.lit(spec.routing_key).alias("routing_key"),
        report_json(*spec.report_columns).alias("body"),
    ]
    if with_batch:
        hour = F.concat(F.col("time_day"), F.lit("T"), F.trim(F.col("time_hour")))
        cols.append(hour.alias("batch_id"))
    return report.select(*cols)


def messages_from_task_sums(
    sums: DataFrame, specs: tuple[ReportSpec, ...], keep: tuple[str, ...] = ()
) -> DataFrame:
    """One message per (task, hour) row of ``task_hourly_sums`` with a usable record.

    Each row is addressed and serialised under its own task's spec in a single
    projection, so several reports become messages without a union or a second scan.
    Columns: ``keep``, exchange, routing_key, body, batch_id (report hour).
    """
    keyed = with_report_keys(sums.where(F.col("usable") > 0))
    exchange = routing_key = body = None
    for spec in specs:
        is_task = F.col("task") == F.lit(spec.task)
        values = [F.col("time_day").alias("time_day"), F.col("time_hour").alias("time_hour")]
        text = F.to_json(F.struct(*values, *slot_report_columns(spec)))
        if exchange is None:
            exchange = F.when(is_task, F.lit(spec.exchange))
            routing_key = F.when(is_task, F.lit(spec.routing_key))
            body = F.when(is_task, text)
        else:
            exchange = exchange.when(is_task, F.lit(spec.exchange))
            routing_key = routing_key.when(is_task, F.lit(spec.routing_key))
            body = body.when(is_task, text)
    hour = F.concat(F.col("time_day"), F.lit("T"), F.trim(F.col("time_hour")))
    return keyed.select(
        *keep,
        exchange.alias("exchange"),
        routing_key.alias("routing_key"),
        body.alias("body"),
        hour.alias("batch_id"),
    )


def subscribe(messages: DataFrame, exchange: str, binding_key: str) -> DataFrame:
    """Messages that a queue bound to ``exchange`` with ``binding_key`` receives."""
    return messages.where(
        (F.col("exchange") == F.lit(exchange)) & (F.col("routing_key") == F.lit(binding_key))
    )


# Largest binding table broadcast to every task. Bindings are configuration, so a table
# beyond this is unexpected; it is then joined by a salted shuffle instead.
MAX_BROADCAST_BINDINGS = 100_000
# Buckets each (exchange, key) of the message side is spread over in the salted join.
SALT_BUCKETS = 64


def _binding_join(messages: DataFrame, bindings: DataFrame, how: str) -> DataFrame:
    """Join messages to bindings on equal exchange and key (``b_exchange``, ``binding_key``).

    A direct exchange has few keys, so a plain shuffle join would send each key's whole
    message volume to one task. Bindings of a checked size are broadcast instead; larger
    binding tables are replicated over ``SALT_BUCKETS`` buckets while each message picks
    one bucket at random, which spreads every key over that many tasks.
    """
    cond = (F.col("exchange") == F.col("b_exchange")) & (F.col("routing_key") == F.col("binding_key"))
    if bindings.count() <= MAX_BROADCAST_BINDINGS:
        return messages.join(F.broadcast(bindings), cond, how)
    salted = messages.withColumn("_salt", (F.rand() * SALT_BUCKETS).cast("int"))
    spread = bindings.withColumn("_b_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    joined = salted.join(spread, cond & (F.col("_salt") == F.col("_b_salt")), how)
    return joined.drop("_salt", "_b_salt")


def deliver(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Every (queue, message) pair with at least one matching binding, once per queue.

    Bindings are reduced to distinct (queue, exchange, key) rows and joined on equal
    exchange and key.
    """
    b = bindings.select(
        "queue", F.col("exchange").alias("b_exchange"), F.col("binding_key")
    ).distinct()
    return _binding_join(messages, b, "inner").drop("b_exchange", "binding_key")


def unbound(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Messages that no binding receives."""
    b = bindings.select(
        F.col("exchange").alias("b_exchange"), F.col("binding_key")
    ).distinct()
    return _binding_join(messages, b, "left_anti")


def report_body(spec: ReportSpec) -> StructType:
    """The fields of a report's message body with their types."""
    kinds = {"time_day": StringType(), "time_hour": StringType(), "peopleNum": LongType()}
    kinds |= {f.total: LongType() for f in spec.fields}
    return StructType([StructField(c, kinds.get(c, DoubleType())) for c in spec.report_columns])


def typed_bodies(messages: DataFrame, body: StructType) -> DataFrame:
    """Messages with ``complete`` and the fields of ``body`` in place of their text.

    ``complete`` tells whether the text is one whole JSON object. A missing or mistyped
    field is null, and so are all fields of any other text.
    """
    # A parser stops after the first value; an element behind the body shows that it ended there.
    closed = F.from_json(F.concat(F.lit("["), "body", F.lit(',"end"]')), "array<string>")
    complete = (F.get(closed, F.lit(1)) == "end") & F.json_object_keys("body").isNotNull()
    held = [c for c in messages.columns if c != "body"]
    flagged = messages.withColumn("complete", F.coalesce(complete, F.lit(False)))
    whole = F.when(F.col("complete"), F.col("body"))
    parsed = flagged.select(*held, "complete", F.from_json(whole, body, {"mode": "PERMISSIVE"}).alias("r"), F.try_parse_json(whole).alias("v"))
    fields = []
    for field in body.fields:
        kind = F.schema_of_variant(F.try_variant_get("v", f"$.{field.name}", "variant"))
        typed = kind == "STRING" if field.dataType == StringType() else kind != "STRING"
        # An object with a repeated key has no variant; its fields are taken as read.
        fields.append(F.when(F.coalesce(typed, F.col("v").isNull()), F.col(f"r.{field.name}")).alias(field.name))
    return parsed.select(*held, "complete", *fields)


def report_messages(messages: DataFrame, specs: tuple[ReportSpec, ...]) -> DataFrame:
    """``report``, ``time_day`` and ``time_hour`` of every message in a log that holds a whole report."""
    found = None
    for spec in specs:
        bodies = typed_bodies(subscribe(messages, spec.exchange, spec.routing_key), report_body(spec))
        hours = bodies.where("complete").select(F.lit(spec.task).alias("report"), "time_day", "time_hour")
        found = hours if found is None else found.unionByName(hours)
    return found


def parse_gender_reports(messages: DataFrame, spec: ReportSpec) -> DataFrame:
    """Gender report messages parsed back into typed report rows.

    Bodies that are not a complete JSON object give no row; a missing or mistyped field is
    null.
    """
    rows = subscribe(messages, spec.exchange, spec.routing_key).where(F.col("body").isNotNull())
    return typed_bodies(rows, GENDER_REPORT_BODY).where("complete").select("msg_id", "published_at", *GENDER_REPORT_BODY.names)


def latest_per_hour(parsed: DataFrame) -> DataFrame:
    """The latest message per report hour (ties to the larger msg_id); null is a value."""
    cols = parsed.columns
    rest = [c for c in cols if c not in ("published_at", "msg_id", "time_day", "time_hour")]
    best = parsed.groupBy("time_day", "time_hour").agg(
        F.max(F.struct("published_at", "msg_id", *rest)).alias("m")
    )
    return best.select(*[
        F.col(c) if c in ("time_day", "time_hour") else F.col(f"m.{c}").alias(c) for c in cols
    ])
