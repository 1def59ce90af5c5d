"""Message sinks: a rerun-safe outbox table and hand-off to a caller-supplied publisher.

The outbox is one Parquet table partitioned by exchange, routing key and batch id (the
report hour, or a stream's micro-batch number). Writes use dynamic partition overwrite, so
writing a batch again replaces exactly that batch and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTBOX_SCHEMA = "body string, exchange string, routing_key string, batch_id string"


class Publisher(Protocol):
    """What ``publish`` needs from a broker client: publish bytes, then close."""

    def publish(self, exchange: str, routing_key: str, body: bytes) -> None: ...

    def close(self) -> None: ...


def write_outbox(messages: DataFrame, path: str) -> None:
    """Write messages (exchange, routing_key, body, batch_id) to the outbox at ``path``.

    Only the (exchange, routing_key, batch_id) partitions present in ``messages`` are
    replaced; each is written by one task as one file.
    """
    keys = ["exchange", "routing_key", "batch_id"]
    # An explicit partition count: adaptive execution would otherwise coalesce this small
    # shuffle into one task, which then writes every batch folder one after another.
    writers = messages.sparkSession.sparkContext.defaultParallelism
    (
        messages.select("body", *keys)
        .repartition(writers, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def replace_batch(messages: DataFrame, path: str, exchange: str, routing_key: str, batch_id: str) -> DataFrame:
    """Make ``messages`` the whole content of one outbox batch, and read that batch back.

    Unlike ``write_outbox`` this also empties a batch for which no message is left, and
    neither lists nor reads any other batch.
    """
    folder = f"{path}/exchange={exchange}/routing_key={routing_key}/batch_id={batch_id}"
    messages.select("body").repartition(1).write.mode("overwrite").parquet(folder)
    return messages.sparkSession.read.schema("body string").parquet(folder).select(
        F.lit(exchange).alias("exchange"), F.lit(routing_key).alias("routing_key"), "body"
    )


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox as rows (exchange, routing_key, body, batch_id)."""
    out = spark.read.schema(OUTBOX_SCHEMA).parquet(path)
    return out.select("exchange", "routing_key", "body", "batch_id")


def publish(messages: DataFrame, publisher_factory: Callable[[], Publisher]) -> None:
    """Hand every message to a publisher created once per partition on the executors.

    Bodies are UTF-8 bytes without message properties. A retried task publishes its
    partition again, so delivery is at least once; consumers de-duplicate on the routing
    key and report hour.
    """

    def send(rows):
        pub = publisher_factory()
        try:
            for row in rows:
                pub.publish(row["exchange"], row["routing_key"], row["body"].encode("utf-8"))
        finally:
            pub.close()

    messages.select("exchange", "routing_key", "body").foreachPartition(send)
