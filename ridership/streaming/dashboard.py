"""A dashboard table kept up to date from the report messages that its queue receives.

The table has one row per report and hour, with the newest message's numbers. Merging
takes the newest of the stored and the received message, so neither the order of arrival
nor a batch that is merged twice makes a difference. Every micro-batch writes a version of
its own from the version before; with one row an hour these stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ridership.operators import messages as msg
from ridership.operators.reports import SIDE_BY_SIDE
from ridership.sources import Tables, read_bindings, read_messages
from ridership.specs import AGE, GENDER
from ridership.streaming.engine import committed_batches, drain
from ridership.workspace import run_dir

KEYS = ["report", "time_day", "time_hour"]
_KINDS = {c: LongType() if c.endswith("_people") else DoubleType() for c in SIDE_BY_SIDE}
DASHBOARD = StructType([StructField(c, _KINDS.get(c, StringType())) for c in ("time_day", "time_hour", *SIDE_BY_SIDE)])


def report_rows(messages: DataFrame) -> DataFrame:
    """Report messages as dashboard rows, each with the columns of its own report filled.

    ``usable`` is false for a body that isn't a whole JSON object or doesn't name its hour.
    """
    rows = None
    for spec in (GENDER, AGE):
        mine = messages.where(F.col("exchange") == F.lit(spec.exchange)).select("msg_id", "published_at", "body")
        typed = msg.typed_bodies(mine, msg.report_body(spec)).withColumnRenamed("peopleNum", f"{spec.task}_people")
        usable = F.col("complete") & F.col("time_day").isNotNull() & F.col("time_hour").isNotNull()
        columns = [F.col(c) if c in typed.columns else F.lit(None).cast(_KINDS[c]).alias(c) for c in SIDE_BY_SIDE]
        part = typed.select(F.lit(spec.task).alias("report"), "time_day", "time_hour", "published_at", "msg_id", *columns, usable.alias("usable"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def newest(rows: DataFrame) -> DataFrame:
    """The newest message per report and hour; of equally new ones that with the larger ``msg_id``."""
    values = ["published_at", "msg_id", *SIDE_BY_SIDE]
    best = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*values), F.struct("published_at", "msg_id")).alias("m"))
    return best.select(*KEYS, *[f"m.{c}" for c in values])


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard as of the last finished micro-batch, one row per hour."""
    done = committed_batches(spark, root)
    if not done:
        return spark.createDataFrame([], DASHBOARD)
    table = spark.read.parquet(f"{root}/table/batch_id={done[-1]}")
    return table.groupBy("time_day", "time_hour").agg(*[F.max(c).alias(c) for c in SIDE_BY_SIDE])


def keep_dashboard(
    spark: SparkSession, messages: DataFrame, bindings: DataFrame, queue: str, root: str, trigger: str = "available_now"
) -> DataFrame | StreamingQuery:
    """Merge a stream of broker messages into the dashboard of ``queue``.

    Messages of the queue without a usable body are set aside, by their ``msg_id``, in
    ``<root>/unusable``. By default all available messages are merged and the dashboard is
    returned; an interval keeps the stream running and returns its query.
    """
    mine = bindings.where(F.col("queue") == F.lit(queue))

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        rows = report_rows(msg.deliver(batch, mine))
        path = f"{root}/received/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        received = session.read.schema(rows.schema).parquet(path)
        received.where("not usable").select("report", "msg_id", "published_at").write.mode("overwrite").parquet(f"{root}/unusable/batch_id={batch_id}")
        fresh = received.where("usable").drop("usable")
        if batch_id:
            fresh = fresh.unionByName(session.read.parquet(f"{root}/table/batch_id={batch_id - 1}"))
        return newest(fresh)

    return drain(messages, root, merge, trigger=trigger) or read_dashboard(spark, root)


def stream_dashboard_table(
    spark: SparkSession,
    data_dir: Tables,
    queue: str = "dashboard_feed",
    root: str | None = None,
    trigger: str = "available_now",
) -> DataFrame | StreamingQuery:
    """The newest gender and age report of every hour, from the messages of one queue."""
    root = root or run_dir(spark, "stream_dashboard_table")
    return keep_dashboard(spark, read_messages(spark, data_dir, streaming=True), read_bindings(spark, data_dir), queue, root, trigger)
