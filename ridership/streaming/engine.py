"""Running a stream into an idempotent per-batch table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame, int], DataFrame]


def table_schema(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def drain(
    stream: DataFrame,
    root: str,
    transform: Transform,
    output_mode: str = "append",
    on_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: str = "available_now",
):
    """Run ``stream`` and write ``transform(batch, batch_id)`` of every micro-batch.

    Rows land in ``<root>/table/batch_id=<n>``, replaced when batch ``n`` is replayed after
    a failure; ``on_batch`` receives those rows read back and may write further outputs
    (an outbox) the same way. The
    checkpoint is ``<root>/checkpoint``. With the default trigger the call returns after
    all available input is processed; otherwise it returns the running query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        path = f"{root}/table/batch_id={batch_id}"
        out.write.mode("overwrite").parquet(path)
        if on_batch is not None:
            # Further outputs read the rows just written, so the micro-batch (its scan and
            # its state update) runs once however many outputs it feeds.
            on_batch(batch.sparkSession.read.schema(out.schema).parquet(path), batch_id)

    writer = (
        stream.writeStream.foreachBatch(write)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if trigger == "available_now":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return None
    return writer.trigger(processingTime=trigger).start()


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the micro-batches that the checkpoint of a drained stream records as done.

    Spark keeps the newest ones and forgets the others, which were done before them.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{root}/checkpoint/commits")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name) for name in names if name.isdigit())


def read_drained(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Everything a drained stream wrote, without the batch id."""
    path = f"{root}/table"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{table_schema(schema)}, batch_id bigint").parquet(path)
    return df.select(*schema.names)
