"""Table readers with declared schemas, for batch and for streams.

A job gets its tables as a folder or as a mapping. In a folder, a table is
``<folder>/<name>.parquet``, a single Parquet file or a folder of part files. A mapping gives
each table's name a ``Source``: any format that Spark reads, with its options, and a path
only if the format has one. Streams read the same tables; a file source needs a folder, so
a single-file table is streamed from its parent folder with a file-name filter.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridership import schemas


@dataclass(frozen=True)
class Source:
    """Where a table is read: a format, its options, and a path if the format takes one."""

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


Tables = str | Mapping[str, Source]


def source_of(tables: Tables, name: str, fmt: str = "parquet") -> Source:
    """The source of the table ``name`` in a folder of tables or a mapping to sources."""
    return Source(fmt, table_path(tables, name, fmt)) if isinstance(tables, str) else tables[name]


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """``<folder>/<name>.<fmt>``: a single file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def read_table(
    spark: SparkSession,
    path: str | Source,
    schema: StructType,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read one table with an explicit schema, as a batch or as a stream.

    ``path`` is a ``Source``, or a path in the format ``fmt`` (``parquet``, ``json`` for
    line-delimited document exports, ``orc`` ...); ``options`` pass through to the reader.
    """
    source = path if isinstance(path, Source) else Source(fmt, path)
    options = {**source.options, **options}
    if not streaming:
        return spark.read.format(source.format).schema(schema).options(**options).load(source.path)
    reader = spark.readStream.format(source.format).schema(schema).options(**options)
    if source.path and _is_file(spark, source.path):
        parent, name = source.path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(source.path)


def read_records(
    spark: SparkSession,
    tables: Tables,
    streaming: bool = False,
    name: str = "recognize_result",
    fmt: str = "parquet",
) -> DataFrame:
    """The raw recognition records: record_id, createTime, task, result, cameraId, storeTime.

    In a folder of tables ``fmt`` is ``parquet`` or ``json`` (one document per line in the
    record layout, times as ISO-8601 text); the schema is declared, never inferred.
    """
    return read_table(spark, source_of(tables, name, fmt), schemas.RECORDS, streaming=streaming)


def read_export(
    spark: SparkSession, path: str | Source, fmt: str = "parquet", streaming: bool = False
) -> DataFrame:
    """The extended-JSON document export, nested as stored (``_id.$oid``, ``createTime.$date``)."""
    return read_table(spark, path, schemas.EXPORT, fmt=fmt, streaming=streaming)


def read_messages(spark: SparkSession, tables: Tables, streaming: bool = False) -> DataFrame:
    """The broker log: msg_id, exchange, routing_key, body, published_at."""
    return read_table(spark, source_of(tables, "mq_messages"), schemas.MESSAGES, streaming=streaming)


def read_bindings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Queue bindings on direct exchanges: binding_id, queue, exchange, binding_key."""
    return read_table(spark, source_of(tables, "queue_bindings"), schemas.BINDINGS)


def read_job_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """The hourly run log: one row per attempt."""
    return read_table(spark, source_of(tables, "job_runs"), schemas.JOB_RUNS)


def read_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """The stored gender report of earlier runs, with ``updated_at``."""
    return read_table(spark, source_of(tables, "gender_report_history"), schemas.GENDER_REPORT_HISTORY)


def read_installs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Where each camera hangs or hung: install_id, cameraId, site, elevator, installed_at, removed_at."""
    return read_table(spark, source_of(tables, "camera_installs"), schemas.INSTALLS)
