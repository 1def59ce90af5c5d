"""Reading the text tables, and cutting a job's lineage with written tables."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridership.llm import texts
from ridership.workspace import run_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back.

    Later steps start from the files, so a lost executor costs one read instead of a
    recomputation, and a table that several steps use is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back what a finished task no longer needs.

    A Python worker lives on for other tasks and keeps freed memory to itself, so that an
    executor's workers would together hold the most that each ever needed.
    """
    texts.forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches of about ``BATCH_BYTES``, however long the texts are.

    Spark and Python each hold a batch per task, so this bounds both. The size is a setting
    of the session; one that the session already has is left alone. Memory that ``run``
    leaves behind in the Python process is released when a task ends.
    """
    settings = df.sparkSession.conf
    if BATCH_SETTING not in settings.getAll:
        settings.set(BATCH_SETTING, str(BATCH_BYTES))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return df.mapInArrow(task, schema)


def first_by_hash(df: DataFrame, by: str, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with the least hashes of the column ``by``.

    A share of about twice that many is filtered out first, so that the sort doesn't
    gather ``rows`` rows from every partition of a large table.
    """
    share = min(1.0, 2 * (rows + 100) / max(df.count(), 1))
    place = F.shiftrightunsigned(F.xxhash64(by), 1)
    return df.where(place / F.lit(2.0**63) <= share).orderBy(place, by).limit(rows)
