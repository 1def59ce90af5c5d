"""Production jobs: the hourly jobs, catch-up, merges, refreshes and validated ingest.

Each job writes its outputs under the session's shared folder (``spark.checkpoint.dir``)
unless a path is given, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.timekeys import (
    MICROS_PER_HOUR,
    floor_div,
    hour_number,
    previous_hour_range,
    utc_timestamp,
)
from ridership.operators import decode as dec
from ridership.operators import filters
from ridership.operators import messages as msg
from ridership.operators import reports as rep
from ridership.operators import sinks
from ridership.operators.export import flatten_export
from ridership.functions.payload import payload_reason
from ridership.functions.shares import zero_safe_share
from ridership.plans.runs import pending_hours
from ridership.sources import read_export, read_history, read_job_runs, read_records, source_of
from ridership.specs import AGE, GENDER, ReportSpec
from ridership.workspace import run_dir
from ridership import schemas

# Largest number of report days or hours broadcast to pick their records.
MAX_BROADCAST_PERIODS = 100_000
# Most separate time ranges put into a scan's filter; beyond them one range spans all.
MAX_SCAN_RANGES = 50
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def hourly_messages(
    records: DataFrame,
    spec: ReportSpec,
    as_of,
    lag_hours: int = 8,
    max_records: int | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """The routed report message of the last closed hour before ``as_of - lag_hours``.

    At most one row (exchange, routing_key, body, batch_id); none when the hour has no
    qualifying record.
    """
    start, end = previous_hour_range(as_of, lag_hours)
    obs = dec.usable(records, spec, start, end, max_records=max_records, on_error=on_error)
    return msg.to_messages(rep.report(obs, spec), spec, with_batch=True)


def hourly_job(
    spark: SparkSession,
    records: DataFrame,
    spec: ReportSpec,
    as_of,
    lag_hours: int = 8,
    max_records: int | None = None,
    on_error: str = "fail",
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """Run one hourly job: compute the message, write its outbox batch, optionally publish.

    A rerun of the same hour replaces its outbox batch, also by an empty one. Returns the hour's messages as
    written.
    """
    path = outbox or run_dir(spark, "outbox")
    messages = hourly_messages(records, spec, as_of, lag_hours, max_records, on_error)
    start, _ = previous_hour_range(as_of, lag_hours)
    written = sinks.replace_batch(
        messages, path, spec.exchange, spec.routing_key, start.strftime("%Y-%m-%dT%H")
    )
    if publisher_factory is not None:
        # What was filed is what goes out: the broker receives the outbox batch.
        sinks.publish(written, publisher_factory)
    return written.select("exchange", "routing_key", "body")


def gender_hourly_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-03-20 19:20:00",
    lag_hours: int = 8,
    on_error: str = "fail",
    max_records: int | None = None,
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """The hourly gender job for one run time."""
    return hourly_job(
        spark, read_records(spark, data_dir), GENDER, as_of, lag_hours, max_records,
        on_error, outbox, publisher_factory,
    )


def age_hourly_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-03-20 19:20:00",
    lag_hours: int = 8,
    on_error: str = "fail",
    max_records: int | None = None,
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """The hourly age job for one run time."""
    return hourly_job(
        spark, read_records(spark, data_dir), AGE, as_of, lag_hours, max_records,
        on_error, outbox, publisher_factory,
    )


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table; cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_periods(records: DataFrame, periods: list[int], hours: int) -> DataFrame:
    """Records within periods of ``hours`` hours, by number, as time ranges for the scan.

    Neighbouring periods form one range. The ranges may cover more than the periods if
    these lie in very many places, so callers still pick the exact rows.
    """
    known = set(periods)
    ranges = list(zip(sorted(p for p in known if p - 1 not in known), sorted(p + 1 for p in known if p + 1 not in known), strict=True))
    if len(ranges) > MAX_SCAN_RANGES:
        ranges = [(ranges[0][0], ranges[-1][1])]
    inside = F.lit(False)
    for first, end in ranges:
        low, high = (F.lit(_EPOCH + _dt.timedelta(hours=p * hours)) for p in (first, end))
        inside = inside | ((F.col("createTime") >= low) & (F.col("createTime") < high))
    return records.where(inside)


def messages_of_hours(records: DataFrame, hours: DataFrame, start, end, on_error: str = "fail") -> DataFrame:
    """The messages of the reports and hours listed in ``hours`` (``report``, ``hour``).

    All hours lie between ``start`` and ``end``. Both reports come from one scan of the
    listed hours: others are neither read nor decoded, so a malformed payload there can't
    stop the run.
    """
    first, last = (int(utc_timestamp(t).timestamp()) // 3600 for t in (start, end))
    wanted = hours.select(F.col("report").alias("task"), "hour")
    records = filters.time_range(records, start, end)
    if last - first <= MAX_BROADCAST_PERIODS:
        records = in_periods(records, [r[0] for r in wanted.select("hour").distinct().collect()], 1)
        wanted = F.broadcast(wanted)
    records = records.withColumn("hour", hour_number("createTime")).join(wanted, ["task", "hour"], "left_semi").drop("hour")
    sums = rep.task_hourly_sums(records, (GENDER, AGE), on_error=on_error)
    return msg.messages_from_task_sums(sums, (GENDER, AGE), keep=("task", "hour", "usable"))


def hourly_catchup_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-03-25 00:00:00",
    lag_hours: int = 8,
    start: str = "2025-03-03 00:00:00",
    on_error: str = "drop",
    state: str | None = None,
    outbox: str | None = None,
    publisher_factory=None,
) -> DataFrame:
    """Produce the messages of every hour the run log shows without a successful run.

    Candidate hours lie in [start, E) with E = ``as_of - lag_hours`` truncated to the hour.
    The job appends one ``ok`` run row per processed hour to its own run log under
    ``state``, which is read together with the stored run log, so a second catch-up right
    after the first finds nothing pending and emits nothing. With ``publisher_factory`` the
    messages also go to a broker client.
    """
    work = state or run_dir(spark, "catchup")
    run = uuid.uuid4().hex
    started = _dt.datetime.now(_dt.timezone.utc)
    runs = read_job_runs(spark, data_dir)
    appended = f"{work}/runs"
    if _table_exists(spark, appended):
        runs = runs.unionByName(spark.read.schema(schemas.JOB_RUNS).parquet(appended))
    first = int(utc_timestamp(start).timestamp()) // 3600
    _, end = previous_hour_range(as_of, lag_hours)
    last = int(end.timestamp()) // 3600
    pending = _write_read(pending_hours(spark, runs, first, last), f"{work}/pending/run={run}")

    messages = messages_of_hours(read_records(spark, data_dir), pending, start, end, on_error)
    emitted = _write_read(
        messages.select(
            F.col("task").alias("report"),
            "hour",
            F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            "exchange",
            "routing_key",
            "body",
            "batch_id",
            F.col("usable").alias("records_read"),
        ),
        f"{work}/emitted/run={run}",
    )
    sinks.write_outbox(emitted, outbox or f"{work}/outbox")
    if publisher_factory is not None:
        sinks.publish(emitted, publisher_factory)

    finished = _dt.datetime.now(_dt.timezone.utc)
    read = emitted.select("report", "hour", "records_read")
    done = pending.join(read, ["report", "hour"], "left").select(
        (F.lit(int(finished.timestamp()) * 1_000_000) + F.monotonically_increasing_id()).alias("run_id"),
        "report",
        F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        F.lit(started).alias("started_at"),
        F.lit(finished).alias("finished_at"),
        F.lit("ok").alias("status"),
        F.coalesce("records_read", F.lit(0).cast("long")).alias("records_read"),
    )
    done.write.mode("append").parquet(appended)
    return emitted.select("report", "hour_start", "exchange", "routing_key", "body")


def _latest_history(history: DataFrame) -> DataFrame:
    """One history row per hour: latest updated_at, ties to larger peopleNum, then maleNum."""
    first = ("updated_at", "peopleNum", "maleNum")
    rest = [c for c in history.columns if c not in ("time_day", "time_hour", *first)]
    best = history.groupBy("time_day", "time_hour").agg(F.max(F.struct(*first, *rest)).alias("h"))
    fields = [F.col(f"h.{c}").alias(c) for c in schemas.GENDER_REPORT_HISTORY.names[2:]]
    return best.select("time_day", "time_hour", *fields)


def _gender_report(spark, data_dir) -> DataFrame:
    rows = dec.usable(read_records(spark, data_dir), GENDER, on_error="drop")
    return rep.report(rows, GENDER)


def _versions(spark: SparkSession, root: str) -> tuple[list[int], int]:
    """Committed version numbers under ``root`` and the highest number of any folder.

    A merge that died while writing leaves a folder without the commit marker; it is
    never read, and new versions are numbered past it so nothing is written over it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return [], 0
    done, highest = [], 0
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if not name.startswith("version="):
            continue
        number = int(name.split("=", 1)[1])
        highest = max(highest, number)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(number)
    return sorted(done), highest


def merge_gender_report(
    spark: SparkSession, table: str, fresh: DataFrame, seed: DataFrame | None = None
) -> DataFrame:
    """Merge ``fresh`` report rows into the versioned report table at ``table``.

    The table keeps one row per (time_day, time_hour): a fresh row replaces the stored one,
    other stored rows stay (the latest per hour when the seed held several). Each merge
    writes a new version folder and never rewrites the one it reads, so a failed merge
    leaves the previous version intact. Returns the new version.
    """
    versions, highest = _versions(spark, table)
    schema = schemas.GENDER_REPORT_HISTORY
    if versions:
        stored = spark.read.schema(schema).parquet(f"{table}/version={versions[-1]}")
    else:
        stored = seed if seed is not None else spark.createDataFrame([], schema)
    hours = ["time_day", "time_hour"]
    keep = _latest_history(stored).join(fresh.select(*hours), hours, "left_anti")
    merged = fresh.select(*schemas.GENDER_REPORT_HISTORY.names).unionByName(keep)
    return _write_read(merged, f"{table}/version={highest + 1}", mode="errorifexists")


def gender_report_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: str = "2025-04-04 00:00:00",
    table: str | None = None,
) -> DataFrame:
    """Merge the freshly computed gender report into the stored history, new rows winning."""
    root = table or run_dir(spark, "gender_report_history")
    fresh = _gender_report(spark, data_dir).withColumn(
        "updated_at", F.lit(utc_timestamp(run_time))
    )
    fresh = _write_read(fresh, run_dir(spark, "fresh_gender_report"))  # the merge reads it twice
    return merge_gender_report(spark, root, fresh, seed=read_history(spark, data_dir))


def history_vs_recomputed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gender report history against a fresh computation, hour by hour."""
    hist = _latest_history(read_history(spark, data_dir))
    days = hist.select("time_day").distinct()
    # Only days the history holds are compared: bound the record scan by the history's
    # first and last day, a range the Parquet scan can use, before the exact day filter.
    first, last = read_history(spark, data_dir).agg(F.min("time_day"), F.max("time_day")).first()
    records = read_records(spark, data_dir)
    if first is not None:
        start = utc_timestamp(f"{first} 00:00:00")
        end = utc_timestamp(f"{last} 00:00:00") + _dt.timedelta(days=1)
        records = filters.time_range(records, start, end)
    fresh = rep.report(dec.usable(records, GENDER, on_error="drop"), GENDER).join(
        days, "time_day", "left_semi"
    )
    h = hist.select(
        "time_day", "time_hour",
        F.col("peopleNum").alias("history_people"),
        F.col("maleNum").alias("h_male"), F.col("femaleNum").alias("h_female"),
    )
    c = fresh.select(
        "time_day", "time_hour",
        F.col("peopleNum").alias("computed_people"),
        F.col("maleNum").alias("c_male"), F.col("femaleNum").alias("c_female"),
    )
    j = h.join(c, ["time_day", "time_hour"], "full_outer")
    same = (
        (F.col("history_people") == F.col("computed_people"))
        & (F.col("h_male") == F.col("c_male"))
        & (F.col("h_female") == F.col("c_female"))
    )
    status = (
        F.when(F.col("computed_people").isNull(), "history_only")
        .when(F.col("history_people").isNull(), "computed_only")
        .when(same, "match")
        .otherwise("differs")
    )
    return j.select("time_day", "time_hour", "history_people", "computed_people", status.alias("status"))


def report_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    since: str = "2025-03-28 00:00:00",
    table: str | None = None,
) -> DataFrame:
    """Recompute the gender report for every day touched by records stored after ``since``.

    The report table is partitioned by ``time_day``; the refresh rewrites only the touched
    days (dynamic partition overwrite) and leaves every other day as it was. A table that
    does not exist yet is built in full first. Returns the refreshed days, read back.
    """
    root = table or run_dir(spark, "gender_report_by_day")
    records = read_records(spark, data_dir)
    if not _table_exists(spark, root):
        _gender_report(spark, data_dir).write.partitionBy("time_day").parquet(root)
    touched = (
        records.where(
            (F.col("task") == GENDER.task)
            & F.col("createTime").isNotNull()
            & (F.col("storeTime") > F.lit(utc_timestamp(since)))
        )
        .select(floor_div(hour_number("createTime"), 24).alias("day"))
        .distinct()
    )
    # One row per touched day, written once: the size check, the join and the result
    # read this small table instead of scanning the records again.
    touched = _write_read(touched, run_dir(spark, "touched_days"))
    day = floor_div(hour_number("createTime"), 24)
    # Touched days are at most one row per calendar day of the data's span; broadcast
    # within that bound, so the records are not shuffled by day (one busy day would
    # make one task hold all its rows).
    if touched.count() <= MAX_BROADCAST_PERIODS:
        records = in_periods(records, [r[0] for r in touched.collect()], 24)
        touched = F.broadcast(touched)
    affected = records.join(touched, day == touched["day"], "left_semi")
    obs = dec.usable(affected, GENDER, on_error="drop")
    fresh = rep.report(obs, GENDER)
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time_day")
        .parquet(root)
    )
    table_df = spark.read.schema(
        "time_hour string, peopleNum bigint, maleNum bigint, femaleNum bigint, "
        "malePercent double, femalePercent double, time_day string"
    ).parquet(root)
    days = touched.select(F.date_from_unix_date("day").cast("string").alias("time_day"))
    out = table_df.join(days, "time_day", "left_semi")
    return out.select(*GENDER.report_columns)


def document_export_ingest(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Flatten the document export into the raw record layout and write it as a table.

    Rows equal in every field collapse; a rerun replaces the table.
    """
    path = table or run_dir(spark, "recognize_export_flat")
    export = read_export(spark, source_of(data_dir, "recognize_export"))
    flat = flatten_export(export).distinct()
    return _write_read(flat, path)


def records_ingest_validated(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate gender and age records; write observations and a quarantine.

    Writes ``gender_observations``, ``age_observations`` and ``quarantine`` under ``out``
    (each replaced on a rerun) from one validated staging table, so every payload is
    decoded once. Returns one status row per qualifying input row.
    """
    root = out or run_dir(spark, "ingest")
    specs = (GENDER, AGE)
    records = read_records(spark, data_dir).where(F.col("createTime").isNotNull())
    # One pass: each record decoded under its own task's spec; the reason is worked out
    # only for the records that fail.
    decoded = dec.decode_by_task(records, specs, keep=("record_id", "task", "createTime", "result"))
    valid = F.col(dec.SLOT).isNotNull()
    slots, people = dec.slot_people(max(len(s.fields) for s in specs))
    reason = None
    fields = {}
    for spec in specs:
        is_task = F.col("task") == F.lit(spec.task)
        why = payload_reason("result", spec)
        reason = F.when(is_task, why) if reason is None else reason.when(is_task, why)
        for i, f in enumerate(spec.fields):
            fields[f.name] = F.when(is_task, slots[i])
    staged_rows = decoded.select(
        "record_id", "task", "createTime", F.when(~valid, F.col("result")).alias("result"),
        F.when(valid, "ok").otherwise("malformed").alias("status"),
        people.alias("peopleNum"),
        F.when(~valid, reason).alias("reason"),
        *[c.alias(n) for n, c in fields.items()],
    )
    staged = _write_read(staged_rows, f"{root}/_staged")
    for spec in (GENDER, AGE):
        ok = staged.where((F.col("task") == spec.task) & (F.col("status") == "ok"))
        ok.select(*spec.observation_columns).write.mode("overwrite").parquet(
            f"{root}/{spec.task}_observations"
        )
    bad = staged.where(F.col("status") == "malformed")
    bad.select("record_id", "task", "createTime", "result", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    return staged.select("record_id", "task", "createTime", "status", "peopleNum")


def union_sources_gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gender report over the stored records and the flattened document export."""
    stored = read_records(spark, data_dir).select("createTime", "task", "result")
    export = flatten_export(read_export(spark, source_of(data_dir, "recognize_export")))
    rows = stored.unionByName(export.select("createTime", "task", "result"))
    return rep.report(dec.usable(rows, GENDER, on_error="drop"), GENDER)


def sampled_gender_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Daily gender shares estimated from a Bernoulli sample of the records.

    ``sampled_records`` is the sample size behind each day and ``peopleNum_est`` the
    sampled head count scaled by ``1 / fraction``. The task filter reaches the scan, and the
    sample is drawn per partition from what is left.
    """
    sample = filters.for_task(read_records(spark, data_dir), GENDER.task).sample(False, fraction, seed)
    obs = dec.observations(sample, GENDER, on_error="drop")
    daily = obs.groupBy(floor_div(hour_number("createTime"), 24).alias("day")).agg(
        F.count(F.lit(1)).alias("sampled_records"),
        F.sum("peopleNum").alias("peopleNum"),
        F.sum("maleNum").alias("maleNum"),
        F.sum("femaleNum").alias("femaleNum"),
    )
    return daily.select(
        F.date_from_unix_date("day").cast("string").alias("time_day"),
        "sampled_records",
        (F.col("peopleNum") / F.lit(fraction)).alias("peopleNum_est"),
        zero_safe_share("maleNum", "peopleNum").alias("malePercent"),
        zero_safe_share("femaleNum", "peopleNum").alias("femalePercent"),
    )
