"""Typed observations from raw records.

Decoding is a projection of native column expressions, so scan, filter, decode and the
partial aggregate of a report run in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.payload import (
    REASON_OVERFLOW,
    parsed_counts,
    payload_reason,
    payload_tokens,
    raw_counts,
    token_counts,
    tokens_reason,
)
from ridership.operators import filters
from ridership.specs import ReportSpec

ON_ERROR = ("fail", "drop")


PARSED = "_counts"
SLOT = "_slot"
RAW = "_raw"
TOKENS = "_tokens"


def decode(records: DataFrame, spec: ReportSpec, result: str = "result") -> DataFrame:
    """Add one count column per field of ``spec`` and ``valid``; malformed rows get nulls.

    The payload is parsed once into an array column; the counts are its elements. The
    array is referenced by every count, so the optimizer keeps it as one projection.
    """
    parsed = records.withColumn(PARSED, parsed_counts(result, spec))
    counts = {f.name: F.col(PARSED)[i] for i, f in enumerate(spec.fields)}
    counts["valid"] = F.col(PARSED).isNotNull()
    return parsed.withColumns(counts).drop(PARSED)


def where_decoded(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows that fit a condition on decoded columns.

    The optimizer would move a filter below the projections that decode, and there repeat
    the whole decoding for every column that each step mentions. It leaves a generator in
    its place, and this one yields a row once or not at all.
    """
    return rows.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_fits")).drop("_fits")


def _total(counts: list[Column]) -> Column:
    """The sum of some counts, or null if it doesn't fit a long."""
    total = counts[0]
    for count in counts[1:]:
        total = F.try_add(total, count)
    return total


def with_people(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add ``peopleNum``, the row-wise sum of the decoded counts.

    Counts whose sum doesn't fit a long are no head counts: such a row becomes malformed.
    """
    summed = df.withColumn("peopleNum", _total([F.col(name) for name in spec.field_names]))
    fits = F.col("peopleNum").isNotNull()
    return summed.withColumns({name: F.when(fits, F.col(name)) for name in spec.field_names} | {"valid": fits})


def handle_errors(df: DataFrame, spec: ReportSpec, on_error: str = "fail") -> DataFrame:
    """Fail the job on a malformed payload (``fail``) or leave such rows out (``drop``)."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "drop":
        return where_decoded(df, F.col("valid"))
    message = F.concat(
        F.lit(f"malformed {spec.task} payload ("),
        F.coalesce(payload_reason("result", spec), F.lit(REASON_OVERFLOW)),
        F.lit("): "),
        F.coalesce(F.col("result"), F.lit("null")),
    )
    guarded = {
        name: F.when(F.col("valid"), F.col(name)).otherwise(F.raise_error(message).cast("long"))
        for name in spec.field_names
    }
    return df.withColumns(guarded)


def select_records(
    records: DataFrame,
    spec: ReportSpec,
    start=None,
    end=None,
    max_records: int | None = None,
) -> DataFrame:
    """Qualifying raw rows of a report: exact task, non-null time, optional range and cap."""
    rows = filters.for_task(records, spec.task)
    if start is not None or end is not None:
        rows = filters.time_range(rows, start, end)
    else:
        rows = filters.with_time(rows)
    if max_records is not None:
        rows = filters.limit_records(rows, max_records)
    return rows


def usable(
    records: DataFrame,
    spec: ReportSpec,
    start=None,
    end=None,
    max_records: int | None = None,
    on_error: str = "fail",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Qualifying records decoded, malformed ones kept with null counts and ``valid`` false.

    Aggregates over this skip malformed rows by their nulls and need no row filter, so the
    payload is parsed once per record. With ``on_error="fail"`` a malformed payload raises.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    rows = select_records(records, spec, start, end, max_records)
    decoded = with_people(decode(rows, spec), spec)
    if on_error == "fail":
        decoded = handle_errors(decoded, spec, "fail")
    return decoded.select(*spec.observation_columns, "valid", *keep)


def observations(
    records: DataFrame,
    spec: ReportSpec,
    start=None,
    end=None,
    max_records: int | None = None,
    on_error: str = "fail",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed row per usable record of ``spec``: createTime, counts and peopleNum.

    The cap applies after filtering and before decoding. ``keep`` carries extra raw columns
    (such as ``cameraId``) through, after the standard ones.
    """
    rows = select_records(records, spec, start, end, max_records)
    decoded = handle_errors(with_people(decode(rows, spec), spec), spec, on_error)
    return decoded.select(*spec.observation_columns, *keep)


def _split_by_task(records: DataFrame, specs: tuple[ReportSpec, ...], keep) -> DataFrame:
    """Rows of the ``specs`` tasks with the payload split once into ``_tokens``.

    Expressions inside one branch of a CASE over the task share no subexpressions, so the
    split is projected as a column before any per-task expression reads it.
    """
    rows = records.where(F.col("task").isin(*[s.task for s in specs]))
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    return rows.select(*keep_cols, payload_tokens("result").alias(TOKENS))


def _by_task(specs: tuple[ReportSpec, ...], value) -> F.Column:
    """CASE over the task: ``value(spec)`` for each spec's task, null for other tasks."""
    out = None
    for spec in specs:
        is_task = F.col("task") == F.lit(spec.task)
        out = F.when(is_task, value(spec)) if out is None else out.when(is_task, value(spec))
    return out


def malformed(records: DataFrame, specs: tuple[ReportSpec, ...]) -> DataFrame:
    """Records of the ``specs`` tasks whose payload cannot be decoded, with the reason.

    One scan covers all tasks: each row is checked under its own task's spec, and the
    reason is worked out only for the rows that fail.
    Columns: record_id, task, createTime, result, reason.
    """
    keep = ("record_id", "task", "createTime", "result")
    rows = _split_by_task(records, specs, keep)

    def decodes(spec):
        ok = None
        for c in token_counts(TOKENS, spec):
            ok = c.isNotNull() if ok is None else ok & c.isNotNull()
        return ok

    bad = rows.where(~_by_task(specs, decodes))
    reason = _by_task(specs, lambda spec: tokens_reason("result", TOKENS, spec))
    return bad.select(*keep, reason.alias("reason"))


def decode_by_task(
    records: DataFrame,
    specs: tuple[ReportSpec, ...],
    on_error: str = "drop",
    keep: tuple = ("record_id", "task"),
) -> DataFrame:
    """Records of several tasks decoded in one pass, each under its own task's spec.

    Returns the ``keep`` columns (names or columns) and ``_slot``: the counts in the
    spec's field order, or null for a malformed payload (``on_error="drop"``; ``"fail"``
    raises instead). The payload is split once into a projected token array, the
    per-task count array is projected from it, and completeness is checked on that
    column: subexpressions inside one branch of a CASE are not shared, so computing
    either inside the branch would repeat the work once per field.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    extra = ["task", "result"] if on_error == "fail" else []
    split = _split_by_task(records, specs, (*keep, *[F.col(c).alias(f"_{c}") for c in extra]))
    raw = _by_task(specs, lambda spec: raw_counts(TOKENS, spec))
    rows = split.select(*[c for c in split.columns if c != TOKENS], raw.alias(RAW))
    complete = F.size(F.array_compact(F.col(RAW))) == F.size(F.col(RAW))
    width = max(len(s.fields) for s in specs)
    total = _total([F.coalesce(F.get(F.col(RAW), i), F.lit(0).cast("long")) for i in range(width)])
    checked = F.when(complete & total.isNotNull(), F.col(RAW))
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed "), F.col("_task"), F.lit(" payload: "),
            F.coalesce(F.col("_result"), F.lit("null")),
        )
        checked = checked.otherwise(F.raise_error(message).cast("array<bigint>"))
    out = [c for c in rows.columns if c not in (RAW, "_task", "_result")]
    return rows.select(*out, checked.alias(SLOT))


def slot_people(width: int) -> tuple[list, object]:
    """The ``width`` slot columns of ``decode_by_task`` and their row-wise sum.

    Slots past a task's field count are null and add nothing; a malformed record has a
    null sum.
    """
    slot = [F.get(F.col(SLOT), i) for i in range(width)]
    people = slot[0]
    for s in slot[1:]:
        people = people + F.coalesce(s, F.lit(0).cast("long"))
    return slot, people
