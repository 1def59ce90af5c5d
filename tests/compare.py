"""Helpers to compare a job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import math

import duckdb

TABLES = [
    "recognize_result",
    "recognize_export",
    "recognize_export_main",
    "camera_installs",
    "mq_messages",
    "queue_bindings",
    "job_runs",
    "gender_report_history",
]

MODULES = [
    "ridership.plans.records",
    "ridership.plans.reports",
    "ridership.plans.analysis",
    "ridership.plans.cameras",
    "ridership.plans.quality",
    "ridership.plans.messaging",
    "ridership.plans.runs",
    "ridership.plans.jobs",
    "ridership.plans.sites",
    "ridership.plans.sources",
    "ridership.plans.corrections",
    "ridership.plans.delivery",
    "ridership.streaming.service",
    "ridership.streaming.dashboard",
    "ridership.streaming.jobs",
]


def job(name: str):
    """The library function of a job, looked up by name in the plan modules."""
    for mod in MODULES:
        m = importlib.import_module(mod)
        f = getattr(m, name, None)
        if inspect.isfunction(f) and f.__module__ == m.__name__:
            return f
    raise KeyError(name)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("f", round(float(v), 9)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("n", "")
    return ("s", str(v))


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark, data_dir: str, name: str, sql: str) -> str | None:
    """None when the job's rows equal the SQL's rows as multisets, else a description."""
    run = job(name)
    # The SQL leaves malformed payloads out; the hourly jobs do so only if told to.
    options = {"on_error": "drop"} if "on_error" in inspect.signature(run).parameters else {}
    df = run(spark, data_dir, **options)
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(data_dir, sql)
    if list(cols) != list(got_cols):
        return f"columns {got_cols} != {cols}"
    g, w = normalize(got), normalize(want)
    if g == w:
        return None
    gs, ws = set(g), set(w)
    extra = [r for r in g if r not in ws][:3]
    missing = [r for r in w if r not in gs][:3]
    return f"{len(g)} rows vs {len(w)}; extra {extra}; missing {missing}"
