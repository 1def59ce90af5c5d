"""Readers of the recognition records, the document export, the broker log and the run log."""

from ridership.sources.tables import (
    Source,
    Tables,
    read_bindings,
    read_export,
    read_history,
    read_installs,
    read_job_runs,
    read_messages,
    read_records,
    read_table,
    source_of,
    table_path,
)

__all__ = [
    "Source",
    "Tables",
    "read_bindings",
    "read_export",
    "read_history",
    "read_installs",
    "read_job_runs",
    "read_messages",
    "read_records",
    "read_table",
    "source_of",
    "table_path",
]
