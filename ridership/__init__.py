"""Hourly passenger-demographics analytics on Spark.

Elevator cameras store one recognition document per sighting. This package turns those
documents into hourly gender and age-band reports, routes each report row as a JSON
message, and offers the batch, streaming and audit jobs around that pipeline. Every job is
a DataFrame plan: column expressions for decoding, hash aggregates for the reports, and
Structured Streaming with checkpoints for the incremental variants.
"""

from ridership.specs import AGE, GENDER, ReportSpec

__all__ = ["AGE", "GENDER", "ReportSpec"]
