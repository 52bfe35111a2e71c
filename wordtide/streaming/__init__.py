"""Long-running jobs as Structured Streaming queries.

Each ``start_*`` function declares a streaming query and starts it with the
given trigger (``{"availableNow": True}`` drains what is there and stops;
``{"processingTime": "5 seconds"}`` keeps running).  State and progress live in
the checkpoint, so a restart on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

DRAIN = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments (default: drain and stop)."""
    return writer.trigger(**(trigger or DRAIN))
