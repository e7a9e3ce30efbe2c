"""Continuous jobs on Structured Streaming.

Each job returns its started queries.  Micro-batches run every five seconds by
default; ``trigger={"availableNow": True}`` drains what is there and stops,
which a scheduled catch-up run or a test uses.  Checkpoints hold offsets and
state, and every sink is idempotent per batch, so a stop and a restart neither
lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
