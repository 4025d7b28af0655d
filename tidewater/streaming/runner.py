"""Running streaming queries to the end of their available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until all input is processed.

    The writer must carry its ``checkpointLocation``; running it again on the same
    checkpoint continues from the stored offsets and state.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
