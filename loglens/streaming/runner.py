"""Starting stream queries with a checkpoint and a trigger.

``trigger`` is passed straight to ``DataStreamWriter.trigger``: for a live
feed use e.g. ``{"processingTime": "1 second"}``; to process what is there
and stop (a replay, a catch-up or a test) use ``{"availableNow": True}``.
Every query keeps its progress in ``checkpoint``; restarting with the same
folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CATCH_UP = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for catch-up queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
