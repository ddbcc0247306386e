"""A record of every batch of a running feed stream.

A listener takes down what Spark reports when a batch ends: rows read, duration,
and how old its newest record was by then. Together with the rows that the sink
wrote this shows whether a stream keeps up.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from twinmark.sources.state_store import new_attempt
from twinmark.streaming.batch_tables import BatchTables

SCHEMA = (
    "batch_id long, started_at timestamp, seconds double, rows_read long, rows_written long, newest_arrival timestamp, lag_seconds double"
)
_NEWEST = "newest_arrival"


class BatchLog(StreamingQueryListener):
    """Log of the batches of one stream below ``root``; ``tables`` is where its sink writes.

    Rows are written every ``flush_every`` batches and when the stream stops, each
    time into a folder of their own.
    """

    def __init__(self, spark: SparkSession, root: str, tables: BatchTables, flush_every: int = 50) -> None:
        self.spark, self.root, self.tables, self.flush_every = spark, root.rstrip("/"), tables, flush_every
        self.name = f"feed-{new_attempt()}"
        self.stopped = threading.Event()
        self._id, self._rows = None, []

    def watch(self, stream: DataFrame) -> DataFrame:
        """``stream`` with the newest arrival of each batch reported to this log."""
        return stream.observe(self.name, F.max("arrived_at").alias(_NEWEST))

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._id = event.id

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name or not progress.numInputRows:
            return
        started = dt.datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
        seconds = progress.batchDuration / 1000
        observed = progress.observedMetrics.get(self.name)
        newest = observed[_NEWEST].astimezone(dt.timezone.utc) if observed and observed[_NEWEST] else None
        lag = (started - newest).total_seconds() + seconds if newest else None
        written = self.tables.rows_written.pop(progress.batchId, 0)
        self._rows.append((progress.batchId, started, seconds, progress.numInputRows, written, newest, lag))
        if len(self._rows) >= self.flush_every:
            self.flush()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.id == self._id:
            self.flush()
            self.stopped.set()

    def flush(self) -> None:
        rows, self._rows = self._rows, []
        if rows:
            self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{self.root}/part={new_attempt()}")

    def batches(self) -> DataFrame:
        """One row per batch; of a batch that was run again after a crash, one per run."""
        return self.spark.read.schema(SCHEMA).parquet(self.root).select(*self.spark.createDataFrame([], SCHEMA).columns)
