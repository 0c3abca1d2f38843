"""Base class for streaming jobs: output folder, checkpointing and trigger modes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Prevents one job's session settings from leaking into a job started concurrently by another thread.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``folder``.

    Restarting with the same folder resumes from the checkpoint.
    """

    # Session settings scoped to this query. Spark clones the session when a query starts.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int, /) -> None:
        """Apply one micro-batch to the stored tables. The batch may be a replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all rows processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        conf = self.spark.conf
        with _START_LOCK:
            unset_keys = [key for key in self.settings if conf.get(key, None) is None]
            try:
                for key in unset_keys:
                    conf.set(key, self.settings[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
