"""Shared streaming job logic: storage layout in the lake, startup and recovery."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from erario.operators.frames import empty
from erario.sources.keyed import KeyedTable
from erario.sources.lake import Lake, Table
from erario.workspace import short_lived_scratch

_BATCH_LABEL_PATTERN = re.compile(r"batch\d+-of-(?P<stream>[0-9a-f-]{36})")


def has_streaming_writes(table: Table) -> bool:
    return any(_BATCH_LABEL_PATTERN.match(write.label) for write in table.writes())


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``streams/<name>`` in a lake.

    When restarted on the same lake, a job resumes from its checkpoint and Spark replays the unfinished
    batch with the same batch ID. Writes are idempotent: each is labeled with the batch ID and the
    checkpoint's query ID, so tables skip batches they have already committed. With a new checkpoint,
    all files are reprocessed but only missing changes are applied.

    Each batch is first merged into the ``intake`` table, whose changes drive all downstream tables.
    """

    name: str
    intake: KeyedTable
    output: KeyedTable

    def __init__(self, lake: Lake):
        self.lake = lake

    def table(self, name: str) -> Table:
        return self.lake.table(f"streams/{self.name}/{name}")

    @abstractmethod
    def prepare(self, records: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, so the file scan can prune the rest."""

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch of prepared rows to the job's tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes the available files and stops, or polls at ``trigger_interval`` if set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", self.table("checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available files and return a snapshot of the job's output."""
        self.start(stream).awaitTermination()
        if not self.output.table.exists():
            self.process(
                self.prepare(empty(self.lake.spark, stream.schema.toDDL())), "no-files"
            )
        return self.output.current()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.lake.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch():
            if batch_id == 0:
                self._finish_abandoned_batch(batch.limit(0), query_id)
            self.process(batch, f"batch{batch_id}-of-{query_id}")

    def _finish_abandoned_batch(self, empty_batch: DataFrame, query_id: str) -> None:
        """Propagate the last changes of a query whose checkpoint was lost, since Spark will not replay that batch."""
        for write in self.intake.table.writes()[-1:]:
            if (
                label_match := _BATCH_LABEL_PATTERN.fullmatch(write.label)
            ) and label_match["stream"] != query_id:
                self.process(empty_batch, write.label)
