"""Read streaming sources and run streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.tables import Source, read_stream, read_malformed_input


class StreamRunner:
    """Manage the queries for a single run of a streaming job.

    By default it processes all available input and stops. Given a trigger interval such as '30 seconds',
    it keeps running.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        outputs: OutputWriter,
        trigger_interval: str | None,
    ):
        self._spark = spark
        self._source = source
        self._outputs = outputs
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._quarantines: dict[str, DataStreamWriter] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table as a stream. Malformed lines are quarantined in ``unreadable_input`` while the job runs."""
        if (
            malformed_df := read_malformed_input(
                self._spark, self._source, name, streaming=True
            )
        ) is not None:
            path = self._outputs.path(f"unreadable_input/{name}")
            self._quarantines[f"checkpoint_{name}"] = malformed_df.writeStream.format(
                "parquet"
            ).option("path", path)
        return read_stream(self._spark, self._source, name)

    def run(self, writer: DataStreamWriter) -> None:
        """Start ``writer`` and any quarantine writers registered by ``read``, and wait for them to terminate."""
        queries: list[StreamingQuery] = []
        try:
            for checkpoint_name, stream_writer in {
                "checkpoint": writer,
                **self._quarantines,
            }.items():
                checkpointed_writer = stream_writer.option(
                    "checkpointLocation", self._outputs.path(checkpoint_name)
                )
                queries.append(checkpointed_writer.trigger(**self._trigger).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def run_batches(
        self,
        events: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        cache: bool = True,
    ) -> None:
        """Call ``process_batch`` on every micro-batch. A restart may replay the last batch with the same batch ID.

        With ``cache``, each batch is persisted so that its files are read only once.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        self.run(
            events.writeStream.foreachBatch(
                process_cached_batch if cache else process_batch
            )
        )
