"""Shared streaming utilities: reading a directory as a stream, and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.upsert import MergeRule
from tallyflow.sinks.table import Table, WriteId
from tallyflow.storage import Location

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Feed:
    """A landing directory that one consumer reads as a stream.

    progress_dir: this consumer's checkpoint and state directory, on storage shared by all executors.
    interval: the processing-time trigger interval, such as '1 minute'. If omitted, the consumer processes all
        available files and stops.
    options: additional options for Spark's stream reader, such as `maxBytesPerTrigger`.
    """

    path: str
    progress_dir: str
    interval: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, file_format: str, schema: str, **options: object
    ) -> DataFrame:
        return spark.readStream.options(**{**options, **self.options}).load(
            self.path, file_format, schema
        )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, WriteId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `write_batch`, with a `WriteId` that makes replays idempotent.

        The writer id is stored in `progress_dir`. If that is reset and batch ids restart from zero,
        a new writer id is generated, so the new batches are not mistaken for replays.
        """
        progress_dir = Location(df.sparkSession, self.progress_dir)
        writer_id_file = progress_dir / "writer"
        if not writer_id_file.exists():
            writer_id_file.publish_text(f"stream-{uuid4().hex}")
        writer_id = writer_id_file.read_text()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, WriteId(writer_id, batch_id)
                )
            )
            .outputMode(output_mode)
            .trigger(**trigger)
            .start(checkpointLocation=(progress_dir / "checkpoint").path)
        )

    def merge_updates(
        self, agg_df: DataFrame, table: Table, rule: MergeRule
    ) -> StreamingQuery:
        """Merge each micro-batch's updated groups into `table`, rebalancing to avoid one file per state partition."""
        return self.start(
            agg_df,
            lambda batch_df, write_id: table.merge(
                batch_df.hint("rebalance"), rule, write_id
            ),
            "update",
        )


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Clone the session to keep streaming state in RocksDB rather than on the heap, unless a provider is configured."""
    # Cloning also preserves settings that cannot be set on a running session, such as spark.checkpoint.dir.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        _STATE_STORE, spark.conf.getAll.get(_STATE_STORE, _ROCKS_DB)
    )
    return cloned_session
