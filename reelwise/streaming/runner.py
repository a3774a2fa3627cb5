"""Helpers for starting streaming queries with exactly-once writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.session import session_settings
from reelwise.sources.workspace import store, temporary_tables

# State grows with the number of events, so it is kept on disk rather than on the executors' heaps.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. No watermark is set, because duplicates and late events may arrive at any time."""
    return feed.dropDuplicates(["event_id"])


def start(
    stream_df: DataFrame,
    output: str,
    write: Callable[[DataFrame, str], None],
    mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write`` on each micro-batch, resuming from the checkpoint under ``output``.

    A batch replayed after a restart has the same label, so tables that already committed it skip it. With an
    ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it processes the available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it is fully evaluated exactly once, however many tables write or skip it.
        with temporary_tables():
            write(store(batch, "batch"), f"batch{batch_id}")

    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.foreachBatch(write_batch).start()
