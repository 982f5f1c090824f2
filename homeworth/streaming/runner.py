"""Run streaming queries with ``foreachBatch`` sinks that write each micro-batch once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homeworth.runtime import session_setting
from homeworth.sources.folders import Folder

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    output: Folder,
    batch_handler: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_handler``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query polls for new input; otherwise it
    processes the available data and stops. The checkpoint is stored in ``output``. After a restart,
    Spark replays the unfinished batch with the same batch ID. State is stored off-heap in RocksDB
    unless the session configures another state store provider.
    """
    may_be_replay = "checkpoint" in output.listing()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # A batch must be evaluated to commit its state, even if its output is already written.
            batch_df.write.format("noop").mode("append").save()
            may_be_replay = False
        batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", (output / "checkpoint").path)
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    with session_setting(output.spark, _STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER):
        return writer.trigger(**trigger).start()
