"""Micro-batch processing with exactly-once write semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import released


def for_each_batch(
    database: Database,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the database's streaming query `name`, calling `process_batch(batch_df, label)` per micro-batch.

    On restart, Spark replays the last micro-batch, which gets the same label. `process_batch` should
    pass the label to its table writes as an idempotency key, so that committed writes are skipped.

    `every` is the trigger interval, such as `"1 minute"`. By default the query processes all available
    input and then stops. Queries sharing a `database` object are serialized, one micro-batch at a time.
    """
    spark = database.spark

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it changes exactly when batch ids reset.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with database.write_lock, released(spark):
            process_batch(batch_df, f"{query_id}-{batch_id}")

    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .queryName(f"{database.name}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{database.folder}/_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
