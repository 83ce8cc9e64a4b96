"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.storage import join_path


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's updated rows and ID.

    The checkpoint is stored under ``output_dir``. After a restart, the last micro-batch may be
    replayed with the same ID. Without a trigger ``interval``, such as ``"30 seconds"``, the query
    processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .option("checkpointLocation", join_path(output_dir, f"{name}_progress"))
        .trigger(**trigger)
        .start()
    )
