"""Shared pieces of the streaming jobs.

Sources are Parquet file streams over a folder (optionally one file name
pattern in it), so newly landed files are picked up by the next trigger.
Sinks are versioned tables written from ``foreachBatch`` under a key made of
the batch id: a batch replayed after a restart finds its version already
committed and writes nothing, and the streaming checkpoint records which
files and batches are done, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from msgflow.session import checkpoint_dir, prepare

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless a provider is set."""
    current = spark.conf.get(_STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (matching ``pattern``)."""
    prepare(spark)
    checkpoint_dir(spark)
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``on_batch`` over every micro-batch; with ``available_now`` the query
    processes what has landed and stops (the daily-job form)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
