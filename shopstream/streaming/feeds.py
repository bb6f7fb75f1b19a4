"""Streaming sources and sinks.

A feed is a folder (or a single file) of Parquet files for one table; new
files are picked up as they arrive. Every stream reads with the table's
declared schema. Sinks are checkpointed, so a restarted query resumes where
it stopped and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.files import is_folder
from shopstream.sources.schemas import schema_of
from shopstream.sources.tables import table_path


def feed_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Streaming path of ``table``: its folder, or a glob for a single file."""
    path = table_path(data_dir, table)
    return path if is_folder(spark, path) else f"{path}*"


def read_feed(spark: SparkSession, data_dir: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """``table`` under ``data_dir`` as a stream with its declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(spark, data_dir, table))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def land(stream: DataFrame, sink_dir: str, checkpoint_dir: str, name: str | None = None) -> None:
    """Append ``stream`` to a Parquet sink until the available input is consumed."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    run_available(writer.start())
