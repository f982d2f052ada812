"""Base classes and helpers for streaming jobs that read from a landing directory.

Most jobs guarantee the same result as a batch run, however late a row arrives. Doing that with
Spark's state store would require unbounded state. Those jobs instead keep their state in
date-partitioned tables, and each micro-batch reads and rewrites only the partitions it can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forgelens import schemas
from forgelens.schemas import DATE, struct
from forgelens.scratch import short_lived_scratch
from forgelens.sources.tables import TableSpec


def build_seen_events_spec(name: str) -> TableSpec:
    """Return the spec for a state table that holds a job's deduplicated events."""
    return TableSpec(name, struct(schemas.EVENT, event_date=DATE), "event_date")


class StreamJob(ABC):
    """A job that processes Parquet files as they arrive in a landing directory."""

    input_schema: StructType = schemas.RAW_EVENT

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for any streaming DataFrame matching `input_schema`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        landing_dir: str,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from `checkpoint_dir`.

        With a `trigger_interval` such as '5 minutes' the query keeps running. Without one it
        processes the available data and then stops.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(reader.parquet(landing_dir))
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def replay(self, batches: Iterable[DataFrame], work_dir: str) -> DataFrame:
        """Backfill from stored rows and return the result.

        Each batch is written to a landing directory under `work_dir`. The job then resumes from
        its checkpoint, processes the new files and stops.
        """
        for batch_df in batches:
            batch_df.write.mode("append").parquet(f"{work_dir}/landing")
            self.start(
                f"{work_dir}/landing", f"{work_dir}/checkpoint"
            ).awaitTermination()
        return self.read()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to stored tables."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process a batch of raw rows. Must be idempotent, since Spark retries failed batches."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.apply(batch_df)

        return stream_df.writeStream.foreachBatch(process_batch)


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into about `num_batches` equal-sized ranges of `order_col`, nulls first."""
    if num_batches < 2:
        return [df]
    quantiles = percentile_approx(
        order_col, [i / num_batches for i in range(1, num_batches)], 100
    )
    boundaries = sorted(set(df.agg(quantiles).first()[0] or ()))
    if not boundaries:
        return [df]
    return [
        df.filter(order_col.isNull() | (order_col < boundaries[0])),
        *[
            df.filter((order_col >= low) & (order_col < high))
            for low, high in pairwise(boundaries)
        ],
        df.filter(order_col >= boundaries[-1]),
    ]
