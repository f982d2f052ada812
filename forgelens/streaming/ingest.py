"""Streaming ingestion of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from forgelens import schemas
from forgelens.plans.json_lines import ACCEPTED, SKIPPED, validate_lines
from forgelens.schemas import BIGINT, DATE, STRING, struct
from forgelens.streaming.runner import StreamJob

_LAKE = "lake"
_QUARANTINE = "quarantine"
_SINK_SCHEMA = struct(
    schemas.FLAT_EVENT,
    line_id=BIGINT,
    status=STRING,
    line=STRING,
    store=STRING,
    date=DATE,
)


class LineIngest(StreamJob):
    """Appends events to `store=lake/date=...` and rejected lines to `store=quarantine/date=...`.

    One file sink writes both outputs, so each line is parsed once and the sink's commit log gives
    both exactly-once semantics. Read them through `root`, which contains the commit log.
    """

    input_schema = schemas.ARCHIVE_LINE

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status = col("status")
        return (
            validate_lines(stream_df)
            .filter(status != SKIPPED)
            .withColumn("store", when(status == ACCEPTED, _LAKE).otherwise(_QUARANTINE))
            .withColumnRenamed("shard_date", "date")
            .writeStream.format("parquet")
            .partitionBy("store", "date")
            .option("path", self.root)
        )

    def read(self) -> DataFrame:
        return self._read(_LAKE, *schemas.FLAT_EVENT.names)

    def quarantined(self) -> DataFrame:
        """Return the malformed and invalid lines quarantined so far."""
        return self._read(_QUARANTINE, "status", "line")

    def _read(self, store: str, *columns: str) -> DataFrame:
        df = (
            self.spark.read.schema(_SINK_SCHEMA)
            .parquet(self.root)
            .filter(col("store") == store)
        )
        return df.select("line_id", col("date").alias("shard_date"), *columns)
