"""Read a text corpus stored as a directory of Parquet tables, each at `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.session import apply_defaults, set_missing_configs

# Keep Arrow batches small: processing text in Python takes many times its size in memory.
TEXT_SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the text operators' tuning defaults to unset configs. These do not affect results."""
    set_missing_configs(apply_defaults(spark), TEXT_SPARK_DEFAULTS)
    return spark


class Corpus:
    """Readers for the corpus tables. Creating an instance configures the Spark session."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def documents(self) -> DataFrame:
        """Read the training documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: `doc_id`, `quality` (0/1) and `toxic` (0/1)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read benchmark items that must be excluded from training data: `item_id` and `text`."""
        return self._read("benchmark")
