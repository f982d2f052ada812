"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, including any extra ones. See each operator's module
for its handling of nulls and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens.llm.corpus import Corpus, configure_session
from forgelens.llm.decontamination import drop_contaminated
from forgelens.llm.frames import materialize_stages
from forgelens.llm.jaccard_join import drop_near_duplicates
from forgelens.llm.line_dedup import apply_deduplicated_text, dedup_lines
from forgelens.llm.packing import pack_documents
from forgelens.llm.quality import filter_by_quality
from forgelens.llm.queries import with_checksums


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, such as those with null or empty text."""
    configure_session(spark)
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. All documents are kept, even if their text becomes empty."""
    configure_session(spark)
    return apply_deduplicated_text(dedup_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the packed sequences."""
    configure_session(spark)
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_stages(Corpus(spark, sf_dir).documents(), stages)
