"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are checkpointed as Parquet in ``spark.checkpoint.dir``, so losing an executor only reruns tasks
of the current stage. Each checkpoint is deleted once the next one has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.llm.exact_dedup import drop_exact_duplicates
from sorthouse.llm.mixing import mix_sources
from sorthouse.llm.near_dedup import drop_near_duplicates
from sorthouse.llm.packing import pack_pieces
from sorthouse.llm.quality import drop_low_quality
from sorthouse.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_MIX,
    checksummed_pieces,
    read_documents,
)
from sorthouse.session import scratch_path
from sorthouse.sources.storage import Storage
from sorthouse.sources.tables import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    return mix_sources(docs, SOURCE_MIX)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of up to 2,048 tokens.

    Chunks keep their token ``ids``, which ``assemble_sequences`` can concatenate for training.
    """
    packed = pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        docs = write_table(stage(spark, docs, sf_dir), path)
        if previous_path:
            Storage(spark).remove(previous_path)
        previous_path = path
    return docs
