"""From raw documents to packed training sequences.

Each stage takes what the one before has kept. Its result is stored in the cluster's shared folder before
the next stage reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.llm.benchmark_overlap import drop_contaminated
from roadstats.llm.common import read, stored
from roadstats.llm.packing import pack
from roadstats.llm.private_terms import sanitised
from roadstats.llm.quality_rules import keep_good_documents
from roadstats.llm.similar_documents import keep_one_of_each


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules of their host."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return sanitised(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
