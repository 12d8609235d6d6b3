"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns them with
the same columns; the last one returns pieces of training sequences with their
token ids.  Between two stages the documents are written as Parquet to the shared
work folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.decontamination import remove_contamination
from oenoml.llm.near_duplicates import without_near_duplicates
from oenoml.llm.packing import pack_documents
from oenoml.llm.personal_data import mask_personal_data
from oenoml.llm.quality_rules import clean_documents
from oenoml.llm.tables import Scratch
from oenoml.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much."""
    return _measured(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contamination(docs, read_table(spark, data_dir, "benchmark"), remove="documents")


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask addresses, numbers and secrets of people."""
    return _measured(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs, scratch = read_table(spark, data_dir, "documents"), Scratch(spark, "pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
    return docs
