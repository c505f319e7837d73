"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns token ids. Every result is written
to the shared work folder and read back, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm import line_dedup, mixing, near_duplicates, quality, subwords
from adquality.llm.common import read_table
from adquality.session import saved


def in_small_batches(spark: SparkSession) -> None:
    """Texts are long, so fewer rows than usual go to a Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    in_small_batches(spark)
    return quality.good_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    in_small_batches(spark)
    cleaned, name = line_dedup.without_common_lines(docs)
    text = F.col(name)["text"]
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cleaned.withColumns(changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with four fifths of its five-word shingles in common."""
    in_small_batches(spark)
    return near_duplicates.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    in_small_batches(spark)
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    in_small_batches(spark)
    return subwords.token_table(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
