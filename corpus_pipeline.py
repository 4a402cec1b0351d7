"""From raw documents to packed training sequences, in five stages.

Each stage reads all the rows that the stage before it wrote as Parquet. The first four return documents
with their columns as they were; the last returns where each token piece lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm import minhash, mixing, packing, templates, toxicity
from tripweave.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that read more like texts labelled toxic than like others."""
    return toxicity.drop_toxic(docs, table(spark, tables_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that follow a template of several documents, and documents that hold nothing else."""
    return templates.keep_own_text(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its target share of all words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into as few sequences as possible."""
    return packing.packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
