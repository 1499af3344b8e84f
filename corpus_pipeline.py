"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns documents with their
columns; the last one returns pieces of sequences. ``run`` writes each
stage's result to shared storage and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradecast.llm import exact, packing, phrases, quality, simhash
from gradecast.llm.queries import read_documents, tokenizer_definition
from gradecast.llm.texts import file_row
from gradecast.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs, row=file_row(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts: three-word shingles, fingerprints at most two bits apart."""
    return simhash.drop_near_duplicates(docs, bits=2, shingle=3, row=file_row(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; documents with nothing left go."""
    return phrases.drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, with their ids."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
