"""Jobs over a folder of corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gradecast.llm import bpe, exact, licences, packing, phrases, quality, simhash, suffixes, toxicity


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's JSON file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts, and which document of each group stays."""
    return exact.exact_duplicates(read_documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of ids and decoded texts, by the word-level vocabulary."""
    return bpe.token_digests(read_documents(spark, folder), tokenizer_definition("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality.quality_verdicts(read_documents(spark, folder))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of all documents, by a model of the labelled ones."""
    docs = read_documents(spark, folder)
    return toxicity.severity(docs, toxicity.train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_definition("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and components of those at most two bits apart."""
    return simhash.near_duplicates(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return phrases.repeated_passages(read_documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    return suffixes.repeated_strings(read_documents(spark, folder)).drop("kept")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where its licence phrases stand."""
    return licences.licence_scan(read_documents(spark, folder))
