"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns documents with the same columns; the
last one returns the packed pieces with their token ids. ``run`` writes every stage's result to the shared
folder before the next one reads it, so a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.mixing import mixed_documents, rising_weights
from ingestflow.llm.near_duplicates import drop_near_duplicates
from ingestflow.llm.packing import pack_documents
from ingestflow.llm.quality import drop_low_quality
from ingestflow.llm.substrings import drop_repeated_passages
from ingestflow.llm.tokens import tokenizer_config
from ingestflow.session import land
from ingestflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, predicts to be bad."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share at least 80 % of their shingles."""
    return drop_near_duplicates(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of texts that an earlier document holds."""
    cut = drop_repeated_passages(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source by its weight, some several times and some in part."""
    return mixed_documents(docs, rising_weights()).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn documents into token ids and pack them into sequences of 2048."""
    return pack_documents(docs, tokenizer_config("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
