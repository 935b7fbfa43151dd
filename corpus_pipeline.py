"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Every stage takes the documents its predecessor kept and is stored before the next one
starts, so a failed run costs one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.mixing import mix_sources
from wattframe.llm.near_duplicates import drop_near_duplicates
from wattframe.llm.personal_data import redact_personal_data
from wattframe.llm.quality import keep_good_documents, trusted_documents
from wattframe.llm.shared import documents
from wattframe.llm.word_bpe import encode_documents
from wattframe.session import shared_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return keep_good_documents(docs, trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the stated length follows the text."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source by its weight, some of them twice."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their number and the decoded text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", filter_quality),
    ("near duplicates", deduplicate),
    ("personal data", redact),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet to a new shared folder and read again."""
    folder, docs = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}", documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
