"""Documents to training tokens: quality rules, near duplicates, benchmark passages, personal data, tokens.

Each stage takes the documents that the one before it left and returns documents with the same columns;
the last one adds their token ids. ``run`` writes every stage's result as Parquet into the shared work
folder and reads it again, so a lost executor costs no more than its part of one stage. What a stage read is
removed once its result is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import bpe
from candlewick.llm.decontaminate import without_contaminated
from candlewick.llm.lines import clean_documents
from candlewick.llm.near_duplicates import one_of_each_group
from candlewick.llm.personal_data import without_personal_data
from candlewick.llm.tables import remove_saved, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor and depleted documents, and lines that many documents of a source share."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers."""
    return without_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` by the rank file in the folder that TOKENIZER_DIR names."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)).drop("decoded")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_saved(docs)
    return docs
