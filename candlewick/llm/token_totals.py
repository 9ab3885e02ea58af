"""Token totals kept up to date from changes, without counting the corpus again.

A change says what happened to one document: ``insert`` adds its tokens, ``delete`` takes them away and
``revise`` replaces an earlier count. Each batch of changes is reduced to one signed delta per source,
language and tokenizer version and committed once under its name: sending the same batch again, or
retrying it after a crash, changes nothing. Totals are the sum of the committed deltas.

Null sources, languages and versions are groups of their own; a null count is 0. A change whose kind is
none of the three adds nothing. Repeated rows in a batch are separate changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import store

TABLE = "totals"
KEYS = ["source", "lang", "tokenizer_version"]
DELTAS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def signed_deltas(changes: DataFrame) -> DataFrame:
    """One row per source, language and tokenizer version: documents and tokens added, negative if taken away.

    Reads ``kind``, the keys, ``n_tokens`` (count after the change, or of the deleted document) and
    ``old_tokens`` (count that a revision replaces).
    """
    sign = F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).otherwise(0)
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    tokens = F.when(F.col("kind") == "revise", new - old).otherwise(sign * new)
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit_changes(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a named batch of changes to the totals at ``root``; returns False if it was committed before."""
    if store.batch_committed(changes.sparkSession, f"{root}/{TABLE}", batch):
        return False
    return store.write_batch(signed_deltas(changes).coalesce(1), f"{root}/{TABLE}", batch)


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version after all committed batches."""
    totals = store.read_log(spark, f"{root}/{TABLE}", DELTAS).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter((F.col("documents") != 0) | (F.col("tokens") != 0))
