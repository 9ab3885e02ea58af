"""Repair of archived exchange responses from their copies at other sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replica_repair(archive: DataFrame, replicas: DataFrame) -> DataFrame:
    """``record_id``, ``status`` and ``body`` of every archived record after the repair.

    A record is damaged if its text does not have the digest recorded when it was stored. It is replaced by the text with
    that digest if more than half of the sites that list the record hold it, those with an empty copy included. Only
    copies of damaged records are shuffled; copies are compared by their digests and one text a record is kept.
    """
    digest = F.lower("sha256")
    damaged = archive.filter(F.col("body").isNull() | (F.sha2("body", 256) != digest)).select("record_id", digest.alias("digest"))
    copies = replicas.join(damaged, "record_id").withColumn("right", F.coalesce(F.sha2("body", 256) == F.col("digest"), F.lit(False)))
    sites = copies.groupBy("record_id", "site").agg(F.max("right").alias("right"), F.max(F.when(F.col("right"), F.col("body"))).alias("text"))
    agreed = sites.groupBy("record_id").agg(F.count("*").alias("sites"), F.count_if("right").alias("agree"), F.max("text").alias("text"))
    found = agreed.filter(2 * F.col("agree") > F.col("sites")).select("record_id", "text")
    marked = damaged.select("record_id", F.lit(True).alias("damaged")).join(found, "record_id", "left")
    status = F.when(F.col("damaged").isNull(), "intact").when(F.col("text").isNotNull(), "repaired").otherwise("unrepaired")
    return archive.join(marked, "record_id", "left").select("record_id", status.alias("status"), F.coalesce("text", "body").alias("body"))
