"""Fixity audit of web-archive replicas: find the damaged records without comparing every record.

Each replica is hashed into a tree per archive file. The leaves cover ranges of ``LEAF_BYTES`` bytes of
the file: the digest of the records that begin there, in order of offset. A node above digests
``FAN_OUT`` neighbouring ranges, up to one root per file. The audit compares the roots, then only the
children of nodes that differ, and ends with the records of the differing ranges.

A node never gathers more than ``FAN_OUT`` children, and a leaf no more records than begin within its
bytes, so an archive that holds a third of all records is still hashed by many tasks.

A null payload has a digest of its own, unlike an empty one. A null archive is an archive named "null".
Records without an offset are spread over negative offsets by their content. Rows repeated in one
replica must be repeated in the others. Empty replicas have no nodes and nothing to report but what the
others have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import saved

LEAF_BYTES = 1 << 20
FAN_OUT = 64
LEVELS = 4


def record_digests(records: DataFrame, replica: str) -> DataFrame:
    """``replica``, ``archive``, ``offset``, ``node`` (number of the leaf) and ``digest`` of each record.

    Reads ``archive``, ``offset`` and ``payload``.
    """
    digest = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("null"))
    nowhere = -1 - F.shiftrightunsigned(F.xxhash64("payload"), 8)
    offset = F.coalesce(F.col("offset").cast("long"), nowhere)
    return records.select(F.lit(replica).alias("replica"), F.coalesce(F.col("archive").cast("string"), F.lit("null")).alias("archive"),
                          offset.alias("offset"), F.floor(offset / LEAF_BYTES).alias("node"), digest.alias("digest"))


def _tree_level(children: DataFrame, node: F.Column, place: str) -> DataFrame:
    """One row per node: the digest of its children's places and digests, in order of place."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(place).alias("place"), "digest")))
    text = F.concat_ws("\n", F.transform(ordered, lambda c: F.concat_ws(" ", c["place"].cast("string"), c["digest"])))
    return children.groupBy("replica", "archive", node.alias("node")).agg(F.sha2(text, 256).alias("digest"))


def _parent() -> F.Column:
    return F.floor(F.col("node") / FAN_OUT)


def _differing(nodes: DataFrame, replicas: int) -> DataFrame:
    """Nodes that are not the same in all replicas."""
    alike = (F.min("digest") == F.max("digest")) & (F.count("*") == replicas)
    return nodes.groupBy("archive", "node").agg(alike.alias("alike")).filter(~F.col("alike")).drop("alike")


def audit(replicas: dict[str, DataFrame], trusted: str) -> DataFrame:
    """Records in which a replica differs from the ``trusted`` one.

    One row per replica, archive and offset: ``problem`` is ``corrupt`` (other bytes), ``missing`` or
    ``unexpected`` (only this replica has it); ``digest`` and ``trusted_digest`` are null where there is no record.
    """
    digests = saved(reduce(DataFrame.unionAll, [record_digests(df, name) for name, df in replicas.items()]), "record-digests")
    levels = [saved(_tree_level(digests, F.col("node"), "offset"), "tree-leaves")]
    for _ in range(LEVELS):
        levels.append(_tree_level(levels[-1], _parent(), "node"))
    wrong = _differing(levels.pop(), len(replicas))
    for level in reversed(levels):
        above = wrong.withColumnRenamed("node", "parent")
        below = level.withColumn("parent", _parent()).join(above, ["archive", "parent"], "left_semi")
        wrong = _differing(below, len(replicas))
    suspects = digests.join(wrong, ["archive", "node"], "left_semi")
    return _wrong_records(suspects, [r for r in replicas if r != trusted], trusted)


def _wrong_records(suspects: DataFrame, others: list[str], trusted: str) -> DataFrame:
    """Compare the copies of each record in the suspected ranges; equal rows cancel out."""
    found = []
    for name in others:
        side = F.when(F.col("replica") == trusted, 1).otherwise(-1)
        left_over = (
            suspects.filter(F.col("replica").isin(trusted, name))
            .groupBy("archive", "offset", "digest").agg(F.sum(side).alias("copies")).filter("copies != 0")
        )
        found.append(left_over.groupBy("archive", "offset").agg(
            F.max(F.when(F.col("copies") < 0, F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("copies") > 0, F.col("digest"))).alias("trusted_digest")).withColumn("replica", F.lit(name)))
    problem = F.when(F.col("digest").isNull(), "missing").when(F.col("trusted_digest").isNull(), "unexpected").otherwise("corrupt")
    return reduce(DataFrame.unionAll, found).select("replica", "archive", "offset", problem.alias("problem"), "digest", "trusted_digest")
