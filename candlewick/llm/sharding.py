"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row belongs to the shard of the next point clockwise from the
hash of its ``doc_id``. A shard takes no more rows than its bound: rows that come to a full shard go on
clockwise to the next point whose shard has room. The bounds are the row count shared out evenly, so
shard sizes differ by one row at most, and most rows stay with the shard of the plain ring when a shard
is added.

The ring is cut into ``CELLS`` equal cells. Only the number of rows in each cell is gathered; the walk
round the ring then says which ranks of a cell go to which shard, and the rows are numbered within
their cells. Rows with equal or null ids share a cell and are told apart by size and checksum; equal rows
are interchangeable. An empty table gives no rows.
"""

from __future__ import annotations

import bisect

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
POINTS = 128


def ring_points(shards: int, points: int = POINTS, cells: int = CELLS) -> list[tuple[float, int]]:
    """(place on the ring in cells, shard) of every virtual node, clockwise."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}:{i}") / 2**64 * cells, shard) for shard in range(shards) for i in range(points))


def bounds(rows: int, shards: int) -> list[int]:
    """Most rows for each shard; they add up to all rows."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def walk(counts: dict[int, int], shards: int, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, end rank, shard, slot of the first rank)."""
    points = ring_points(shards, cells=cells)
    places = [place for place, _ in points]
    room = bounds(sum(counts.values()), shards)
    used = [0] * shards
    out = []
    for cell in sorted(counts):
        rank, at = 0, bisect.bisect_left(places, cell)
        while rank < counts[cell]:
            shard = points[at % len(points)][1]
            taken = min(counts[cell] - rank, room[shard] - used[shard])
            if taken:
                out.append((cell, rank, rank + taken, shard, used[shard]))
                used[shard] += taken
                rank += taken
            at += 1
    return out


def assign_shards(docs: DataFrame, shards: int = 8, cells: int = CELLS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and one), ``text_crc32``, ``shard`` and ``slot`` (place in the shard from 0)."""
    spark = docs.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - (cells.bit_length() - 1)).alias("cell")
    counts = {r["cell"]: r["n"] for r in docs.groupBy(cell).agg(F.count("*").alias("n")).collect()}
    plan = pd.DataFrame(walk(counts, shards, cells), columns=["cell", "first", "end", "shard", "slot"])
    routes = spark.createDataFrame(plan, "cell long, first long, end long, shard int, slot long")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell)
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "size", "text_crc32")) - 1
    # At most CELLS + shards routes, however many rows there are.
    routed = rows.withColumn("rank", rank).alias("r").join(F.broadcast(routes).alias("t"), (
        (F.col("r.cell") == F.col("t.cell")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))))
    return routed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over eight shards with row counts at most one apart."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    none = F.lit(None).cast("int")
    return assign_shards(docs, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                         none.alias("grown_shard"))
