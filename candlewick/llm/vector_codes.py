"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

A vector is cut into equal consecutive parts and every component x becomes the integer floor(256 * x).
Every part position has a codebook of its own, which a few rounds of averaging fit to the data.

Many vectors share parts, and more of them share the first components of a part. Each task therefore
sorts the distinct parts it holds, so that they form a trie with a component on every level. The walk
down the trie carries the squared distances to all entries: what a prefix adds is computed once for all
parts below it. A leaf takes the nearest entry and adds its part to that entry's sum as often as it
occurs. Only the sums leave a task, so a round shuffles a few thousand numbers a task, however many
vectors there are. All sums are of integers, so the result does not depend on how rows are dealt.

Vectors that are null, empty or hold a null or non-finite component are dropped, and so are those whose
length differs from the commonest one or cannot be cut into equal parts. Components beyond ``MOST`` count
as ``MOST``, which keeps all sums within 64 bits. With fewer vectors than entries the codebooks are smaller.
Repeated rows are coded each. Columns other than the ones named are passed over.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tables import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Largest component after scaling.
MOST = 2**26
#: Parts below one trie node that are finished together, level by level.
SUBTREE = 4096


def usable_vectors(df: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the vectors that can be coded."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = df.select("vec_id", "embedding", "label").filter(F.forall("embedding", finite) & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common and common["length"] % parts == 0 else -1
    return rows.filter(F.size("embedding") == length)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of scaled integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -MOST, MOST).astype(np.int64).reshape(len(vectors), -1)


def distinct_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, how often each occurs, and each row's place among them."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(rows), np.int64)
    places[order] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    return ordered[starts], np.diff(np.append(starts, len(rows))), places


def nearest_entries(parts: np.ndarray, book: np.ndarray, subtree: int = SUBTREE) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of ``book`` (ties: the lowest) and the squared distance to it, for each part.

    ``parts`` are distinct and in lexicographic order.
    """
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    if not len(parts):
        return codes, errors
    depth = parts.shape[1]
    # begins[j, i]: part i has another prefix of j + 1 components than the part before it.
    begins = np.ones((depth, len(parts)), bool)
    begins[:, 1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1).T

    def finish(lo: int, hi: int, level: int, distances: np.ndarray) -> None:
        """All parts from ``lo`` to ``hi``, which share the prefix of ``level`` components behind ``distances``."""
        shared, parent = distances[None, :], np.zeros(hi - lo, np.int64)
        for j in range(level, depth):
            new = begins[j, lo:hi].copy()
            new[0] = True
            at = np.flatnonzero(new)
            shared = shared[parent[at]] + (parts[lo + at, j][:, None] - book[None, :, j]) ** 2
            parent = np.cumsum(new) - 1
        codes[lo:hi] = shared.argmin(axis=1)
        errors[lo:hi] = shared[np.arange(hi - lo), codes[lo:hi]]

    def descend(lo: int, hi: int, level: int, distances: np.ndarray) -> None:
        """As ``finish``, but depth first, child by child, while more parts lie below than fit into one step."""
        if hi - lo <= subtree:
            return finish(lo, hi, level, distances)
        edges = [lo, *(lo + 1 + np.flatnonzero(begins[level, lo + 1 : hi])).tolist(), hi]
        start = lo
        for child, end in zip(edges, edges[1:]):
            if end - start > subtree:
                if child > start:
                    finish(start, child, level, distances)
                start = child
            if end - child > subtree:
                descend(child, end, level + 1, distances + (parts[child, level] - book[:, level]) ** 2)
                start = end
        if start < hi:
            finish(start, hi, level, distances)

    descend(0, len(parts), 0, np.zeros(len(book), np.int64))
    return codes, errors


def _entry_sums(vectors: DataFrame, books: np.ndarray):
    """Rows ``slot`` (part, entry and component as one number), ``total`` and ``count`` over all vectors."""
    n_parts, n_entries, width = books.shape

    def sums(batches):
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0))
            for p in range(n_parts if len(rows) else 0):
                parts, times, _ = distinct_parts(rows[:, p * width : (p + 1) * width])
                codes, _ = nearest_entries(parts, books[p])
                np.add.at(totals[p], codes, parts * times[:, None])
                np.add.at(counts[p], codes, times)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])], ["slot", "total", "count"])

    summed = vectors.select("embedding").mapInArrow(sums, "slot long, total long, count long")
    return summed.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect()


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``usable_vectors``: they start as the parts of the first vectors by
    ``vec_id``; each round moves every entry to the mean, rounded down, of the parts nearest to it."""
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    rows = whole_numbers(pa.array([r[0] for r in first], pa.list_(pa.float64())))
    books = rows.reshape(len(rows), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        flat = books.ravel().copy()
        for r in _entry_sums(vectors, books):
            flat[r["slot"]] = r["total"] // r["count"]
        books = flat.reshape(books.shape)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance to the coded vector)."""
    n_parts, n_entries, width = books.shape
    if n_entries > 256:
        raise ValueError("two hex digits a part allow 256 entries at most")

    def encoded(batches):
        for batch in batches:
            rows = whole_numbers(batch.column(2))
            codes, errors = np.zeros((len(rows), n_parts), np.uint8), np.zeros(len(rows), np.int64)
            for p in range(n_parts if len(rows) else 0):
                parts, _, places = distinct_parts(rows[:, p * width : (p + 1) * width])
                nearest, distances = nearest_entries(parts, books[p])
                codes[:, p] = nearest[places]
                errors += distances[places]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(encoded, f"vec_id long, label {label}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas in between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every usable vector of ``embeddings``, its error and the summed error of its label."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    books = fit_codebooks(vectors)
    coded = saved(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
