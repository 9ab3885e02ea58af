"""Ranked lexical search: the best documents for each of a set of queries, by rare and frequent shared terms.

Documents are indexed in shards of a few thousand. For each term that occurs in a query a shard holds the
numbers of its documents, as gaps, and the term's occurrences, in blocks; beside each block stand the most
occurrences and the shortest document in it, which bound what any of its documents can score. Only terms of
queries are indexed.

A query walks the shards of a task and keeps its best documents so far. Their lowest score splits the
query's lists: those whose highest scores together stay below it cannot lift a document on their own. Only
the other, essential lists are read whole. A document found there is looked up in the remaining lists one
after another, and dropped before a block is unpacked once the block's bound shows that it cannot reach the
lowest score. The tasks' best documents are merged at the end. Scores are exact 64-bit integers.

Terms are runs of letters, digits and characters outside ASCII; A-Z count as a-z. Null and empty texts have
none; such documents and queries find nothing. Query rows with the same id form one query, repeated rows once.
Documents without an id count in the statistics only. Repeated documents are ranked each. Equal scores are
ranked by document id. Columns other than the ones named are passed over.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import saved

BEST = 10
#: Documents and postings of a shard, and postings of a block.
SHARD_DOCS = 4096
SHARD_POSTINGS = 500_000
BLOCK = 128
#: Characters of query texts that one pass over the documents serves; more are served in several passes.
PASS_CHARS = 20_000_000
PIECE_BYTES = 1_000_000
#: Everything in ASCII but letters and digits becomes a space, A-Z become a-z.
TERM_BYTES = bytes((i + 32 if 65 <= i <= 90 else i) if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
SHARD = ("n_docs long, n_terms long, docs binary, lengths binary, terms array<int>, term_docs array<int>, "
         "gaps binary, occurrences binary, most binary, shortest binary")


def term_pieces(text: str | None):
    """The terms of a text in order, in lists of bounded length."""
    data = (text or "").encode("utf-8").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row of ``SHARD`` for every few thousand documents; reads ``doc_id`` and ``text``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shard(n_docs: int, n_terms: int, ids: list[int], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        at = np.concatenate([np.full(len(f), i, np.int64) for i, f in enumerate(found)]) if found else np.empty(0, np.int64)
        keys, times = np.unique((np.concatenate(found) if found else at) * SHARD_DOCS + at, return_counts=True)
        terms, numbers = keys // SHARD_DOCS, keys % SHARD_DOCS
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        sizes = np.diff(np.append(starts, len(keys)))
        gaps, length = np.diff(numbers, prepend=0), np.array(lengths, "<i8")
        heads = _block_starts(starts, sizes)[0]
        gaps[heads] = numbers[heads]
        most, shortest = (np.maximum.reduceat(times, heads), np.minimum.reduceat(length[numbers], heads)) if ids else (times, times)
        row = [n_docs, n_terms, np.array(ids, "<i8").tobytes(), length.tobytes(), terms[starts].tolist(), sizes.tolist(),
               gaps.astype("<u2").tobytes(), times.astype("<u4").tobytes(), most.astype("<u4").tobytes(), shortest.astype("<i8").tobytes()]
        types = [pa.int64()] * 2 + [pa.binary()] * 2 + [pa.list_(pa.int32())] * 2 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in SHARD.split(", ")])

    def shards(batches):
        get = known.value.get
        n_docs, n_terms, held, ids, lengths, found = 0, 0, 0, [], [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, hits = 0, []
                for terms in term_pieces(text):
                    n += len(terms)
                    hits.append(np.array([i for i in map(get, terms) if i is not None], np.int64))
                n_docs += n > 0
                n_terms += n
                if doc is not None and sum(map(len, hits)):
                    ids.append(doc)
                    lengths.append(n)
                    found.append(np.concatenate(hits))
                    held += len(found[-1])
                if len(ids) == SHARD_DOCS or held >= SHARD_POSTINGS:
                    yield shard(n_docs, n_terms, ids, lengths, found)
                    n_docs, n_terms, held, ids, lengths, found = 0, 0, 0, [], [], []
        if n_docs:
            yield shard(n_docs, n_terms, ids, lengths, found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shards, SHARD)


def _block_starts(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of lists begin that start at ``starts``, and how many blocks each list has."""
    blocks = -(-sizes // BLOCK)
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(starts, blocks) + within * BLOCK, blocks


class Shard:
    """A shard's lists, with the bounds that follow from the statistics of all documents."""

    def __init__(self, row: dict, n_terms: int, n_docs: int, vocabulary: int):
        self.docs = np.frombuffer(row["docs"], "<i8")
        damping = lambda lengths: 8 * (25 + (75 * np.frombuffer(lengths, "<i8") * n_docs) // n_terms)
        self.damping = damping(row["lengths"])
        self.gaps, self.times = np.frombuffer(row["gaps"], "<u2"), np.frombuffer(row["occurrences"], "<u4")
        sizes = np.array(row["term_docs"], np.int64)
        starts = np.cumsum(sizes) - sizes
        self.begin, blocks = _block_starts(starts, sizes)
        self.end = np.minimum(self.begin + BLOCK, np.repeat(starts + sizes, blocks))
        self.first = self.gaps[self.begin].astype(np.int64)
        self.most = _impact(np.frombuffer(row["most"], "<u4").astype(np.int64), damping(row["shortest"]))
        self.lists = np.full((vocabulary, 2), -1, np.int64)
        ends = np.cumsum(blocks)
        self.lists[row["terms"]] = np.stack([ends - blocks, ends], axis=1)
        self.list_most = np.zeros(vocabulary, np.int64)
        self.list_most[row["terms"]] = np.maximum.reduceat(self.most, ends - blocks)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document numbers and impacts of the postings in ``blocks``, and the blocks' sizes."""
        begin = self.begin[blocks]
        sizes = self.end[blocks] - begin
        heads = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(begin - heads, sizes)
        total = np.cumsum(self.gaps[at], dtype=np.int64)
        numbers = total - np.repeat(total[heads] - self.first[blocks], sizes)
        return numbers, _impact(self.times[at].astype(np.int64), self.damping[numbers]), sizes


def _impact(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a document's score, before the term's own weight."""
    return (1_000_000_000 * times) // (1000 * times + damping)


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers and scores of all documents in the shard that score ``least`` or more (above 0)."""
    here = (shard.lists[terms, 0] >= 0) & (weights > 0)
    terms, weights = terms[here], weights[here]
    bounds = weights * shard.list_most[terms]
    order = np.argsort(bounds, kind="stable")
    terms, weights, together = terms[order], weights[order], np.cumsum(bounds[order])
    optional = int(np.searchsorted(together, least))  # lists that cannot reach ``least`` even together
    if optional == len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    spans = shard.lists[terms]
    blocks = np.concatenate([np.arange(a, b) for a, b in spans[optional:]])
    numbers, impacts, sizes = shard.unpack(blocks)
    n_blocks = spans[optional:, 1] - spans[optional:, 0]
    scores = np.zeros(len(shard.docs), np.int64)
    np.add.at(scores, numbers, impacts * np.repeat(np.repeat(weights[optional:], n_blocks), sizes))
    found = np.flatnonzero(scores)
    for i in range(optional - 1, -1, -1):
        found = found[scores[found] + together[i] >= least]
        if not len(found):
            break
        start, end = spans[i]
        block = start + np.searchsorted(shard.first[start:end], found, "right") - 1
        bound = np.where(block >= start, weights[i] * shard.most[np.maximum(block, start)], 0)
        open_ = scores[found] + bound + (together[i - 1] if i else 0) >= least
        found, block = found[open_], block[open_]
        numbers, impacts, _ = shard.unpack(np.unique(block[block >= start]))
        scores[numbers] += weights[i] * impacts
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found]


def best_documents(docs: DataFrame, queries: dict[int, list[bytes]], best: int = BEST) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each query's ``best`` documents and of some further ones that tasks found."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for terms in queries.values() for t in terms}))}
    index = saved(index_documents(docs, vocabulary), "search-index")
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    holding = index.select(F.explode(F.arrays_zip("terms", "term_docs")).alias("t")).groupBy("t.terms").agg(F.sum("t.term_docs").alias("n"))
    weight = np.zeros(len(vocabulary), np.int64)
    for r in holding.collect():
        weight[r["terms"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1)))
    asked = []
    for item, terms in queries.items():
        numbers, times = np.unique([vocabulary[t] for t in terms], return_counts=True)
        asked.append((item, numbers, weight[numbers] * times))
    shared, size = spark.sparkContext.broadcast(asked), len(vocabulary)

    def search(batches):
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                if not row["terms"]:
                    continue
                shard = Shard(row, n_terms, n_docs, size)
                for q, (_, terms, weights) in enumerate(shared.value):
                    scores, ids = top[q]
                    found, new = search_shard(shard, terms, weights, int(scores[-1]) if len(scores) == best else 1)
                    if len(found):
                        scores, ids = np.append(scores, new), np.append(ids, shard.docs[found])
                        order = np.lexsort((ids, -scores))[:best]
                        top[q] = scores[order], ids[order]
        items = np.repeat([item for item, _, _ in shared.value], [len(s) for s, _ in top]).astype(np.int64)
        scores, ids = (np.concatenate([t[k] for t in top]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item (``item_id``, ``text``)."""
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").distinct()
    passes = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PASS_CHARS
    found = []
    for k in range(passes):
        queries: dict[int, list[bytes]] = {}
        for r in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").toLocalIterator():
            terms = [t for piece in term_pieces(r["text"]) for t in piece]
            if terms:
                queries.setdefault(r["item_id"], []).extend(terms)
        if queries:
            found.append(best_documents(docs, queries, best))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
